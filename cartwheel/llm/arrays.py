"""Sums of equally long count arrays that many tasks made."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Arrays that one task adds up.
FAN_IN = 32


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for counts in batch.column("counts"):
            counts = np.frombuffer(counts.as_py(), np.int64)
            total = counts if total is None else total + counts
    yield pa.record_batch({"counts": pa.array([] if total is None else [total.tobytes()], pa.binary())})


def sum_arrays(arrays: DataFrame, length: int) -> np.ndarray:
    """The sum of all rows of ``arrays`` (counts: 64-bit numbers as bytes), added in a tree; zeros if there are none."""
    left = arrays.count()
    while left > 1:
        left = -(-left // FAN_IN)
        arrays = arrays.repartition(left).mapInArrow(_add, "counts binary")
    total = arrays.first()
    return np.frombuffer(total[0], np.int64) if total else np.zeros(length, np.int64)
