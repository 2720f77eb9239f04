"""Files of a zone, listed and read by tasks.

A zone with one object per record holds more files than one machine can list in
memory.  Only the names of its day folders are known in one place; tasks list these
folders, the listing is kept as a table, and tasks read the files that it names.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import columns as C
from cartwheel.plans.workspace import filesystem_of, work_dir

#: Files that one task reads, and the bytes from which Spark's own reader splits a file among several.
FILES_PER_TASK, LARGE = 10_000, 32 << 20
#: Rows and bytes that a task hands over together.
BATCH_ROWS, BATCH_BYTES = 10_000, 4 << 20

_LISTING = "path string, bytes bigint, modified timestamp"
_DAY = re.compile(r"year=(\d+)/month=(\d+)/day=(\d+)$")


def _entries(filesystem, base: str, folder: str) -> Iterator[tuple[str, object]]:
    """Path below ``base`` and facts of each visible entry of a folder."""
    from pyarrow import fs

    for entry in filesystem.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/"))):
        name = entry.base_name
        if not name.startswith(".") and (not name.startswith("_") or "=" in name):
            yield f"{folder}/{name}".lstrip("/"), entry


def _in_range(path: str, first: dt.date | None, last: dt.date | None) -> bool:
    """False for the folder of a day outside the range."""
    found = _DAY.search(path)
    day = found and tuple(map(int, found.groups()))
    return not day or ((not first or day >= first.timetuple()[:3]) and (not last or day <= last.timetuple()[:3]))


def _list(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_of(root)
        base = base.rstrip("/")
        for batch in batches:
            folders = batch.column("folder").to_pylist()
            while folders:
                files = []
                for path, entry in _entries(filesystem, base, folders.pop()):
                    if entry.is_file:
                        files.append((path, entry.size, entry.mtime_ns // 1_000_000 * 1000))
                    else:
                        folders.append(path)
                if files:
                    yield _listed(files)

    return run


def _listed(files: list[tuple]) -> pa.RecordBatch:
    paths, sizes, times = zip(*files)
    return pa.record_batch({"path": pa.array(paths), "bytes": pa.array(sizes, pa.int64()), "modified": pa.array(times, pa.timestamp("us", "UTC"))})


def list_files(spark: SparkSession, root: str, *, first_date: dt.date | None = None, last_date: dt.date | None = None) -> DataFrame:
    """``path`` below ``root``, ``bytes`` and time ``modified`` of every file there is now.

    Day folders outside a range of dates are not entered.  Names that start with a
    dot or an underscore are hidden, as for Spark's readers.
    """
    filesystem, base = filesystem_of(root)
    base = base.rstrip("/")
    folders, files = [""], []
    for _ in range(3):
        found = [x for folder in folders for x in _entries(filesystem, base, folder)]
        files += [(path, entry.size, dt.datetime.fromtimestamp(entry.mtime_ns // 1_000_000 / 1000, dt.timezone.utc)) for path, entry in found if entry.is_file]
        folders = [path for path, entry in found if not entry.is_file and _in_range(path, first_date, last_date)]
    listing = spark.createDataFrame([(f,) for f in folders], "folder string").mapInArrow(_list(root), _LISTING)
    if files:
        listing = listing.unionByName(spark.createDataFrame(files, _LISTING))
    kept = work_dir(spark, "zone-listing")
    listing.write.parquet(kept)
    return spark.read.schema(_LISTING).parquet(kept)


def _read(root: str, lines: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_of(root)
        for batch in batches:
            rows, values, size = [], [], 0
            for row, path in enumerate(batch.column("path").to_pylist()):
                with filesystem.open_input_stream(f"{base.rstrip('/')}/{path}") as file:
                    data = file.read()
                found = data.removeprefix(b"\xef\xbb\xbf").splitlines() if lines else [data]
                rows += [row] * len(found)
                values += found
                size += len(data)
                if size > BATCH_BYTES or len(rows) > BATCH_ROWS:
                    yield _values(batch, rows, values)
                    rows, values, size = [], [], 0
            if rows:
                yield _values(batch, rows, values)

    return run


def _values(batch: pa.RecordBatch, rows: list[int], values: list[bytes]) -> pa.RecordBatch:
    of_files = batch.select(["path", "modified"]).take(pa.array(rows, pa.int64()))
    # Bytes stay as they are, whether or not they are valid text.
    return pa.record_batch([*of_files.columns, pa.array(values, pa.binary()).view(pa.string())], ["path", "modified", "value"])


def _path_below(root: str) -> Column:
    """The path of the file that a row was read from, relative to ``root``."""
    tail = root.split("://", 1)[-1].removeprefix("file:").rstrip("/") + "/"
    # File paths come percent-encoded, but with a plus sign as itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.locate(tail, path) + F.lit(len(tail)))


def read_files(files: DataFrame, root: str, *, lines: bool = True) -> DataFrame:
    """The lines of listed files, or each whole file as one ``value``, with the ``path`` and time ``modified`` of the file."""
    spark = files.sparkSession
    is_large = F.col("bytes") > (LARGE if lines else 1 << 62)
    n_files, n_large = files.agg(F.count("*"), C.count_where(is_large)).first()
    tasks = max(spark.sparkContext.defaultParallelism, n_files // FILES_PER_TASK)
    small = files.where(~is_large).repartition(tasks).mapInArrow(_read(root, lines), "path string, modified timestamp, value string")
    if not n_large:
        return small
    names = [re.sub(r"([\\\[\]{}*?])", r"\\\1", f"{root.rstrip('/')}/{row.path}") for row in files.where(is_large).select("path").toLocalIterator()]
    large = spark.read.option("recursiveFileLookup", "true").text(names)
    return small.unionByName(large.select(_path_below(root).alias("path"), F.col("_metadata.file_modification_time").alias("modified"), "value"))
