"""Packs documents, in their order, into training sequences of a fixed length.

Documents are encoded and laid end to end.  Dynamic programming then chooses
where sequences end, at ends of documents or sentences, so that padding plus the
penalties for cutting documents are least.  The best start of the sequence that
ends at a place lies in a sliding window, whose minimum a monotone queue keeps.
"""

from __future__ import annotations

import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cartwheel.llm.bpe import Encoder, as_bytes, vocabulary

#: Cost of a sequence end inside a document and inside a sentence, in tokens of padding.
CUT_DOCUMENT, CUT_SENTENCE = 1, 16
#: Characters of text that are packed together; only their last sequence can be short for want of more text.
BLOCK = 4 << 20


def choose_cuts(places: np.ndarray, penalties: np.ndarray, size: int) -> np.ndarray:
    """The ends of sequences of at most ``size`` tokens that cost least.

    ``places`` (rising, from 0 to the number of tokens, gaps of at most ``size``)
    may end a sequence, at their penalty.  Sequences are padded to ``size``,
    except those whose length is a power of two.
    """
    # Starts from which a sequence to a place needs no padding, for one place after another.
    number = np.full(places[-1] + 1, -1, np.int32)
    number[places] = np.arange(len(places))
    hits, starts = [np.empty(0, np.int64)], [np.empty(0, np.int32)]
    power = 1
    while power <= size:
        later = np.arange(np.searchsorted(places, power), len(places))
        found = number[places[later] - power]
        hits.append(later[found >= 0])
        starts.append(found[found >= 0])
        power *= 2
    hit = np.concatenate(hits)
    exact = np.concatenate(starts)[np.argsort(hit, kind="stable")].tolist()
    until = np.cumsum(np.bincount(hit, minlength=len(places))).tolist()
    at, penalty = places.tolist(), penalties.tolist()
    cost, source = [0] * len(at), [0] * len(at)
    window: deque[tuple[int, int]] = deque([(0, 0)])  # (cost before padding, start), rising in both
    for i in range(1, len(at)):
        here = at[i]
        while at[window[0][1]] < here - size:
            window.popleft()
        best, start = window[0][0] + size - here, window[0][1]
        for j in exact[until[i - 1] : until[i]]:
            if cost[j] < best:
                best, start = cost[j], j
        cost[i], source[i] = best + penalty[i], start
        entry = cost[i] + here
        while window and window[-1][0] >= entry:
            window.pop()
        window.append((entry, i))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(source[cuts[-1]])
    return places[cuts[::-1]]


def _cut_places(ids: np.ndarray, ends: np.ndarray, closes_sentence: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where sequences may end, and at what penalty; long sentences get places inside."""
    penalties = np.zeros(len(ids) + 1, np.int64)
    penalties[1:][closes_sentence[ids]] = CUT_DOCUMENT
    cut = penalties > 0
    cut[0], cut[ends] = True, True
    penalties[ends] = 0
    places = np.flatnonzero(cut)
    gaps = np.diff(places)
    for i in np.flatnonzero(gaps > size):
        inner = np.arange(places[i] + size, places[i + 1], size)
        cut[inner], penalties[inner] = True, CUT_SENTENCE
    places = np.flatnonzero(cut)
    return places, penalties[places]


def _pack(shared, size: int, end_id: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        closes_sentence = np.array([bool(re.search(r"[.!?][\"')\]]*</w>$", token)) for token in table["tokens"]])
        end = np.array([end_id], "<u4").tobytes()
        encoder = Encoder(table, as_bytes)
        sequence = TaskContext.get().partitionId() << 40

        def packed(doc_ids: list, encoded: list[bytes]) -> pa.RecordBatch:
            nonlocal sequence
            data = b"".join(encoded)
            ids = np.frombuffer(data, "<u4")
            ends = np.cumsum([len(x) // 4 for x in encoded])
            starts = np.append(0, ends[:-1])
            cuts = choose_cuts(*_cut_places(ids, ends, closes_sentence, size), size)
            bounds = np.union1d(np.append(0, ends), cuts)
            first, last = bounds[:-1], bounds[1:]
            doc = np.searchsorted(ends, first, "right")
            number = np.searchsorted(cuts, first, "right") - 1
            view = memoryview(data)
            rows = {
                "doc_id": pa.array([doc_ids[i] for i in doc], pa.int64()),
                "start": pa.array(first - starts[doc], pa.int64()),
                "length": pa.array(last - first, pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(first.tolist(), last.tolist())], pa.int64()),
                "doc_tokens": pa.array((ends - starts)[doc], pa.int64()),
                "sequence_id": pa.array(number + sequence, pa.int64()),
                "offset": pa.array(first - cuts[number], pa.int64()),
            }
            if with_ids:
                rows["ids"] = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
            sequence += len(cuts) - 1
            return pa.record_batch(rows)

        doc_ids, encoded, held = [], [], 0
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column("text")]
            for doc_id, text, words in zip(batch.column("doc_id").to_pylist(), texts, encoder.encode(texts)):
                doc_ids.append(doc_id)
                encoded.append(b"".join(words) + end)
                held += len(text) + 1
                if held >= BLOCK:
                    yield packed(doc_ids, encoded)
                    doc_ids, encoded, held = [], [], 0
        if encoded:
            yield packed(doc_ids, encoded)

    return run


def pack_documents(docs: DataFrame, vocabulary_path: str, size: int = 2048, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text; other columns are ignored) into sequences of at most ``size`` tokens.

    A document is its token ids and then ``end_id``; a null or empty text is
    ``end_id`` alone.  Returns one row per piece of a document in a sequence:
    doc_id, start (in its document), length, ids_crc32 (of the ids as unsigned
    little-endian 32-bit numbers), doc_tokens, sequence_id, offset (in its
    sequence) and, unless ``with_ids`` is off, the ids.  Repeated rows are
    packed each on their own, without a shuffle.
    """
    columns = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary(vocabulary_path))
    return docs.select("doc_id", "text").mapInArrow(_pack(shared, size, end_id, with_ids), columns + ", ids array<int>" * with_ids)
