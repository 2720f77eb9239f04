"""Documents linked by the Jaccard similarity of their word n-grams, exactly.

All distinct n-grams stand in one global order, rare ones first.  Two sets that
are similar enough must share an n-gram among the first few of each, so only
those are indexed to find candidates.  The order is then cut into fragments
(a vertical partition): each fragment counts the n-grams that a candidate pair
shares there, and the counts are summed per pair and compared with the
threshold.  No task ever needs the whole set of a long document.

Every set also has a parity sketch, a few bits per n-gram.  The bits in which two
sketches differ are never more than the n-grams in which the sets differ, so most
pairs that are not similar are found out before any whole set is read.

Documents with equal sets are one node.  Among the nodes that share an indexed
n-gram, each is first compared with one only: the node with the fewest n-grams
before it, which in a group of edited copies is the least edited one.  Only
pairs that are still in different components are then compared as well, unless
too few n-grams remain from the shared one on.  The components are
those of all links, without listing every pair of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.arrays import sum_arrays
from cartwheel.llm.components import connected_components
from cartwheel.llm.words import mixed, text_slices, word_hashes
from cartwheel.plans.workspace import work_dir

#: Counters of the frequency sketch that orders the n-grams; 8 bytes each in a task, 1 when broadcast.
COUNTERS = 1 << 20
#: Parts of the global order that are counted apart.
FRAGMENTS = 8
#: Bits that mark the documents whose whole sets are needed, as a filter of fixed size; 4 MB when broadcast.
MARKS = 1 << 25
#: Bits of one value that Spark's bitmap functions build.
BITMAP = 1 << 15


def ngram_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text as sorted 64-bit hashes; a shorter text is one n-gram as a whole."""
    factors = np.random.default_rng(words).integers(1, 2**63, words, dtype=np.uint64) | np.uint64(1)
    for start, stop, data, offsets in text_slices(texts):
        hashes, bounds = word_hashes(data, offsets)
        grams = np.zeros(len(hashes), np.uint64)
        for i, factor in enumerate(factors):
            grams[: max(0, len(hashes) - i)] += hashes[i:] * factor
        grams = mixed(grams)
        for i in range(stop - start):
            first, last = bounds[i], bounds[i + 1]
            if last - first >= words:
                yield np.unique(grams[first : last - words + 1])
            elif last > first:
                yield mixed(np.sum(hashes[first:last] * factors[: last - first], keepdims=True) + np.uint64(last - first))
            else:
                yield np.empty(0, np.uint64)


def _class_id(grams: np.ndarray) -> int:
    """One signed 64-bit id for all documents with this set."""
    return int(mixed(np.sum(mixed(grams + np.uint64(1)), keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def _parity(grams: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of n-grams fell on them, as 64-bit numbers; from two to four bits per n-gram."""
    size = max(64, 2 << (len(grams) - 1).bit_length()) if len(grams) else 0
    counts = np.bincount((grams & np.uint64(max(size, 1) - 1)).view(np.int64), minlength=size)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _profile(words: int):
    """Per document its n-gram count, class and parity sketch; and one more row per task with the frequency sketch of its n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            sizes, classes, parities = [], [], []
            for grams in ngram_sets(batch.column("text"), words):
                np.add.at(counts, (grams % np.uint64(COUNTERS)).view(np.int64), 1)
                sizes.append(len(grams))
                classes.append(_class_id(grams))
                parities.append(_parity(grams))
            parity = pa.array(parities, pa.list_(pa.int64()))
            yield _rows(doc_id=batch.column("doc_id"), n_grams=sizes, node=classes, parity=parity, counts=pa.nulls(len(sizes), pa.binary()))
        total = pa.array([counts.tobytes()], pa.binary())
        yield _rows(doc_id=pa.nulls(1, pa.int64()), n_grams=[None], node=[None], parity=pa.nulls(1, pa.list_(pa.int64())), counts=total)

    return run


def _rows(**columns) -> pa.RecordBatch:
    return pa.record_batch({k: v if isinstance(v, pa.Array) else pa.array(v, pa.int64()) for k, v in columns.items()})


def global_order(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of all n-grams: by the magnitude of their frequency, then by hash.

    Holds the magnitude of every counter, and for every magnitude the share of
    all n-gram occurrences below it and in it.
    """
    magnitude = np.ceil(np.log2(counts + 1.0)).astype(np.uint8)
    mass = np.bincount(magnitude, counts, 64) / max(1, counts.sum())
    return magnitude, np.cumsum(mass) - mass, mass


def places(order: tuple, grams: np.ndarray) -> np.ndarray:
    """The sorted places of n-grams in the global order."""
    high = order[0][(grams % np.uint64(COUNTERS)).view(np.int64)].astype(np.uint64)
    return np.sort((high << np.uint64(57)) | (grams >> np.uint64(7)))


def fragments_of(order: tuple, keys: np.ndarray) -> np.ndarray:
    """The fragment of each place; all fragments hold about the same number of n-gram occurrences."""
    high = (keys >> np.uint64(57)).view(np.int64)
    low = (keys & np.uint64((1 << 57) - 1)) / 2.0**57
    return np.minimum((order[1][high] + low * order[2][high]) * FRAGMENTS, FRAGMENTS - 1).astype(np.int64)


def _index(words: int, percent: int, order):
    """The first n-grams of every set: similar sets share at least one of these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, nodes, sizes, lengths = [], [], [], []
            for grams in ngram_sets(batch.column("text"), words):
                node = _class_id(grams)
                if len(grams) and node not in seen:
                    seen.add(node)
                    first = len(grams) + (-percent * len(grams)) // 100 + 1
                    keys.append(places(order.value, grams)[:first])
                    nodes.append(node)
                    sizes.append(len(grams))
                    lengths.append(first)
            if keys:
                place = np.concatenate([np.arange(n) for n in lengths])
                yield _rows(key=np.concatenate(keys).view(np.int64), node=np.repeat(nodes, lengths), n_grams=np.repeat(sizes, lengths), place=place)

    return run


def _segments(words: int, order, marks):
    """The n-grams of every marked set, cut at the bounds of the fragments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark = batch.column("mark").to_numpy()
            batch = batch.filter(pa.array(marks.value[mark >> 3] >> (mark & 7) & 1).cast(pa.bool_()))
            nodes, fragments, members = [], [], []
            for grams in ngram_sets(batch.column("text"), words):
                keys = places(order.value, grams)
                bounds = np.searchsorted(fragments_of(order.value, keys), np.arange(1, FRAGMENTS))
                nodes += [_class_id(grams)] * FRAGMENTS
                fragments += range(FRAGMENTS)
                members += np.split(keys.view(np.int64), bounds)
            doc_ids = np.repeat(batch.column("doc_id").to_numpy(), FRAGMENTS)
            yield _rows(doc_id=doc_ids, node=nodes, fragment=fragments, members=pa.array(members, pa.list_(pa.int64())))

    return run


def _marks(doc_ids: DataFrame) -> np.ndarray:
    """One bit for each mark, lowest first in every byte: whether a doc_id falls on it."""
    parts = (
        doc_ids.select(_mark("doc_id").alias("mark"))
        .groupBy(F.expr(f"mark div {BITMAP}").alias("part"))
        .agg(F.bitmap_construct_agg(F.col("mark") % BITMAP).alias("bits"))
    )
    marks = np.zeros((MARKS // BITMAP, BITMAP // 8), np.uint8)
    for part, bits in parts.collect():  # at most MARKS bits
        marks[part] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def _mark(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(MARKS))


def _may_link(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose parity sketches do not rule a link out, with the size and a document of both."""
    side = lambda x: nodes.select(F.col("node").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("doc_id", "n_grams", "parity")))
    # Sizes of sketches are powers of two; the equal parts of a larger one add up to the smaller size.
    part = "aggregate(sequence(1, int(size({0}) div size({1})) - 1), x, (sum, k) -> sum ^ {0}[i + k * size({1})])"
    folded = f"if(size({{0}}) > size({{1}}), transform(slice({{0}}, 1, size({{1}})), (x, i) -> {part}), {{0}})"
    a, b = folded.format("parity_a", "parity_b"), folded.format("parity_b", "parity_a")
    differ = f"aggregate(zip_with({a}, {b}, (x, y) -> bit_count(x ^ y)), 0, (sum, bits) -> sum + bits)"
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(f"{100 + percent} * {differ} <= {100 - percent} * (n_grams_a + n_grams_b)")
        .selectExpr("a", "b", "doc_id_a", "doc_id_b", "n_grams_a + n_grams_b AS total")
    )


def _verified(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose shared n-grams, counted in each fragment and summed, reach the threshold."""
    side = lambda x: segments.select(F.col("node").alias(x), F.col("doc_id").alias(f"doc_id_{x}"), "fragment", F.col("members").alias(f"in_{x}"))
    return (
        pairs.join(side("a"), ["a", "doc_id_a"])
        .join(side("b"), ["b", "doc_id_b", "fragment"])
        .selectExpr("a", "b", "total", "fragment", "size(array_intersect(in_a, in_b)) AS shared")
        .distinct()  # a text may have been read twice if its doc_id repeats
        .groupBy("a", "b", "total")
        .agg(F.sum("shared").alias("shared"))
        .where(f"100 * shared >= {percent} * (total - shared)")
        .select("a", "b")
    )


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """The component of every row of ``docs`` (doc_id, text; other columns are ignored).

    Two documents are linked when the Jaccard similarity of their sets of word
    n-grams is at least ``percent`` / 100.  Words are what white space separates,
    with A-Z lower-cased; a text of fewer words is one n-gram as a whole, and an
    empty or null text has none and is linked with nothing.  Returns doc_id,
    n_shingles and component_id, the smallest doc_id that links reach.  Rows
    without a doc_id take no part (component_id null); an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "ngram-join")
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    docs.select("doc_id", "text").mapInArrow(
        _profile(words), "doc_id bigint, n_grams bigint, node bigint, parity array<bigint>, counts binary"
    ).write.parquet(f"{folder}/profile")
    profile = spark.read.parquet(f"{folder}/profile")

    counts = sum_arrays(profile.where("counts IS NOT NULL").select("counts"), COUNTERS)
    order = spark.sparkContext.broadcast(global_order(counts))

    def write_links(pairs: DataFrame, step: int) -> None:
        """Compare pairs (a, b) and write those that link; only sets of pairs that may link are read."""
        _may_link(pairs, spark.read.parquet(f"{folder}/nodes"), percent).write.parquet(f"{folder}/pairs/{step}")
        left = spark.read.parquet(f"{folder}/pairs/{step}")
        marks = spark.sparkContext.broadcast(_marks(left.select(F.explode(F.array("doc_id_a", "doc_id_b")).alias("doc_id"))))
        texts.withColumn("mark", _mark("doc_id")).mapInArrow(
            _segments(words, order, marks), "doc_id bigint, node bigint, fragment bigint, members array<bigint>"
        ).write.parquet(f"{folder}/segments/{step}")
        marks.destroy()
        _verified(left, spark.read.parquet(f"{folder}/segments/{step}"), percent).write.parquet(f"{folder}/links/step={step}")

    same_key = Window.partitionBy("key")
    (
        texts.mapInArrow(_index(words, percent, order), "key bigint, node bigint, n_grams bigint, place bigint")
        .withColumn("shared", F.min("node").over(same_key) != F.max("node").over(same_key))
        .where("shared")
        .select("key", "node", "n_grams", "place")
        .distinct()
        .write.parquet(f"{folder}/index")
    )
    index = spark.read.parquet(f"{folder}/index")
    (
        profile.where("doc_id IS NOT NULL")
        .join(index.select("node").distinct(), "node", "left_semi")
        .groupBy("node", "n_grams")
        .agg(F.min(F.struct("doc_id", "parity")).alias("one"))
        .select("node", "n_grams", "one.*")
        .write.parquet(f"{folder}/nodes")
    )

    # Two sets share nothing before the first n-gram they share, which bounds their overlap.
    near_enough = f"{100 + percent} * least(x.n_grams - x.place, y.n_grams - y.place) >= {percent} * (x.n_grams + y.n_grams)"
    hubs = index.groupBy("key").agg(F.min_by(F.struct("node", "n_grams", "place"), F.struct("place", "node")).alias("hub")).select("key", "hub.*")
    first = (
        index.alias("x")
        .join(hubs.alias("y"), "key")
        .where(f"x.node <> y.node AND {near_enough}")
        .select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b"))
        .distinct()
    )
    write_links(first, 0)
    near = connected_components(spark.read.parquet(f"{folder}/links/step=0"))
    placed = index.join(near, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("key")
    apart = placed.join(split, "key").select("key", "node", "n_grams", "place", "root")
    pairs = (
        apart.alias("x")
        .join(apart.alias("y"), "key")
        .where(f"x.root < y.root AND {near_enough}")
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .distinct()
    )
    write_links(pairs, 1)
    order.destroy()
    roots = connected_components(spark.read.parquet(f"{folder}/links"))

    rows = profile.where("counts IS NULL")
    placed = rows.join(roots, "node", "left").select(
        "doc_id", "n_grams", F.expr("CASE WHEN n_grams > 0 AND doc_id IS NOT NULL THEN coalesce(root, node) END").alias("root")
    )
    smallest = placed.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "root", "left").select(
        "doc_id", F.col("n_grams").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
