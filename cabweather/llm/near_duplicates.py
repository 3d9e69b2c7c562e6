"""Near-duplicate documents by HyperMinHash sketches and exact checks.

Every document's five-word shingles are dealt into 200 buckets by their hash.  A
bucket keeps its smallest value in 16 bits: the count of leading zeros and the ten
bits after them.  Documents that agree on five neighbouring buckets become
candidates.  Candidates are compared by the share of equal buckets, less those
that would agree by chance, and confirmed on their full shingle sets.

Documents with equal sets are one class from the start, so thousands of copies
cost as much as one.  Classes that may be linked form clusters; a large cluster is
cut into blocks, and every pair of blocks is compared by a task of its own, which
returns a spanning forest of the links it finds.  No task holds more than two
blocks, and no link is lost to a limit.  A pair at a similarity of 0.8 goes
unseen with a probability of about one in seven million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.llm.graph import components
from cabweather.llm.tables import corpus_table, stored
from cabweather.llm.wordhash import SHINGLE_WORDS, mixed, shingle_sets, text_chunks

BANDS, BAND_BUCKETS = 40, 5
BUCKETS = BANDS * BAND_BUCKETS
MANTISSA_BITS = 10
SIMILARITY_PERCENT = 80
BLOCK_SHINGLES = 1_000_000    # shingles and documents that one side of a comparison
BLOCK_DOCUMENTS = 2_000       # holds on average
_BORROW_ORDER = np.random.default_rng(5).permuted(np.tile(np.arange(BUCKETS), (BUCKETS, 1)), axis=1)
SKETCH_TYPE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of one sorted shingle set; 0 marks an empty bucket."""
    found = np.zeros(BUCKETS, np.uint16)
    if not len(shingles):
        return found
    # Buckets follow the order of the hashes, so each is one run of the sorted set.
    bucket = ((shingles >> np.uint64(32)) * np.uint64(BUCKETS)) >> np.uint64(32)
    firsts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(BUCKETS)))
    least = np.minimum.reduceat(mixed(shingles), firsts)
    zeros = (64 - np.frexp(least.astype(np.float64))[1]).astype(np.uint64)
    mantissa = (least << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    found[bucket[firsts].astype(np.int64)] = ((zeros + np.uint64(1)) << np.uint64(MANTISSA_BITS)) | mantissa
    return found


def _band_keys(sketches: np.ndarray) -> np.ndarray:
    """A key for each sketch and band, from sketches of sets that are not empty.

    An empty bucket borrows from the first filled one in an order of its own, so
    that short texts are also compared by five values a band.
    """
    full = sketches.copy()
    for k in np.flatnonzero((sketches == 0).any(1)).tolist():
        empty = np.flatnonzero(sketches[k] == 0)
        lenders = _BORROW_ORDER[empty]
        first = (sketches[k][lenders] > 0).argmax(1)
        full[k, empty] = sketches[k][lenders[np.arange(len(empty)), first]]
    bands = full.reshape(len(full), BANDS, BAND_BUCKETS).astype(np.uint64)
    keys = np.zeros(bands.shape[:2], np.uint64)
    for place in range(BAND_BUCKETS):
        keys = mixed(keys * np.uint64(31) + bands[:, :, place] + np.uint64(1))
    return mixed(keys + np.arange(BANDS, dtype=np.uint64))


def _sketch(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column(1)):
            sets = shingle_sets(data, offsets, n_words)
            some = np.array([len(s) > 0 for s in sets])
            keys = _band_keys(np.stack([registers(s) for s in sets])[some])
            sums = [(int(s.sum(dtype=np.uint64)), int(mixed(s + np.uint64(1)).sum(dtype=np.uint64)))
                    for s in sets]
            ends = np.concatenate([[0], (some * BANDS).cumsum()]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                *[pa.array(np.array([x[i] for x in sums], np.uint64).view(np.int64)) for i in (0, 1)],
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def similarity(sketches: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated Jaccard similarity of each sketch to ``one``, and its buckets in use.

    Different values agree by chance if they have as many leading zeros and the
    same ten bits; that share is taken off.
    """
    used = ((sketches | one) > 0).sum(1)
    same = ((sketches == one) & (one > 0)).sum(1) / np.maximum(used, 1)
    zeros = np.bincount(one[one > 0] >> MANTISSA_BITS, minlength=64) / max(1, (one > 0).sum())
    chance = (zeros ** 2).sum() / 2 ** MANTISSA_BITS
    return (same - chance) / (1 - chance), used


def linked(sets: list[np.ndarray], percent: int, other_block: np.ndarray | None = None
           ) -> list[tuple[int, int]]:
    """A spanning forest of the links between ``sets``.

    With ``other_block`` (a flag for each set), only links across it are sought.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([registers(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    firsts = np.concatenate([[0], sizes.cumsum()])
    group, forest = np.arange(n), []
    present = np.zeros(codes.max() + 1, np.int32)
    for i in range(n):
        estimate, used = similarity(sketches, sketches[i])
        likely = estimate >= percent / 100 - 5 * np.sqrt(0.25 / np.maximum(used, 1))
        likely &= (group != group[i]) & (100 * np.minimum(sizes, sizes[i])
                                         >= percent * np.maximum(sizes, sizes[i]))
        if other_block is None:
            likely[:i] = False
        else:
            likely &= other_block != other_block[i]
        if not likely.any():
            continue
        mine = codes[firsts[i]:firsts[i + 1]]
        present[mine] = 1
        for j in np.flatnonzero(likely).tolist():
            if group[j] == group[i]:
                continue
            common = int(present[codes[firsts[j]:firsts[j + 1]]].sum())
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                forest.append((i, j))
                group[group == group[j]] = group[i]
        present[mine] = 0
    return forest


def _confirm(percent: int):
    def confirm(table: pa.Table) -> pa.Table:
        sets = [s for _, data, offsets in text_chunks(table.column("text"))
                for s in shingle_sets(data, offsets)]
        blocks = table.column("block").to_numpy()
        across = blocks != blocks.min() if blocks.min() != blocks.max() else None
        ids = table.column("doc_id").to_pylist()
        forest = linked(sets, percent, across)
        return pa.table({"a": pa.array([ids[i] for i, _ in forest], pa.int64()),
                         "b": pa.array([ids[j] for _, j in forest], pa.int64())})
    return confirm


def candidate_clusters(docs: DataFrame, n_words: int = SHINGLE_WORDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sketches of (doc_id, text) rows, their classes of equal sets, and clusters of classes.

    Classes that could be linked, directly or through others, share a cluster
    (``component``); ``node`` is the smallest id of a class.  Others are in none.
    """
    sketches = stored(docs.mapInArrow(lambda batches: _sketch(batches, n_words), SKETCH_TYPE), "sketches")
    classes = stored(sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min_by(F.struct("doc_id", "n_shingles", "bands"), "doc_id").alias("first")), "shingle-classes")
    bands = stored(classes.select(F.explode("first.bands").alias("band"),
                                  F.col("first.doc_id").alias("doc_id")), "bands")
    leaders = bands.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    return sketches, classes, stored(components(
        bands.join(leaders, "band").select("a", F.col("doc_id").alias("b"))), "clusters")


def groups_of_links(sketches: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` once links between classes are known."""
    sets = ["set_a", "set_b"]
    joined = classes.select(*sets, F.col("first.doc_id").alias("node")).join(
        components(links), "node", "left")
    roots = stored(joined.select(*sets, F.coalesce("component", "node").alias("component_id")), "groups")
    return (sketches.drop("bands").join(roots, sets, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_groups(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for (doc_id, text) rows.

    Two documents are linked if their shingle sets share ``percent`` of their
    union; ``component_id`` is the smallest id reachable over links.  A document
    without words is linked with nothing.  Rows that repeat an id share its group.
    """
    docs = docs.select("doc_id", "text")
    sketches, classes, clusters = candidate_clusters(docs)
    members = clusters.join(classes.select("first.*").drop("bands"), F.col("node") == F.col("doc_id"))
    sizes = members.groupBy("component").agg(
        F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS).alias("blocks"))
    placed = stored(members.join(sizes, "component").select(
        "component", "node", F.ceil("blocks").cast("int").alias("n_blocks"))
        .withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks").cast("int")), "cluster-blocks")
    # One copy for each other block; a block alone in its cluster meets itself.
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    texts = (docs.join(pairs, F.col("doc_id") == F.col("node"))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    links = stored(texts.groupBy("component", "low", "high").applyInArrow(
        _confirm(percent), "a long, b long"), "links")
    return groups_of_links(sketches, classes, links)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their shingles."""
    groups = near_duplicate_groups(corpus_table(spark, tables_dir, "documents"), 85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents, without those that nearly repeat one with a smaller id."""
    groups = near_duplicate_groups(docs)
    repeats = stored(groups.where("doc_id > component_id").select("doc_id").distinct(), "repeats")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)
