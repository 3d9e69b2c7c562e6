"""Hard negatives for training an embedding model.

An anchor's positives are its best-scoring rows of the same label.  A hard negative
for a positive has another label and scores a little below it: in a window that ends
at the positive's score and starts at a fixed share of it.  The windows of one
anchor overlap, so they are not searched one by one.  The positives' scores cut the
range of scores into disjoint slots, and every slot keeps its best few rows.  The
answer of any window is then the merge of its own slot and the slots below.

Anchors are a stored table.  Each task scores its own rows against all anchors,
block by block, and passes on only the best few for every anchor, so neither
table is shuffled or held in memory as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabweather.llm.tables import shared_dataset, stored
from cabweather.sources.storage import run_folder

BLOCK_ROWS = 100_000      # rows that a task scores at once
BLOCK_ANCHORS = 32        # against so many anchors
SCALE = 256               # components are compared as whole numbers of this fraction
POSITIVES, NEGATIVES = 5, 5
LOWEST_PERCENT = 80       # of the positive's score


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Whole-number components, one row for each vector; shorter vectors end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    found = np.zeros((len(sizes), sizes.max(initial=0)))
    found[np.arange(found.shape[1]) < sizes[:, None]] = values
    return found


def _first_of_each(keys: tuple[np.ndarray, ...], scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` best rows of every key: high scores, then small ids."""
    order = np.lexsort((ids, -scores, *keys))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= np.diff(key[order]) != 0
    firsts = np.flatnonzero(new)
    rank = np.arange(len(order)) - np.repeat(firsts, np.diff(np.append(firsts, len(order))))
    return order[rank < count]


def _best_positives(anchors: pa.RecordBatch, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray):
    """The best rows of each anchor's label, itself left out."""
    anchor_ids = anchors["vec_id"].to_numpy()
    fits = (anchors["label"].to_numpy()[:, None] == labels) & (anchor_ids[:, None] != ids)
    scores = np.where(fits, scores, -np.inf)
    if len(ids) > POSITIVES:
        fits &= scores >= np.partition(scores, -POSITIVES, axis=1)[:, -POSITIVES, None]
    row, column = np.nonzero(fits)
    best = _first_of_each((row,), scores[row, column], ids[column], POSITIVES)
    return row[best], column[best], np.zeros(len(best), np.int32)


def _best_of_slots(anchors: pa.RecordBatch, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray):
    """The best rows of other labels in every slot between two positives' scores."""
    limits = _limits(anchors["limits"])
    lowest = np.nanmin(limits, axis=1, initial=np.inf) * LOWEST_PERCENT / 100
    fits = ((anchors["label"].to_numpy()[:, None] != labels) & (scores >= np.floor(lowest)[:, None])
            & (scores <= np.nanmax(limits, axis=1, initial=-np.inf)[:, None]))
    row, column = np.nonzero(fits)
    found = scores[row, column]
    slot = (limits[row] >= found[:, None]).sum(axis=1).astype(np.int32)
    best = _first_of_each((slot, row), found, ids[column], NEGATIVES)
    return row[best], column[best], slot[best]


def _limits(lists: pa.Array) -> np.ndarray:
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    found = np.full((len(sizes), POSITIVES), np.nan)
    found[np.arange(POSITIVES) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return found


def _scored(rows: DataFrame, anchor_folder: str, best: Callable) -> DataFrame:
    """``anchor_id``, ``slot``, ``id`` and ``score`` of the rows that ``best`` picks in each block."""
    def score_block(block: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
        vectors = _matrix(block["embedding"].combine_chunks())
        for anchors in shared_dataset(anchor_folder).to_batches(batch_size=BLOCK_ANCHORS):
            if len(anchors):
                ours = _matrix(anchors["embedding"])
                width = min(ours.shape[1], vectors.shape[1])
                scores = ours[:, :width] @ vectors[:, :width].T
                row, column, slot = best(anchors, scores, ids, labels)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors["vec_id"].to_numpy()[row]), pa.array(slot), pa.array(ids[column]),
                     pa.array(scores[row, column].astype(np.int64))], ["anchor_id", "slot", "id", "score"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= BLOCK_ROWS:
                yield from score_block(pa.Table.from_batches(waiting))
                waiting = []
        if waiting:
            yield from score_block(pa.Table.from_batches(waiting))

    return rows.mapInArrow(score, "anchor_id long, slot int, id long, score long")


def _best(found: DataFrame, count: int) -> DataFrame:
    """The best ``count`` rows of each anchor and slot.  Spark cuts them before the shuffle too."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).drop("rank")


def hard_negatives(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Negatives of every anchor and positive, best first, ``rank`` counting from 1.

    Both tables have ``vec_id``, ``label`` and ``embedding``; other columns are ignored.
    A row's score is its inner product with the anchor, exact up to 2**53.  Higher scores
    come first, equal ones by smaller ``vec_id``.  Rows with a null label or vector, or
    with a component that is null or not finite, take no part.  An anchor without
    positives, or a positive with an empty window, has no rows.  Rows that repeat an id
    are rows of their own, but an anchor is never its own positive.
    """
    def usable(table: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return table.select("vec_id", "label", "embedding").where(F.col("label").isNotNull() & finite)

    spark, rows, anchors = rows.sparkSession, usable(rows), usable(anchors)
    folder = run_folder(spark, "anchors")
    anchors.write.parquet(folder)
    positives = stored(_best(_scored(rows, folder, _best_positives), POSITIVES), "positives")

    # A window below zero would end before it starts.
    limits = positives.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_set("score").alias("limits"))
    with_limits = run_folder(spark, "anchor-limits")
    spark.read.schema(anchors.schema).parquet(folder).join(limits, "vec_id").write.parquet(with_limits)
    slots = _best(_scored(rows, with_limits, _best_of_slots), NEGATIVES)

    ranked = slots.groupBy("anchor_id").agg(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("cost"), "id"))).alias("ranked"))
    window = F.filter("ranked", lambda n: (-n["cost"] <= F.col("score"))
                      & (-100 * n["cost"] >= LOWEST_PERCENT * F.col("score")))
    return (positives.join(ranked, "anchor_id")
            .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                    F.posexplode(F.slice(window, 1, NEGATIVES)).alias("place", "negative"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"),
                    F.col("negative.id").alias("negative_id"), "positive_score",
                    (-F.col("negative.cost")).alias("negative_score")))
