"""Benchmark passages in documents, found by spaced seeds that forgive changed words.

A seed hashes the words at fixed places of a short window and ignores the others,
so a passage with a substituted word still shares seeds with its source.  Seeds of
the documents meet those of the benchmark in a join.  A filter of fixed size, built
from the benchmark, first drops the many document seeds that cannot match.  Around
each match the two texts are laid side by side and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.llm.tables import corpus_table, stored
from cabweather.llm.wordhash import run_hashes, text_chunks, word_hashes

# Places of the words that count.  In items from eight words on, one of them misses all
# changes that leave 80 % of the words (or of 13 words side by side).
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 4, 6), (0, 2, 3, 6, 7), (0, 1, 4, 6, 8))
# Shorter items may have one changed word; these leave out each of five words in turn.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
SHORT_ITEM_WORDS = 7
FILTER_BITS = 24               # the filter takes 2**24 bits, whatever the benchmark's size
PROBES = 3
MIN_OVERLAP_WORDS = 13         # or the whole item, if it is shorter
MIN_ITEM_WORDS = 5
SIMILARITY_PERCENT = 80
SEEDED = "id long, words array<long>, seeds array<struct<seed:long,place:int>>"


def _filter_places(seeds: np.ndarray) -> list[np.ndarray]:
    return [(seeds >> np.uint64(k * (64 - FILTER_BITS) // (PROBES - 1))) & np.uint64(2**FILTER_BITS - 1)
            for k in range(PROBES)]


def _seeder(bits: np.ndarray | None = None):
    """Words and seeds of each text; with ``bits``, only texts with seeds that pass."""
    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                words, firsts = word_hashes(data, offsets)
                text_of = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
                seeds, places = [], []
                short = np.repeat(np.diff(firsts) <= SHORT_ITEM_WORDS, np.diff(firsts))
                for number, mask in enumerate(MASKS + SHORT_MASKS):
                    found = run_hashes(words, mask) + np.uint64(number)
                    at = np.arange(len(found))
                    if bits is None and mask in SHORT_MASKS:      # long items need no short seeds
                        found, at = found[short[:len(found)]], at[short[:len(found)]]
                    if bits is not None:
                        for k in range(PROBES):
                            spot = _filter_places(found)[k]
                            passed = (bits[spot >> np.uint64(6)] >> (spot & np.uint64(63))) & np.uint64(1) > 0
                            found, at = found[passed], at[passed]
                    inside = text_of[at] == text_of[at + mask[-1]] if len(at) else np.zeros(0, bool)
                    seeds.append(found[inside])
                    places.append(at[inside])
                seeds, places = np.concatenate(seeds), np.concatenate(places)
                owner = text_of[places]
                order = np.argsort(owner, kind="stable")
                seeds, places, owner = seeds[order], places[order], owner[order]
                texts = np.unique(owner)
                cuts = np.append(np.searchsorted(owner, texts), len(owner)).astype(np.int32)
                lengths = (firsts[texts + 1] - firsts[texts]) if len(texts) else np.zeros(0, np.int64)
                held = np.concatenate([words[firsts[t]:firsts[t + 1]] for t in texts] or [words[:0]])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(texts + first)),
                    pa.ListArray.from_arrays(pa.array(np.append(0, lengths.cumsum()).astype(np.int32)),
                                             pa.array(held.view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays(
                        [pa.array(seeds.view(np.int64)),
                         pa.array((places - firsts[owner]).astype(np.int32))], ["seed", "place"]))],
                    ["id", "words", "seeds"])
    return seed


def _benchmark_filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of the seeds: 2 MB at most come to the driver."""
    spots = seeds.select(F.explode(F.array(*[
        F.shiftrightunsigned("seed", k * (64 - FILTER_BITS) // (PROBES - 1))
        .bitwiseAND(2**FILTER_BITS - 1) for k in range(PROBES)])).alias("spot"))
    cells = spots.groupBy(F.shiftright("spot", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(spot & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(2**FILTER_BITS // 64, np.uint64)
    bits[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy().view(np.uint64)
    return bits


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (doc_id, text) that hold a passage of a benchmark item (item_id, text).

    One row per document and item: ``first_word`` and ``n_words`` say where the item
    lies in the document, ``n_equal`` how many of its words are the same.  A passage
    counts from 13 words side by side (or the whole item) of which 80 % are equal.
    Items under five words, null texts and empty ones match nothing.  Rows that repeat an
    id count as one document or item, so they should be copies.
    """
    items = stored(benchmark.select("item_id", "text").mapInArrow(_seeder(), SEEDED), "benchmark-seeds")
    seeds = items.select(F.col("id").alias("item_id"), F.inline("seeds")).withColumnRenamed("place", "item_place")
    bits = _benchmark_filter(seeds)
    found = stored(docs.select("doc_id", "text").mapInArrow(_seeder(bits), SEEDED), "document-seeds")
    shifts = (found.select(F.col("id").alias("doc_id"), F.inline("seeds")).join(seeds, "seed")
              .select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct())
    texts = found.select(F.col("id").alias("doc_id"), F.col("words").alias("doc_words"))
    sides = (shifts.join(texts, "doc_id")
             .join(items.select(F.col("id").alias("item_id"), "words"), "item_id"))
    equal = F.transform("words", lambda w, i: F.coalesce(
        F.get("doc_words", i + F.col("shift")) == w, F.lit(False)).cast("int"))
    width = F.least(F.size("words"), F.lit(MIN_OVERLAP_WORDS))
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), F.size("words") - width + 1),
        lambda i: F.aggregate(F.slice("equal", i, width), F.lit(0), lambda a, b: a + b)))
    hits = (sides.withColumn("equal", equal).where(F.size("words") >= MIN_ITEM_WORDS)
            .where(100 * best >= SIMILARITY_PERCENT * width)
            .select("doc_id", "item_id", F.col("shift").alias("first_word"),
                    F.size("words").alias("n_words"),
                    F.aggregate("equal", F.lit(0), lambda a, b: a + b).alias("n_equal")))
    return hits.groupBy("doc_id", "item_id").agg(F.max_by(
        F.struct("first_word", "n_words", "n_equal"), F.struct("n_equal", -F.col("first_word"))).alias("best")
    ).select("doc_id", "item_id", "best.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with a passage of the benchmark, and the item it comes from."""
    return contaminated(corpus_table(spark, tables_dir, "documents"),
                        corpus_table(spark, tables_dir, "benchmark"))


def keep_clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without a passage of the benchmark."""
    found = contaminated(docs, corpus_table(spark, tables_dir, "benchmark"))
    found = stored(found.select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
