"""Quality rules per document, and verdicts on whole hosts.

Each document is measured with built-in functions only.  Failures are then
counted per host, every host's failure rate is pulled towards the average of
all hosts by a beta prior fitted to those rates, and a host whose rate stays
above ``host_limit`` loses its remaining documents too.  The prior keeps a host
with two bad pages from being judged like one with two thousand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.llm.tables import corpus_table, stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
HOST_LIMIT = 0.8
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 3


def _covered(starts: Column) -> Column:
    """Words under three-word windows that begin at the ascending ``starts``."""
    first = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(
        starts, first,
        lambda seen, s: F.struct(
            (seen["words"] + s + WINDOW - F.greatest(seen["end"], s)).alias("words"),
            (s + WINDOW).alias("end")),
        lambda seen: seen["words"])


def measured(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """``doc`` (the whole input row), ``host`` and the measures of every document.

    A null text counts as empty: no words, so it fails.  Input columns stay
    inside ``doc``, so their names cannot clash with the measures.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        F.struct("*").alias("doc"), F.col(host).cast("string").alias("host"),
        F.array_remove(F.split(body, WHITE_SPACE), "").alias("words"),
        lines.alias("lines"),
        F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"))
    windows = F.when(
        F.size("words") >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW),
                    lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))
    ).otherwise(F.array().cast("array<bigint>"))
    hashed = split.select(
        "doc", "host", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"))
    placed = hashed.withColumn("placed", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeated = F.filter("placed", lambda w, k: (
        (w["h"] == F.get("placed", k - 1)["h"]) | (w["h"] == F.get("placed", k + 1)["h"])))
    n_repeat = F.coalesce(
        _covered(F.sort_array(F.transform(repeated, lambda w: w["i"]))), F.lit(0)).cast("long")
    return (placed.withColumn("n_repeat_words", n_repeat).drop("windows", "placed")
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
                100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))))


def host_rates(measures: DataFrame) -> DataFrame:
    """``host``, its documents and failures, and its failure rate after shrinking.

    The prior has the mean and variance of the hosts' own rates.  Hosts that
    all fail equally often get that common rate.  Rows without a host are left
    out and are never judged by one.
    """
    hosts = (measures.where(F.col("host").isNotNull()).groupBy("host")
             .agg(F.count("*").alias("n_docs"),
                  F.sum(F.col("base_failed").cast("long")).alias("n_failed")))
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread")).first()
    if not prior["spread"]:
        return hosts.withColumn("failure_rate", F.lit(prior["mean"]).cast("double"))
    weight = max(0.0, prior["mean"] * (1 - prior["mean"]) / prior["spread"] - 1)
    return hosts.withColumn("failure_rate", (F.col("n_failed") + weight * prior["mean"])
                            / (F.col("n_docs") + weight))


def judged(measures: DataFrame, host_limit: float = HOST_LIMIT) -> DataFrame:
    """Adds the host's ``failure_rate`` and the verdict ``kept`` to ``measured`` rows."""
    measures = stored(measures, "quality-measures")
    hosts = stored(host_rates(measures).select("host", "failure_rate"), "host-rates")
    bad_host = F.coalesce(F.col("failure_rate") > host_limit, F.lit(False))
    return (measures.join(hosts, "host", "left")
            .withColumn("kept", ~F.col("base_failed") & ~bad_host))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    measures = measured(corpus_table(spark, tables_dir, "documents"))
    # The text has been measured; only the id needs to be stored.
    return judged(measures.withColumn("doc", F.struct("doc.doc_id"))).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host", "failure_rate")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the rules, with their own columns."""
    return judged(measured(docs)).where("kept").select("doc.*")
