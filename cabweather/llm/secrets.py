"""Credentials in texts, judged by how widely each value is copied.

Patterns find candidates; the corpus decides what they mean.  A value that turns
up with many owners is an example that people copy from documentation.  One that
stays with few owners and is no placeholder may still work, so it is reported as live.
After ``token:`` or ``secret:`` plain prose may follow as well, so an assigned value of
letters alone is a mere word if texts also use it elsewhere.
Everything runs as built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.llm.tables import corpus_table, stored

# kind: pattern, group that holds the value, fewest characters of that group.
# The first three are general; "issued" has formats that services give their keys.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 1, 16),
    "hex": (r"[0-9a-f]{32,}", 1, 32),
    "issued": (r"gh[opsu]_[A-Za-z0-9]{36}|xox[abps]-[A-Za-z0-9-]{20,}|sk_live_[A-Za-z0-9]{20,}", 1, 1),
}
BASE_KINDS = ("assign", "access", "hex")
FIXED_KINDS = ("access", "issued")   # the format alone shows that the value is a key
# Assigned values that stand for a secret: filler words, one or two repeated
# characters, counted-up digits, or names that code reads the secret from.
PLACEHOLDER = (r"(?i)^(?:(?:your|my|the|some|user|db|admin|access|auth|api|client|key|token|secret|password|"
               r"passwd|pass|change|me|this|example|sample|dummy|fake|test|placeholder|insert|enter|replace|with|here|"
               r"todo|none|null|nil|true|false|undefined|unknown|redacted|masked|hidden|removed|required|optional|"
               r"string|value|default|x{3,}+|an?|[+/_.=-])++|(.)\1*(?:(.)(?:\1|\2)*)?|0?123456789?0*|"
               r"(?:self|this|os|process|env|config|settings|args|options|request)\.[a-z_.]+)$")
SPAN = "struct<start:int,end:int,rank:int,kind:string,value:string>"
EXAMPLE_OWNERS = 5       # owners from which a value counts as a copied example
MIN_DISTINCT_CHARS = 6   # a random-looking value has at least so many different characters
MASK = "[secret]"
# Words as long as the shortest assigned value, and values that are such a word.
WORD = r"[A-Za-z](?:-?[A-Za-z]){7,}"
WORD_VALUE = rf"^({WORD})[+/_.=-]*$"


def _spans(text: Column, kind: str) -> Column:
    """Matches of one kind, left to right, as code point spans.

    Each step of the search takes the text up to the next match and the match
    itself, so adding up the lengths gives every position.
    """
    pattern, group, least = KINDS[kind]
    steps = rf"(?s)(.*?)(?:({pattern})|\z)"
    pieces = F.arrays_zip(*[
        F.regexp_extract_all(text, F.lit(steps), F.lit(g)).alias(name)
        for g, name in ((1, "gap"), (2, "match"), (group + 1, "value"))])
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(seen: Column, p: Column) -> Column:
        begin = seen["at"] + F.char_length(p["gap"])
        end = begin + F.char_length(p["match"])
        span = F.struct(begin.alias("start"), end.alias("end"),
                        F.lit(list(KINDS).index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                        p["value"].alias("value"))
        long_enough = F.char_length(p["value"]) >= least
        return F.struct(end.alias("at"), F.when(long_enough, F.array_append(seen["spans"], span))
                        .otherwise(seen["spans"]).alias("spans"))

    found = F.aggregate(pieces, start, step, lambda seen: seen["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def scanned(docs: DataFrame, text: str = "text", owner: str = "source",
            repository: str = "source") -> DataFrame:
    """``doc_id``, ``owner``, ``repository`` and the ``spans`` of every text, in order.

    A null text is empty and has none.  Spans of different kinds may overlap.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        "doc_id", F.col(owner).cast("string").alias("owner"),
        F.col(repository).cast("string").alias("repository"),
        F.sort_array(F.concat(*[_spans(body, kind) for kind in KINDS])).alias("spans"))


def mere_words(scans: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """``word``: assigned values of letters alone that the texts also use otherwise."""
    assigned = scans.select(F.explode("spans").alias("span")).where("span.kind = 'assign'").select(
        F.lower(F.regexp_extract("span.value", WORD_VALUE, 1)).alias("word")).where("word != ''")
    assigned = stored(assigned.groupBy("word").agg(F.count("*").alias("n_assigned")), "assigned-words")
    # Only those words of the texts are counted, so few rows are shuffled.
    used = docs.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word")).select(
        F.lower("word").alias("word")).join(assigned.select("word"), "word", "left_semi")
    counts = used.groupBy("word").agg(F.count("*").alias("n_used"))
    return assigned.join(counts, "word").where("n_used > n_assigned").select("word")


def findings(scans: DataFrame, words: DataFrame | None = None, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Every span with its value's spread over the corpus and a verdict.

    ``example``: at least ``example_owners`` owners have the value.  ``live``:
    fewer have it, and it has the fixed format of a key, looks random or is an
    assigned value other than a placeholder.  ``weak``: the rest, such as ``changeme``
    and the mere ``words``.  A missing owner counts as one owner of its own.
    """
    spans = (scans.where(F.size("spans") > 0)
             .select("doc_id", "owner", "repository", F.explode("spans").alias("span"))
             .withColumn("value_sha256", F.sha2("span.value", 256)).distinct())
    holders = (spans.groupBy("value_sha256", "owner", "repository").agg(F.count("*").alias("n"))
               .withColumn("owner", F.coalesce("owner", F.lit("")))
               .groupBy("value_sha256").agg(F.countDistinct("owner").alias("n_owners"),
                                            F.count("*").alias("n_repositories")))
    value, kind = F.col("span.value"), F.col("span.kind")
    random = value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (
        F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARS)
    spans = spans.join(holders, "value_sha256")
    mere = F.lit(False)
    if words is not None:
        spans = spans.join(words.select(F.col("word").alias("mere_word")), F.col("mere_word") == F.lower(
            F.regexp_extract(value, WORD_VALUE, 1)), "left")
        mere = F.col("mere_word").isNotNull()
    live = random | kind.isin(*FIXED_KINDS) | ((kind == "assign") & ~value.rlike(PLACEHOLDER) & ~mere)
    return spans.select(
        "doc_id", "owner", "repository", "span.*", "value_sha256", "n_owners", "n_repositories",
        F.when(F.col("n_owners") >= example_owners, "example").when(live, "live")
        .otherwise("weak").alias("verdict")).drop("rank")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of every document, and how many of their values look live or copied."""
    docs = corpus_table(spark, tables_dir, "documents")
    scans = stored(scanned(docs), "secret-scans")
    verdicts = findings(scans, mere_words(scans, docs)).groupBy("doc_id").agg(
        F.count_if(F.col("verdict") == "live").alias("n_live"),
        F.count_if(F.col("verdict") == "example").alias("n_example"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return scans.join(verdicts, "doc_id", "left").select(
        "doc_id", *[of(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
        F.coalesce("n_example", F.lit(0)).alias("n_example"))


def masked_text(text: Column, spans: Column) -> Column:
    """``text`` with ``[secret]`` in place of every span (start, end), given in ascending order.

    Overlapping spans have one mask together.
    """
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        apart = s["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(apart, F.concat(done["out"], between, F.lit(MASK))).otherwise(done["out"]).alias("out"))

    return F.aggregate(spans, begin, step, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))


def mask_live_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents; the places in their texts where live-looking values stand read ``[secret]``.

    Rows that repeat an id are masked alike, so they should be copies.
    """
    scans = stored(scanned(docs), "secret-scans")
    # A value is the last part of its match.
    place = F.struct((F.col("end") - F.char_length("value")).alias("start"), "end")
    live = findings(scans, mere_words(scans, docs)).where("verdict = 'live'").groupBy(
        F.col("doc_id").alias("id")).agg(F.array_sort(F.collect_set(place)).alias("places"))
    live = stored(live, "live-secrets")
    text = F.when(F.col("places").isNull(), F.col("doc.text")).otherwise(masked_text(F.col("doc.text"), F.col("places")))
    changed = (docs.select(F.struct("*").alias("doc"))
               .join(live, F.col("doc.doc_id") == F.col("id"), "left").withColumn("new", text))
    new = {"text": F.col("new"),
           "n_chars": F.when(F.col("places").isNull(), F.col("doc.n_chars"))
           .otherwise(F.char_length("new")).cast("long")}
    return changed.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
