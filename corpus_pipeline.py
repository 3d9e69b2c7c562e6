"""From raw documents to token ids: rules, near-duplicates, benchmark leaks, secrets, encoding.

Each stage takes what the one before kept and is stored as Parquet, so a run that
stops can be followed stage by stage and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabweather.llm import contamination, near_duplicates, pieces, quality, secrets
from cabweather.llm.tables import corpus_table, stored

STAGES = [
    ("quality rules", quality.keep_good_documents),
    ("near duplicates", near_duplicates.keep_one_of_each_group),
    ("benchmark decontamination", contamination.keep_clean_documents),
    ("secret scan", secrets.mask_live_secrets),
    ("sentencepiece encoding", pieces.encode_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
