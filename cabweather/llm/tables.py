"""Reading the corpus tables, and storing intermediate ones in the shared folder."""

from __future__ import annotations

import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from cabweather.sources.storage import run_folder
from cabweather.sources.tables import table_path


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the corpus tables, such as ``documents`` or ``embeddings``."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str, options: dict | None = None) -> DataFrame:
    """``df`` written once under ``spark.checkpoint.dir`` and read back.

    The files outlive any executor, later uses do not compute ``df`` again,
    and their size tells Spark whether a join may broadcast them.
    """
    path = run_folder(df.sparkSession, name)
    df.write.options(**options or {}).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_files(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that Spark wrote, and the folder's path there.

    Spark names S3 stores by ``s3a:`` or ``s3n:``, Arrow by ``s3:``.
    """
    scheme, mark, rest = path.partition("://")
    return fs.FileSystem.from_uri(f"s3{mark}{rest}" if scheme in ("s3a", "s3n") else path)


def shared_dataset(path: str) -> ds.Dataset:
    """A stored Parquet table, for tasks that read it block by block."""
    files, folder = shared_files(path)
    return ds.dataset(folder, filesystem=files, format="parquet")
