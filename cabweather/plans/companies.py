"""One name for every spelling of a cab company."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabweather.functions.dates import DEFAULT_AS_OF
from cabweather.operators.aggregates import money_sum
from cabweather.plans.common import RunContext
from cabweather.schemas import MONEY


def name_key(name: str) -> str:
    """A name's letters and digits, without accents and in lower case.

    >>> name_key("Çity-Cab, Inc. 7")
    'citycabinc7'
    """
    bare = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return "".join(c for c in bare.lower() if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


@F.pandas_udf(T.StringType())
def _name_keys(names: pd.Series) -> pd.Series:
    return names.map(name_key)


def resolved_companies(trips: DataFrame) -> DataFrame:
    """Each company text of ``trips`` with the most frequent spelling of its company.

    Spellings that differ in case, accents, spaces or punctuation name one company.  A text
    without a letter or digit names only itself.  Of equally frequent spellings the first in
    code-point order counts.  Spark has no Unicode decomposition, so keys are built in
    Python, once for each distinct text.
    """
    texts = trips.where(F.col("company").isNotNull()).groupBy("company").agg(
        F.count(F.lit(1)).alias("trips"), money_sum().alias("income"))
    key = _name_keys("company")
    keyed = texts.withColumn("key", key).withColumn("alone", F.when(F.col("key") == "", F.col("company")))
    company = Window.partitionBy("key", "alone")
    by_use = company.orderBy(F.desc("trips"), "company")
    return keyed.select(
        "company", F.first("company").over(by_use).alias("resolved_name"), "trips",
        F.sum("trips").over(company).alias("company_trips"),
        F.sum("income").over(company).cast(MONEY).alias("company_income"))


def company_name_resolution(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Company spellings of the window's clean trips under one name, with real trips and income."""
    return resolved_companies(RunContext(spark, tables_dir, as_of).clean_trips())
