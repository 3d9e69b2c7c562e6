"""Session settings the jobs are designed for.

Library functions never create a session; callers do.  ``recommended_conf``
lists the settings a cluster deployment should carry, and ``local_session``
builds a small local session with them, for tests and command-line runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: wall-clock timestamps in UTC, adaptive
# execution for skewed keys and small shuffles, and the RocksDB state store
# so streaming state can outgrow executor memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "1",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with the recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("cabweather")
    conf = recommended_conf(shuffle_partitions or cores)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
