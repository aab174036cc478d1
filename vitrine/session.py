"""Session settings the jobs are designed for.

The jobs never depend on the session's time zone or ANSI mode: timestamps are
zone-less and parsing fails explicitly. The settings below only steer
execution: adaptive execution re-plans joins and partition counts from real
sizes, splits skewed join partitions, and broadcasts a join side only when its
measured size is under the threshold.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "vitrine", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; explicit ``conf`` entries win.

    Settings already present in the cluster's defaults are kept unless given here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
