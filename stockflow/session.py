"""SparkSession factory with defaults tuned for these jobs, which also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    # Capturing the Python call site for each column expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join over sort-merge join when one side's partitions are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep streaming state off-heap because it grows with the number of batches.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession, deferring to ``spark-submit`` if ``master`` is not given."""
    builder = SparkSession.builder.appName("stockflow").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_CONFIG.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
