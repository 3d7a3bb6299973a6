"""Spark session configuration tuned for the jobs. Results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These can only be set before Spark starts.
STARTUP_SETTINGS = {
    # Without this, AQE cannot detect skew when there are more than 2000 shuffle partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# These apply unless overridden by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Each task writes one file per decade, so large partitions are needed to avoid small files.
    # Small inputs are still distributed across all cores.
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "512m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Executor and shuffle partition settings are left to the cluster."""
    builder = SparkSession.builder.appName("thermotide")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
