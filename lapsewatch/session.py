"""SparkSession setup for the CLI and the tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, which very wide projections would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Hyperparameter searches and streaming queries reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_spark_session(
    config_overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended config. Job results do not depend on it."""
    spark_config = {**DEFAULT_SPARK_CONFIG, **(config_overrides or {})}
    return (
        SparkSession.builder.appName("lapsewatch")
        .config(map=spark_config)
        .getOrCreate()
    )
