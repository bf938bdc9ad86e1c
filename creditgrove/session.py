"""Spark session creation and tuning. These settings affect performance only, not results."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# HotSpot does not JIT-compile methods over 8,000 bytes. Whole-stage codegen for twenty parsed columns exceeds that
# size and runs many times slower than the smaller methods that Spark falls back to with this limit set.
SQL_DEFAULTS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Settings that enable Delta Lake. The Delta JARs must be on the classpath.
DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and checkpoint directory come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    return apply_sql_defaults(builder.config(map=dict(settings or {})).getOrCreate())


def apply_sql_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``SQL_DEFAULTS`` for keys that are not already set on the session."""
    for key, value in _get_unset_settings(spark, SQL_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply ``defaults`` for keys that are not already set on the session."""
    return temporary_settings(spark, _get_unset_settings(spark, defaults))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, falling back to the default parallelism."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def _get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
