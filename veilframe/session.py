"""Recommended and required Spark session settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The legacy INT96 encoding has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Call-site capture makes every Column method cost eleven JVM calls instead of one.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_REDACTION_SETTING = "spark.sql.redaction.string.regex"
_BINARY_LITERAL_PATTERN = "(?:0x|X')[0-9A-F]{2,}"


def build_session(
    app_name: str = "veilframe", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Results do not depend on any of them."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_RECOMMENDED_CONFIG, **(settings or {})}
    )
    spark = builder.getOrCreate()
    redact_keys_in_plans(spark)
    return spark


def redact_keys_in_plans(spark: SparkSession) -> None:
    """Redact binary literals in printed logical plans, which would otherwise expose keys."""
    current_pattern = spark.conf.get(_REDACTION_SETTING)
    if not current_pattern:
        spark.conf.set(_REDACTION_SETTING, _BINARY_LITERAL_PATTERN)
    elif _BINARY_LITERAL_PATTERN not in current_pattern:
        spark.conf.set(
            _REDACTION_SETTING, f"(?:{current_pattern})|{_BINARY_LITERAL_PATTERN}"
        )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution does not tune.

    Use the user's setting if present, otherwise the core count. A cluster may still be scaling
    up, so outside local mode the fallback is never below Spark's default.
    """
    configured = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None):
        return configured
    return cores if is_local(spark) else max(cores, configured)


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply settings for the duration of the block, skipping any that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
