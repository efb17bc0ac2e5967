"""Spark session tuning for these jobs. These settings never affect results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Spark's default size estimate for a source without size statistics, such as a database.
_UNKNOWN_SIZE_BYTES = 2**63 - 1
_MAX_PARTITIONS = 2**18
# A narrow numeric row takes about five bytes on disk and up to 40x that in a hash table.
NARROW_BYTES_PER_TASK = 8 * 2**20

DEFAULT_SPARK_CONF = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster configuration override ``DEFAULT_SPARK_CONF``."""
    builder = SparkSession.builder.appName("loopledger").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    _apply_conf_defaults(spark, DEFAULT_SPARK_CONF)
    return spark


def default_partition_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, with a minimum of one partition per core.

    Used where Spark cannot size partitions itself. Spark's default of 200 is ignored in local mode.
    """
    default = 1 if is_local_mode(spark) else 200
    configured = int(spark.conf.get(SHUFFLE_PARTITIONS, None) or default)
    return max(configured, spark.sparkContext.defaultParallelism)


def estimate_partition_count(rows: DataFrame, bytes_per_partition: int) -> int:
    """Estimate a partition count for ``rows``, targeting ``bytes_per_partition`` of its source files.

    The result is at least ``default_partition_count``. It is rounded up to a power of two so that any two hash
    partitionings sized this way align: one count always divides the other.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        _estimate_plan_bytes(leaves.apply(index)) for index in range(leaves.size())
    ]
    num_partitions = min(
        sum(size for size in sizes if size < _UNKNOWN_SIZE_BYTES)
        // bytes_per_partition,
        _MAX_PARTITIONS,
    )
    return (
        1
        << (
            max(default_partition_count(rows.sparkSession), num_partitions) - 1
        ).bit_length()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_plan_bytes(rows._jdf.queryExecution().optimizedPlan()) <= threshold


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    applied_keys = _apply_conf_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def small_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Temporarily reduce task sizes for aggregating and joining the narrow rows of ``inputs``.

    Spark sizes scans, shuffles and broadcasts by compressed bytes, so a single task can receive tens of millions
    of narrow rows. These settings scale the task count with the input instead. Smaller limits already set on the
    session are preserved, and a scan cannot be split below the row group size of its files.
    """
    spark = inputs[0].sparkSession
    size_limits = {
        "spark.sql.files.maxPartitionBytes": NARROW_BYTES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": NARROW_BYTES_PER_TASK,
        "spark.sql.autoBroadcastJoinThreshold": NARROW_BYTES_PER_TASK // 8,
    }
    original = {
        key: spark.conf.get(key, None) for key in [*size_limits, SHUFFLE_PARTITIONS]
    }
    settings = {
        key: min(size, _get_conf_bytes(spark, original[key] or str(size)))
        for key, size in size_limits.items()
    }
    # Rows are about four times larger in a shuffle than in the source files.
    settings[SHUFFLE_PARTITIONS] = max(
        estimate_partition_count(df, NARROW_BYTES_PER_TASK // 4) for df in inputs
    )
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_conf_bytes(spark: SparkSession, setting: str) -> int:
    """Parse a size setting such as ``64m`` into bytes. Return -1 for a negative value (feature disabled)."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return -1 if setting.startswith("-") else java_utils.byteStringAsBytes(setting)


def _apply_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
