"""Spark session configuration: size limits and tuning defaults for the library's jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

GROUP_ROW_LIMIT = "spark.parcelflow.groupRowLimit"
BROADCAST_BYTE_LIMIT = "spark.parcelflow.broadcastByteLimit"

# These settings affect performance only. Results are the same in any session.
_TUNING_CONFIG = {
    # Record tables have about 80 columns, and the JVM won't JIT-compile methods above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def group_row_limit(spark: SparkSession) -> int:
    """Return the maximum rows per group that a single task may sort. Larger groups are split."""
    return int(spark.conf.get(GROUP_ROW_LIMIT, "500000"))


def broadcast_byte_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTE_LIMIT, str(64 * 2**20)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each query's shuffle files are deleted as soon as it finishes."""
    return configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    config = {**_TUNING_CONFIG, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
