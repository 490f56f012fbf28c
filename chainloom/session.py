"""Build a SparkSession tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer shuffled hash join to sort-merge join if every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Outputs and inputs are bucketed by hash, which is only part of their join key.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Followers, streams and iterative jobs reuse more plans than the default codegen cache holds,
    # and an isolated class loader would prevent a stream from sharing the compiled code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "chainloom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session; the master and resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def changed_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override a session's SQL settings for the duration of a ``with`` block."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
