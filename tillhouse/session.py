"""Spark session setup and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash joins when runtime sizes allow, to avoid sorting the order lines.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above 2,000 partitions Spark keeps only the mean size of shuffle blocks, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.parquet.compression.codec": "zstd",
    # Jobs that repeat their steps for each batch need more than the default 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return an isolated session with the config of ``spark``, overridden by ``settings``."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A reused session also lists cluster settings, which had no effect and cannot be set.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet compression codec, defaulting to the recommended one."""
    config_key = "spark.sql.parquet.compression.codec"
    return spark.conf.get(config_key, RECOMMENDED_SETTINGS[config_key])


def map_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run ``job`` on each item concurrently, so small jobs use cores left idle by large ones.

    Jobs inherit the caller's job group and scheduler pool. Results follow the order of ``items``.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run ``jobs`` with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
