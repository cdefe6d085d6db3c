"""Input-based task sizing, so that more data produces more tasks rather than larger ones.

These settings are session-scoped. Jobs running concurrently with an override may therefore use
its task sizes too, which never changes their results.
"""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Compressed bytes. Rows take 10-20x as much memory in a sort or a hash table.
TASK_BYTES = 16 << 20
# Rows are about 4x larger in a shuffle than in Parquet.
SHUFFLE_EXPANSION_FACTOR = 4
# Aggregations read few columns, and partial aggregation is more effective on larger splits.
AGGREGATION_SPLIT_BYTES = 4 * TASK_BYTES
# A key-only row takes about 5 bytes in a shuffle and 80 in a sort.
KEY_JOIN_TASK_BYTES = TASK_BYTES // 8
MAX_SHUFFLE_PARTITIONS = 20_000
TINY_FILE_BYTES = 256 << 10

MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_lock = Lock()
# Maps (session, setting) to the original value followed by the active overrides.
_active_overrides: dict[tuple, list] = {}


@contextmanager
def temporarily(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Temporarily apply ``settings``. Contexts in different threads may exit in any order."""
    jvm_session = spark._jsparkSession
    with _lock:
        for name, value in settings.items():
            _active_overrides.setdefault(
                (jvm_session, name), [spark.conf.get(name, None)]
            ).append(value)
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _lock:
            for name, value in settings.items():
                values = _active_overrides[jvm_session, name]
                del values[values.index(value, 1)]
                if len(values) == 1:
                    del _active_overrides[jvm_session, name]
                if values[-1] is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, values[-1])


def one_file_per_task(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit each task to one input file, preserving data clustering in the output."""
    return temporarily(spark, {OPEN_COST_SETTING: 1 << 30})


def limit_split_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap each task's file input at about ``TASK_BYTES``, regardless of file count."""
    return temporarily(spark, _build_split_settings(spark, TASK_BYTES))


def limit_task_size(
    df: DataFrame, task_bytes: int = TASK_BYTES
) -> AbstractContextManager:
    """Temporarily cap the tasks that process ``df`` at about ``task_bytes`` each.

    Unless the input files are tiny, each task reads at most one, as with ``one_file_per_task``.
    """
    spark = df.sparkSession
    input_bytes = _estimate_input_bytes(df)
    settings = _build_split_settings(spark, task_bytes) | _build_shuffle_settings(
        spark, input_bytes, task_bytes
    )
    if input_bytes > TINY_FILE_BYTES * len(df._jdf.inputFiles()):
        settings[OPEN_COST_SETTING] = task_bytes
    return temporarily(spark, settings)


def limit_aggregation_task_size(df: DataFrame) -> AbstractContextManager:
    """Like ``limit_task_size``, but for aggregations and lookups, whose tasks may read several files."""
    spark = df.sparkSession
    shuffle_settings = _build_shuffle_settings(
        spark, _estimate_input_bytes(df), TASK_BYTES
    )
    return temporarily(
        spark, _build_split_settings(spark, AGGREGATION_SPLIT_BYTES) | shuffle_settings
    )


def limit_key_join_task_size(spark: SparkSession) -> AbstractContextManager:
    """Keep key-only join tasks small within ``limit_task_size`` or ``limit_aggregation_task_size``.

    AQE coalesces partitions by shuffle size and would otherwise assign millions of keys to one task.
    """
    return temporarily(spark, {ADVISORY_PARTITION_SIZE_SETTING: KEY_JOIN_TASK_BYTES})


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input file size of ``df``, ignoring sources of unknown size."""
    default_size = _get_sql_conf(df.sparkSession).defaultSizeInBytes()
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = [leaf_nodes.apply(i) for i in range(leaf_nodes.size())]
    sizes = [
        int(scan.stats().sizeInBytes())
        for scan in scans
        if scan.nodeName().startswith("Logical")
    ]
    return sum(size for size in sizes if size < default_size)


def _build_split_settings(spark: SparkSession, task_bytes: int) -> dict[str, int]:
    return {
        MAX_PARTITION_BYTES_SETTING: min(
            _get_sql_conf(spark).filesMaxPartitionBytes(), task_bytes
        )
    }


def _build_shuffle_settings(
    spark: SparkSession, input_bytes: int, task_bytes: int
) -> dict[str, int]:
    num_partitions = min(
        input_bytes * SHUFFLE_EXPANSION_FACTOR // task_bytes, MAX_SHUFFLE_PARTITIONS
    )
    return {
        ADVISORY_PARTITION_SIZE_SETTING: task_bytes,
        INITIAL_PARTITIONS_SETTING: max(
            _get_sql_conf(spark).numShufflePartitions(), num_partitions
        ),
    }


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()
