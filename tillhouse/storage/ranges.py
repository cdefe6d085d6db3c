"""Range partitioning of a table's files by key, so that an upsert rewrites few files.

IDs increase over time and corrections affect recent lines, so a daily batch falls into the last few
ranges. The target number of rows per range is fixed, regardless of table size.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

RANGE_ROWS_SETTING = "spark.tillhouse.rangeRows"
DEFAULT_RANGE_ROWS = 100_000
# Up to this many files, shuffling the rows costs less than the work needed to avoid the shuffle.
SMALL_FILE_COUNT = 4
CHUNKS_PER_FILE = 10
SAMPLED_CHUNKS = 1_000
# ``monotonically_increasing_id`` puts the row index in these low bits and the partition ID above.
ROW_BITS = 33


class KeyRange(NamedTuple):
    """Row count and key statistics for a file or an incoming batch."""

    rows: int
    has_nulls: bool = False
    low: int | str | None = None
    high: int | str | None = None

    def meets(self, other: "KeyRange") -> bool:
        """Return whether the ranges overlap or both contain null keys."""
        if self.has_nulls and other.has_nulls:
            return True
        both_have_bounds = self.low is not None and other.low is not None
        return both_have_bounds and self.low <= other.high and other.low <= self.high


def get_target_rows_per_file(spark: SparkSession) -> int:
    """Return the target row count per file. Files are capped at twice this count."""
    return int(spark.conf.get(RANGE_ROWS_SETTING, str(DEFAULT_RANGE_ROWS)))


def build_range_aggregates(rows: DataFrame, column: str | None) -> list[Column]:
    """Build the aggregates for a ``KeyRange``, or only the row count if ``column`` is None."""
    if column is None:
        return [F.count("*")]
    range_key = range_partition_value(rows, column)
    return [
        F.count("*"),
        F.count(range_key) < F.count("*"),
        F.min(range_key),
        F.max(range_key),
    ]


def in_ranges(rows: DataFrame, column: str, count: int) -> DataFrame:
    """Range-partition about ``count`` rows by ``column``, with one partition per output file."""
    num_files = max(math.ceil(count / get_target_rows_per_file(rows.sparkSession)), 1)
    return rows.repartitionByRange(num_files, range_partition_value(rows, column))


def kept_in_ranges(rows: DataFrame, column: str, count: int) -> DataFrame:
    """Apply ``in_ranges``, skipping the shuffle for large inputs already clustered by key.

    Call this and write the result within the same ``limit_task_size`` block.
    """
    if count > SMALL_FILE_COUNT * get_target_rows_per_file(
        rows.sparkSession
    ) and _is_clustered(rows, column, count):
        return rows
    return in_ranges(rows, column, count)


def sort_within_files(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort the rows within each output file, without moving rows between files."""
    if not columns:
        return rows
    row_in_partition = monotonically_increasing_id() % (1 << ROW_BITS)
    file_index = floor(
        row_in_partition / (2 * get_target_rows_per_file(rows.sparkSession))
    )
    return (
        rows.withColumn("_file", file_index)
        .sortWithinPartitions("_file", *columns)
        .drop("_file")
    )


def range_partition_value(rows: DataFrame, column: str) -> Column:
    """Return the range partitioning key: the value for integers and strings, otherwise a hash."""
    if isinstance(rows.schema[column].dataType, IntegralType | StringType):
        return col(column)
    return xxhash64(column)


def _is_clustered(rows: DataFrame, column: str, count: int) -> bool:
    """Return whether partitions can fill files and 90% of chunks span at most one file's keys.

    This is estimated by sampling chunks of consecutive rows, and affects only the file layout.
    """
    rows_per_file = get_target_rows_per_file(rows.sparkSession)
    indexed_df = rows.select(column, monotonically_increasing_id().alias("_row"))
    chunk_id = floor(col("_row") / math.ceil(rows_per_file / CHUNKS_PER_FILE)).alias(
        "_stretch"
    )
    range_key = range_partition_value(rows, column)
    partition_id = shiftright("_row", ROW_BITS)
    chunk_stats_df = indexed_df.groupBy(chunk_id).agg(
        F.min(range_key).alias("low"),
        F.max(range_key).alias("high"),
        F.max(partition_id).alias("task"),
    )
    sample = chunk_stats_df.dropna().orderBy(xxhash64("_stretch")).take(SAMPLED_CHUNKS)
    if (
        not sample
        or count / (max(chunk.task for chunk in sample) + 1) < rows_per_file / 4
    ):
        return False
    lower_bounds = sorted(chunk.low for chunk in sample)
    overlap_counts = [
        bisect_right(lower_bounds, chunk.high)
        - bisect_left(lower_bounds, chunk.low)
        - 1
        for chunk in sample
    ]
    return (
        sum(
            overlaps * count / len(sample) > rows_per_file
            for overlaps in overlap_counts
        )
        <= len(sample) / 10
    )
