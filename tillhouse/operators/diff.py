"""Diffing two snapshots of a table. Comparisons are null-safe and strings must match exactly."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.text import concat_true_condition_names
from tillhouse.operators.joins import get_broadcast_threshold, fits_broadcast
from tillhouse.operators.keys import split_by_bloom_filter
from tillhouse.storage.scratch import materialize

CHECKSUM_BUCKETS = 4096
BLOCK_BITS = 10
SUBBLOCK_BITS = 4


class TableComparison(NamedTuple):
    """Row counts from a comparison. A changed row counts as two differing rows, one per side."""

    left_rows: int
    right_rows: int
    differing_rows: int


def find_unmatched_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between the sides. ``surplus`` is left minus right."""
    return _compute_count_diff(_union_with_sign(left, right), left.columns)


def compare_tables(left: DataFrame, right: DataFrame) -> TableComparison:
    """Count the rows on each side and the rows found on only one side.

    A single scan hashes the rows into buckets by content and sums a 64-bit checksum per bucket.
    Only buckets with mismatched counts or checksums are shuffled and compared row by row, so equal
    tables of any size are verified without shuffling their rows.
    """
    columns = left.columns
    bucket = pmod(F.hash(*_null_safe_hash_inputs(columns)), lit(CHECKSUM_BUCKETS))
    bucketed = _union_with_sign(left, right).withColumn("_bucket", bucket)
    sign = col("_side")
    bucket_stats = bucketed.groupBy("_bucket").agg(
        count_if(sign > 0).alias("left"),
        count_if(sign < 0).alias("right"),
        _checksums_differ(columns),
    )
    left_rows, right_rows, mismatched_buckets = bucket_stats.agg(
        F.sum("left"),
        F.sum("right"),
        collect_list(when(col("differs"), col("_bucket"))),
    ).first()
    differing_rows = 0
    if mismatched_buckets:
        unmatched = _compute_count_diff(
            bucketed.filter(col("_bucket").isin(mismatched_buckets)), columns
        )
        differing_rows = unmatched.agg(F.sum(F.abs("surplus"))).first()[0]
    return TableComparison(left_rows or 0, right_rows or 0, differing_rows or 0)


def filter_to_differing_blocks(
    left: DataFrame, right: DataFrame, key: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Filter both sides to the blocks of 1,024 integer keys whose checksums differ.

    Tables that differ in few rows can then be compared without shuffling the unchanged data.
    Scattered differences affect most blocks, so large tables are filtered again in blocks of 16.
    """

    def find_differing_blocks(
        block: Column, left: DataFrame, right: DataFrame
    ) -> DataFrame:
        grouped = _union_with_sign(left.select(*columns), right).groupBy(
            block.alias("_block")
        )
        mismatched = grouped.agg(_checksums_differ(columns)).filter("differs")
        return materialize(mismatched.select("_block"), "blocks")

    block = shiftright(key, BLOCK_BITS)
    subblock = shiftright(key, SUBBLOCK_BITS)
    blocks = find_differing_blocks(block, left, right)
    filtered = [
        df.join(blocks, block == col("_block"), "left_semi") for df in (left, right)
    ]
    if get_broadcast_threshold(left) < 0 or fits_broadcast(left):
        return tuple(filtered)
    keyed = [df.withColumn("_block", subblock) for df in filtered]
    return tuple(
        p.near.drop("_block")
        for p in split_by_bloom_filter(
            find_differing_blocks(subblock, *filtered), *keyed
        )
    )


def diff_by_key(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the added, removed and changed keys, with the names of the changed columns."""
    value_cols = [name for name in old.columns if name != key]
    before = old.select(key, struct(value_cols).alias("old"))
    after = new.select(key, struct(value_cols).alias("new"))
    changed_cols = concat_true_condition_names(
        {name: ~col("old")[name].eqNullSafe(col("new")[name]) for name in value_cols}
    )
    added_or_removed = when(isnull("old"), "added").when(isnull("new"), "removed")
    return (
        before.join(after, key, "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            key,
            added_or_removed.otherwise("changed").alias("change_type"),
            when(added_or_removed.isNull(), changed_cols).alias("changed_columns"),
        )
    )


def _null_safe_hash_inputs(columns: Sequence[str]) -> list[Column | str]:
    """Return the columns plus a null flag for each, since Spark's hash functions skip nulls."""
    return [*columns, *map(isnull, columns)]


def _checksums_differ(columns: Sequence[str]) -> Column:
    """Return an aggregate that is true if the two sides' row counts or checksums differ.

    The high and low 32 bits of the hash are summed separately to avoid overflow.
    """
    checksum = xxhash64(*_null_safe_hash_inputs(columns))
    sign = col("_side")
    high = shiftright(checksum, 32)
    low = shiftright(shiftleft(checksum, 32), 32)
    differs = (F.sum(sign) != 0) | (F.sum(sign * high) != 0) | (F.sum(sign * low) != 0)
    return differs.alias("differs")


def _union_with_sign(left: DataFrame, right: DataFrame) -> DataFrame:
    signed_right = right.select(*left.columns, lit(-1).alias("_side"))
    return left.withColumn("_side", lit(1)).union(signed_right)


def _compute_count_diff(signed_df: DataFrame, columns: list[str]) -> DataFrame:
    count_diff = signed_df.groupBy(columns).agg(F.sum("_side").alias("surplus"))
    return count_diff.filter(col("surplus") != 0)
