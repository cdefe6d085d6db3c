"""Sums and exact distinct counts over multiple grouping sets.

A level identifies a grouping set by a bit mask of its rolled-up dimensions. The lowest bit
corresponds to the last dimension, as in SQL's ``grouping_id``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    getbit,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.operators.frames import union_all


def cube_levels(dimensions: Sequence[str]) -> list[int]:
    """Return a level for every subset of the dimensions, as in SQL's CUBE."""
    return list(range(2 ** len(dimensions)))


def rollup_levels(dimensions: Sequence[str]) -> list[int]:
    """Return a level for every prefix of the dimensions, as in SQL's ROLLUP."""
    return [2**num_rolled_up - 1 for num_rolled_up in range(len(dimensions) + 1)]


def compute_subtotals(
    df: DataFrame,
    dimensions: Sequence[str],
    levels: Sequence[int],
    sum_columns: Sequence[str],
    distinct_counts: Mapping[str, str],
) -> DataFrame:
    """Sum ``sum_columns`` and count the distinct non-null values of other columns at each level.

    The level is returned as ``rolled_up``. SQL's CUBE with distinct counts would shuffle every row
    once per level and count. Here, only pre-aggregated totals are replicated for each level.
    """
    levels_array = lit(list(levels))
    base_totals_df = df.groupBy(*dimensions).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    partial_dfs = [
        _expand_grouping_sets(base_totals_df, dimensions, levels_array, "rolled_up")
    ]
    for name, column in distinct_counts.items():
        counts_df = _count_distinct_by_varying_dimensions(
            df, column, dimensions, levels
        ).withColumnRenamed("count", name)
        matches_level = col("rolled_up").bitwiseAND(col("_varying")) == col("_merged")
        partial_dfs.append(
            _expand_grouping_sets(
                counts_df, dimensions, levels_array, "rolled_up"
            ).filter(matches_level)
        )
    return (
        union_all(partial_dfs)
        .groupBy("rolled_up", *dimensions)
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in distinct_counts),
        )
    )


def _count_distinct_by_varying_dimensions(
    df: DataFrame, column: str, dimensions: Sequence[str], levels: Sequence[int]
) -> DataFrame:
    """Count distinct values per cube cell, split by the ``_varying`` and ``_merged`` bit masks.

    ``_varying`` marks the dimensions in which a value's rows differ, and ``_merged`` marks which
    of those are rolled up. A value can only be double-counted along a varying dimension: an order
    often spans categories but rarely years. Values are deduplicated along those dimensions only,
    and counts are additive along the rest. Each value is shuffled once with its set of cells,
    whose size is bounded regardless of row count. Values with equal sets collapse into one row.
    """
    grouped_by_value = df.filter(isnotnull(column)).groupBy(column)
    cell_sets_df = grouped_by_value.agg(
        sort_array(collect_set(struct(*dimensions))).alias("_cells")
    )
    dimension_masks = {name: 2**bit for bit, name in enumerate(reversed(dimensions))}
    varying_mask = sum(
        when(size(array_distinct(col("_cells")[name])) > 1, mask).otherwise(0)
        for name, mask in dimension_masks.items()
    )
    rollup_masks = array_distinct(
        array([col("_varying").bitwiseAND(level) for level in levels])
    )

    def roll_up_cell(cell: Column) -> Column:
        is_retained = {
            name: col("_merged").bitwiseAND(dimension_masks[name]) == 0
            for name in dimensions
        }
        return struct(
            [when(is_retained[name], cell[name]).alias(name) for name in dimensions]
        )

    rolled_up_cells = array_distinct(transform("_cells", roll_up_cell))
    return (
        cell_sets_df.groupBy("_cells")
        .count()
        .withColumn("_varying", varying_mask)
        .withColumn("_merged", explode(rollup_masks))
        .select("_varying", "_merged", "count", inline(rolled_up_cells))
    )


def _expand_grouping_sets(
    df: DataFrame, dimensions: Sequence[str], levels: Column, level_column: str
) -> DataFrame:
    """Replicate each row for each level, setting that level's rolled-up dimensions to null."""
    masked_dimensions = {
        name: when(getbit(level_column, lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    return df.withColumn(level_column, explode(levels)).withColumns(masked_dimensions)
