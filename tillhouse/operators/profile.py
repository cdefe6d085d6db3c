"""Data profiling for columns and candidate keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    shiftright,
    stack,
    when,
)

from tillhouse.operators.frames import create_literal_df, union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's type, null count, exact distinct count and whether it is a unique key.

    Each table is scanned once. Its values are unpivoted into a single column and pre-aggregated
    within each task, so low-cardinality columns add almost nothing to the shuffle.
    """
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        stack_args = []
        for ordinal, (column, data_type) in enumerate(df.dtypes, start=1):
            stack_args += [lit(len(column_metadata)), col(column).cast("string")]
            column_metadata.append(
                (len(column_metadata), table_name, column, ordinal, data_type)
            )
        stack_expr = stack(lit(len(df.columns)), *stack_args)
        unpivoted_dfs.append(df.select(stack_expr.alias("slot", "value")))

    value_counts_df = union_all(unpivoted_dfs).groupBy("slot", "value").count()
    stats_df = value_counts_df.groupBy("slot").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(isnull("value"), col("count"))).alias("n_null"),
        count("value").alias("n_distinct"),
    )
    schema = (
        "slot int, table_name string, column_name string, ordinal int, data_type string"
    )
    metadata_df = create_literal_df(stats_df.sparkSession, column_metadata, schema)
    is_key = (col("row_count") > 0) & (col("n_distinct") == col("row_count"))
    return (
        metadata_df.join(stats_df, "slot", "left")
        .drop("slot")
        .fillna(0)
        .withColumn("is_key", is_key)
    )


def audit_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a one-row summary of the duplicate and null keys that would affect a merge."""
    has_complete_key = lit(True)
    for column in key:
        has_complete_key &= isnotnull(column)
    row_count = col("count")

    def sum_if(condition: Column, amount: Column) -> Column:
        return coalesce(F.sum(when(condition, amount)), lit(0))

    key_counts_df = df.groupBy(*key).count()
    audit_df = key_counts_df.agg(
        lit("+".join(key)).alias("candidate"),
        sum_if(~has_complete_key, row_count).alias("null_key_rows"),
        count_if(has_complete_key).alias("distinct_keys"),
        count_if(has_complete_key & (row_count > 1)).alias("repeated_keys"),
        sum_if(has_complete_key, row_count - 1).alias("rows_lost"),
    )
    return audit_df.withColumn(
        "is_safe", (col("null_key_rows") == 0) & (col("rows_lost") == 0)
    )


def has_duplicate_integers(df: DataFrame, column: str) -> bool:
    """Return whether an integer column has duplicate non-null values. The check is exact.

    Values are aggregated into bitmaps of 64 consecutive integers, which greatly reduces the
    shuffle for dense ids. A bitmap with fewer set bits than rows indicates a duplicate.
    """
    bit_position = col(column).bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_position)
    has_duplicate = count(column) > bit_count(bit_or(bit_mask))
    blocks_df = df.groupBy(shiftright(column, 6)).agg(has_duplicate.alias("has_repeat"))
    return blocks_df.filter("has_repeat").count() > 0


def find_frequent_values(df: DataFrame, min_share: float) -> DataFrame:
    """Return each string column's non-null values that occur in at least ``min_share`` of rows.

    The first pass finds candidates with no false negatives, using a fixed number of counters
    (Karp, Shenker and Papadimitriou, 2003). The second pass counts only those candidates. Neither
    pass shuffles the long tail of rare values.
    """
    candidates_per_column = df.stat.freqItems(df.columns, min_share / 2).first()
    candidates_df = df.withColumns(
        {
            column: when(col(column).isin(candidates), col(column))
            for column, candidates in zip(
                df.columns, candidates_per_column, strict=True
            )
        }
    )
    unpivoted_df = candidates_df.unpivot([], None, "column_name", "value")
    counts_df = unpivoted_df.groupBy("column_name", "value").count()
    total_rows = F.sum("count").over(Window.partitionBy("column_name"))
    shares_df = counts_df.withColumn("_share", col("count") / total_rows)
    return shares_df.filter(isnotnull("value") & (col("_share") >= min_share)).drop(
        "_share"
    )
