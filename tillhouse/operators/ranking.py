"""Top-N, sampling and running totals that avoid processing a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tillhouse.operators.joins import null_safe_join
from tillhouse.storage.scratch import materialize

SALT_BUCKETS_PER_GROUP = 256


def get_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows in a total order, ranked from 1 in ``rank_column``.

    Each task keeps its top rows in a heap, and only the final ``n`` rows are ranked.
    """
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(
        rank_column, F.row_number().over(Window.orderBy(*order_by))
    )


def get_top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group in a total order, ranked from 1.

    Spark first limits each input task to its own top rows. These are ranked per salt bucket and
    then per group, so even with a million input tasks, each task sees only a small part of a group.
    """

    def keep_top_n(candidates_df: DataFrame, *partition_by: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates_df.withColumn(rank_column, row_number).filter(
            col(rank_column) <= n
        )

    salted_df = df.withColumn(
        "_heat", pmod(spark_partition_id(), lit(SALT_BUCKETS_PER_GROUP))
    )
    return keep_top_n(
        keep_top_n(salted_df, *group_by, "_heat").drop("_heat", rank_column), *group_by
    )


def sample_per_group(
    df: DataFrame, group_by: Sequence[str], key: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows uniformly from each group, keeping smaller groups in full.

    The sample depends only on the seed and the unique ``key``, never on the physical data layout.
    """
    hashed_df = df.withColumn("_ticket", xxhash64(lit(seed), key))
    return get_top_n_per_group(
        hashed_df, group_by, ["_ticket", key], sample_size, "_draw"
    ).drop("_ticket", "_draw")


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amount_column: str,
    rising: str | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` and the ``running_total`` of ``amount_column`` in each group.

    ``amount_column`` must be non-null, ``order_by`` must be a total order within each group, and
    ``group_by`` may be empty. If ``rising`` names a column that is non-decreasing in that order,
    its value from the preceding row is added as ``previous``.

    A plain window would send each group, or the whole table, to one task. Instead, the rows are
    range-partitioned evenly and each partition is computed independently. A group that spans a
    partition boundary is then offset by its totals from the preceding partitions.
    """
    # Range boundaries are sampled, so materialize to give both passes the same partitions.
    partitioned_df = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    materialized_df = materialize(partitioned_df, "slices")
    partition_keys = ["_slice", *group_by]
    lag_column = col(rising) if rising else lit(0)

    partition_totals_df = materialized_df.groupBy(partition_keys).agg(
        count("*").alias("_rows"),
        F.sum(amount_column).alias("_total"),
        F.max(lag_column).alias("_last"),
    )
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = partition_totals_df.select(
        *partition_keys,
        F.sum("_rows").over(preceding_window).alias("_rows"),
        F.sum("_total").over(preceding_window).alias("_total"),
        F.max("_last").over(preceding_window).alias("_last"),
    ).filter(col("_rows").isNotNull())

    local_window = Window.partitionBy(partition_keys).orderBy(*order_by)
    cumulative_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_totals_df = materialized_df.withColumns(
        {
            "position": count("*").over(cumulative_window),
            "running_total": F.sum(amount_column).over(cumulative_window),
            "previous": lag(lag_column).over(local_window),
        }
    )
    # Only one group can span each boundary, so ``offsets_df`` has fewer rows than partitions.
    result_df = null_safe_join(
        local_totals_df, broadcast(offsets_df), partition_keys
    ).select(
        *df.columns,
        (col("position") + coalesce("_rows", lit(0))).alias("position"),
        (col("running_total") + coalesce("_total", lit(0))).alias("running_total"),
        coalesce("previous", "_last").alias("previous"),
    )
    return result_df if rising else result_df.drop("previous")
