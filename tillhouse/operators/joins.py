"""Joins between a large table and smaller ones that may still be too large to broadcast."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.operators.frames import global_aggregate, get_shuffle_partitions

HOT_KEY_SAMPLE_FRACTION = 0.01
# Use several salts per task that a hot key would fill, to even out partition hash collisions.
SALTS_PER_TASK = 8


def attach(
    rows: DataFrame,
    lookups: Mapping[str, DataFrame],
    spread_by: Sequence[str] = ("row_id",),
    match_nulls: bool = False,
    hash_tasks: Mapping[str, int] | None = None,
) -> DataFrame:
    """Left-join lookup tables to ``rows``, matching each ``id`` to its join key in ``lookups``.

    Spark broadcasts a lookup whose size is within ``spark.sql.autoBroadcastJoinThreshold``. A
    larger one is shuffled, and hot keys such as a shared guest account are salted: their rows are
    distributed by a hash of ``spread_by``, and their lookup row is replicated for each salt.
    Join keys in ``hash_tasks`` use a shuffle hash join with that many partitions, avoiding a sort.
    """
    joined_df = rows
    for key, table in lookups.items():
        lookup_df = table.withColumnRenamed("id", "_id")
        join_condition = (
            col(key).eqNullSafe(col("_id")) if match_nulls else col(key) == col("_id")
        )
        if not fits_broadcast(lookup_df):
            salt_counts = estimate_hot_key_salts(rows, key)
            salt = pmod(xxhash64(*spread_by), _get_salt_count(key, salt_counts)).cast(
                "int"
            )
            lookup_salts = explode(
                sequence(lit(0), _get_salt_count("_id", salt_counts) - 1)
            )
            joined_df = joined_df.withColumn("_salt", salt)
            lookup_df = lookup_df.withColumn("_copy", lookup_salts)
            join_condition &= col("_salt") == col("_copy")
            if num_partitions := (hash_tasks or {}).get(key):
                joined_df = joined_df.repartition(num_partitions, key, "_salt")
                lookup_df = lookup_df.repartition(num_partitions, "_id", "_copy").hint(
                    "shuffle_hash"
                )
        joined_df = joined_df.join(lookup_df, join_condition, "left").drop(
            "_id", "_salt", "_copy"
        )
    return joined_df


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the broadcast threshold."""
    threshold = get_broadcast_threshold(rows)
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the session's broadcast threshold in bytes, negative if broadcasts are disabled."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimate_hot_key_salts(rows: DataFrame, key: str) -> dict:
    """Return a salt count for each value of ``key`` that would fill over half a shuffle partition.

    There can be at most two such values per partition. They are estimated from a sample, which
    affects only the partitioning and never the join result.
    """
    counts_df = (
        rows.select(key).sample(HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    tasks_filled = (
        col("count")
        * get_shuffle_partitions(rows)
        / global_aggregate(counts_df, F.sum("count"))
    )
    hot_keys = (
        counts_df.select(key, tasks_filled.alias("tasks"))
        .filter(col("tasks") > 0.5)
        .collect()
    )
    return {
        value: 2 ** math.ceil(math.log2(tasks * SALTS_PER_TASK))
        for value, tasks in hot_keys
    }


def null_safe_join(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on the ``key`` columns using null-safe equality, matching ``groupBy`` semantics."""
    aliases = {name: f"_other_{name}" for name in key}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(other_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def anti_join_null_safe(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``other_df``, using null-safe equality."""
    return null_safe_join(rows, other_df.select(*key), key, "left_anti")


def build_key_range_filter(other_df: DataFrame, column: str) -> Column:
    """Build a predicate that ``column`` is between its minimum and maximum in ``other_df``.

    When applied before joining a long history to a small batch, the bounds are pushed down to the
    Parquet reader, which skips the files that cannot match.
    """
    min_value, max_value = other_df.agg(F.min(column), F.max(column)).first()
    return (
        lit(False) if min_value is None else col(column).between(min_value, max_value)
    )


def _get_salt_count(column: str, salt_counts: dict) -> Column:
    """Look up each value's salt count. Counts are powers of two, so a few IN checks cover all."""
    values_by_count = defaultdict(list)
    for value, count in salt_counts.items():
        values_by_count[count].append(value)
    case_expr = when(isnull(column), salt_counts.get(None, 1))
    for count, values in values_by_count.items():
        case_expr = case_expr.when(col(column).isin(values), count)
    return case_expr.otherwise(1)
