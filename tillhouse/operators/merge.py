"""Deduplication and upserts for merging incoming changes into stored data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.operators.joins import (
    null_safe_join,
    build_key_range_filter,
    anti_join_null_safe,
)
from tillhouse.operators.keys import split_by_bloom_filter


class ColumnTypeError(TypeError):
    """Raised when an incoming column's type differs from the stored type."""


def get_latest_records(
    df: DataFrame, key: Sequence[str], version_order: Sequence[str]
) -> DataFrame:
    """Return the latest record per key by ``version_order``, treating null as oldest.

    Spark applies the one-row limit in each input task before the shuffle, so a heavily duplicated
    key does not cause skew.
    """
    window = Window.partitionBy(*key).orderBy(*map(desc_nulls_last, version_order))
    ranked_df = df.withColumn("_place", row_number().over(window))
    return ranked_df.filter(col("_place") == 1).drop("_place")


def union_with_schema_evolution(target_df: DataFrame, delta_df: DataFrame) -> DataFrame:
    """Union by name, allowing missing columns. Raise ``ColumnTypeError`` on a type change."""
    target_types = dict(target_df.dtypes)
    for name, delta_type in delta_df.dtypes:
        if target_types.get(name, delta_type) != delta_type:
            raise ColumnTypeError(
                f"{name} is stored as {target_types[name]}, not as {delta_type}"
            )
    return target_df.unionByName(delta_df, allowMissingColumns=True)


def upsert(
    target_df: DataFrame,
    delta_df: DataFrame,
    key: Sequence[str],
    version_order: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``delta_df`` into ``target_df``, replacing matched rows entirely, including nulls.

    Without ``version_order``, the delta takes precedence and must have unique keys. With it, the
    latest row from either side is kept, so batches may contain duplicates and arrive out of order.
    """
    if version_order:
        return get_latest_records(
            union_with_schema_evolution(target_df, delta_df), key, version_order
        )
    return union_with_schema_evolution(
        anti_join_null_safe(target_df, delta_df, key), delta_df
    )


def upsert_sparse(
    target_df: DataFrame, delta_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert using a Bloom filter to avoid shuffling target rows that cannot match the delta.

    ``delta_df`` is read more than once and must not change between reads.
    """
    [(candidate_df, unmatched_df)] = split_by_bloom_filter(
        delta_df.select(*key), target_df
    )
    return union_with_schema_evolution(
        unmatched_df, upsert(candidate_df.hint("merge"), delta_df, key)
    )


def filter_new_records(
    target_df: DataFrame, delta_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``delta_df`` whose key is not in ``target_df``.

    An anti join alone would shuffle all target keys. Semi-joining to the delta's keys first lets
    Spark broadcast a small delta instead.
    """
    existing_df = null_safe_join(target_df, delta_df.select(*key), key, "left_semi")
    return anti_join_null_safe(delta_df, existing_df, key)


def add_upsert_outcomes(
    merged_df: DataFrame, before_df: DataFrame, delta_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add an ``outcome`` column to an upsert result: inserted, updated, unchanged or kept.

    Rows that cannot match a delta key are marked as kept without a shuffle. Only the keys of
    ``delta_df`` are read, since ``merged_df`` already contains its rows.
    """
    in_key_range = build_key_range_filter(delta_df, key[0]) | isnull(key[0])
    row_struct = struct(delta_df.columns)
    before_split, merged_split = split_by_bloom_filter(
        delta_df.select(*key),
        before_df.filter(in_key_range),
        merged_df.filter(in_key_range),
    )
    old_df = before_split.near.select(*key, row_struct.alias("_old"))
    delta_keys_df = null_safe_join(
        delta_df.select(*key, lit(True).alias("_delivered")), old_df, key
    )
    outcome = (
        when(isnull("_delivered"), "kept")
        .when(isnull("_old"), "inserted")
        .when(col("_old") == row_struct, "unchanged")
        .otherwise("updated")
    )
    labelled_df = null_safe_join(merged_split.near.hint("merge"), delta_keys_df, key)
    labelled_df = labelled_df.select(*merged_df.columns, outcome.alias("outcome"))
    unmatched_df = merged_df.filter(~in_key_range).union(merged_split.far)
    return labelled_df.unionByName(unmatched_df, allowMissingColumns=True).fillna(
        {"outcome": "kept"}
    )
