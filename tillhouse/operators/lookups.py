"""Joins between a large table and dimensions that are too large for a regular broadcast.

Spark's hash table uses over a hundred bytes per row. Packed into arrays, with low-cardinality
label columns dictionary-encoded, a product and its category take about twenty. The order lines
can then be joined without a shuffle, preserving their order.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.operators.frames import get_shuffle_partitions
from tillhouse.operators.joins import (
    attach,
    get_broadcast_threshold,
    fits_broadcast,
    null_safe_join,
)
from tillhouse.storage.scratch import materialize
from tillhouse.tasks import TASK_BYTES

PACKED_BYTES_SETTING = "spark.tillhouse.packedLookupBytes"
DEFAULT_PACKED_BYTES = 128 << 20
IDS_PER_BUCKET = 16
# Columns with at most this many distinct values are treated as labels and dictionary-encoded.
MAX_LABELS = 5_000
HASH_TABLE_ROW_BYTES = 128


class PackedLookup(NamedTuple):
    """A lookup table packed into ``count`` hash buckets.

    Each id is stored with its unencoded ``own`` columns and a code into the ``labels`` dictionary.
    """

    buckets: DataFrame
    count: int
    own: Sequence[str]
    labels: DataFrame

    def attach_to(self, df: DataFrame, key: str) -> DataFrame:
        join_condition = _hash_bucket(key, self.count) == col("_bucket")
        joined_df = df.join(broadcast(self.buckets), join_condition, "left")
        index = array_position("_id", col(key)).cast("int") - 1
        unpacked_df = joined_df.withColumns(
            {name: get(name, index) for name in (*self.own, "_label")}
        )
        decoded_df = unpacked_df.drop("_bucket", "_id").join(
            broadcast(self.labels), "_label", "left"
        )
        return decoded_df.drop("_label")


def join_dimensions(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join dimensions to ``df``, giving the same result as ``attach`` with fewer shuffles.

    A lookup whose measured packed size is within ``spark.tillhouse.packedLookupBytes`` is
    broadcast. A larger one uses a shuffle hash join with bounded partition sizes, which avoids
    sorting ``df``. Falls back to plain ``attach`` if broadcasts are disabled.
    """
    max_bytes = int(
        df.sparkSession.conf.get(PACKED_BYTES_SETTING, str(DEFAULT_PACKED_BYTES))
    )
    packed_lookups, hash_tasks = {}, {}
    for key, table in lookups.items():
        is_string_key = dict(df.dtypes)[key] == dict(table.dtypes)["id"] == "string"
        if (
            not is_string_key
            or get_broadcast_threshold(df) < 0
            or fits_broadcast(table)
        ):
            continue
        lookup = table.withColumnRenamed("id", "_id").dropna(subset="_id")
        row_count, column_sizes, label_columns = _compute_lookup_stats(lookup)
        remaining_bytes = (
            max_bytes
            - 4 * row_count
            - sum(
                size for name, size in column_sizes.items() if name not in label_columns
            )
        )
        if remaining_bytes > 0 and (
            packed := _pack_lookup(lookup, row_count, label_columns, remaining_bytes)
        ):
            packed_lookups[key] = packed
        else:
            hash_tasks[key] = max(
                get_shuffle_partitions(df),
                math.ceil(sum(column_sizes.values()) / TASK_BYTES),
            )
    regular_lookups = {
        key: table for key, table in lookups.items() if key not in packed_lookups
    }
    joined_df = attach(df, regular_lookups, hash_tasks=hash_tasks)
    for key, lookup in packed_lookups.items():
        joined_df = lookup.attach_to(joined_df, key)
    added_columns = [
        name for table in lookups.values() for name in table.columns if name != "id"
    ]
    return (
        joined_df.select(*df.columns, *added_columns) if packed_lookups else joined_df
    )


def _compute_lookup_stats(
    lookup_df: DataFrame,
) -> tuple[int, dict[str, int], list[str]]:
    """Return the row count, each column's packed size in bytes, and the label columns."""

    def build_column_stats(name: str, data_type: str) -> Column:
        string_bytes = (
            coalesce(octet_length(name), lit(0)) if data_type == "string" else lit(0)
        )
        size = coalesce(F.sum(8 + 8 * ceil(string_bytes / 8)), lit(0))
        return array(size, approx_count_distinct(name))

    row_count, *stats = lookup_df.agg(
        F.count("*"), *(build_column_stats(*c) for c in lookup_df.dtypes)
    ).first()
    stats_by_column = dict(zip(lookup_df.columns, stats, strict=True))
    label_columns = [
        name
        for name, (_, cardinality) in stats_by_column.items()
        if name != "_id" and cardinality <= MAX_LABELS
    ]
    return (
        row_count,
        {name: size for name, (size, _) in stats_by_column.items()},
        label_columns,
    )


def _pack_lookup(
    lookup_df: DataFrame, row_count: int, label_columns: list[str], remaining_bytes: int
) -> PackedLookup | None:
    """Pack a lookup table into hash buckets.

    Return None if the label dictionary exceeds ``remaining_bytes`` or there are duplicate ids.
    """
    lookup_df = lookup_df.withColumn(
        "_labels", struct(lit(0).alias("_any"), *label_columns)
    )
    dictionary_df = lookup_df.select("_labels").distinct()
    if dictionary_df.count() * HASH_TABLE_ROW_BYTES > remaining_bytes:
        return None
    label_code = monotonically_increasing_id().cast("int")
    dictionary_df = materialize(
        dictionary_df.repartition(1).withColumn("_label", label_code), "labels"
    )

    unencoded_columns = lookup_df.drop("_id", "_labels", *label_columns).columns
    fields = ["_id", "_label", *unencoded_columns]
    num_buckets = row_count // IDS_PER_BUCKET + 1
    buckets_df = (
        null_safe_join(lookup_df, broadcast(dictionary_df), ["_labels"])
        .groupBy(_hash_bucket("_id", num_buckets).alias("_bucket"))
        .agg(collect_list(struct(fields)).alias("entries"))
        .select("_bucket", *(col("entries")[name].alias(name) for name in fields))
    )
    buckets_df = materialize(buckets_df, "packed")
    if not buckets_df.filter(F.size(array_distinct("_id")) < F.size("_id")).isEmpty():
        return None
    return PackedLookup(
        buckets_df,
        num_buckets,
        unencoded_columns,
        dictionary_df.select("_label", "_labels.*").drop("_any"),
    )


def _hash_bucket(column: str, num_buckets: int) -> Column:
    return pmod(xxhash64(column), lit(num_buckets))
