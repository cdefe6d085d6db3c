"""Helpers for creating, combining and inspecting DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.session import map_concurrently


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a job summary, without using Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    if not records:
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in struct_type
        ]
        return spark.range(1).select(null_columns).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate of ``df`` as a scalar subquery, avoiding a join or a global window."""
    return df.agg(aggregate).scalar()


def count_rows_by_name(
    spark: SparkSession, dfs: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Count the rows of each named DataFrame concurrently."""
    return dict(map_concurrently(spark, lambda name: (name, dfs[name].count()), dfs))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the effective number of shuffle partitions, including inside ``limit_task_size``."""
    return df.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()
