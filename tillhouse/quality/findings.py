"""Row-level details of failed checks, for correcting the data at the source."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillhouse.operators.frames import union_all
from tillhouse.quality.checks import flag_orphans
from tillhouse.quality.suite import FOREIGN_KEYS, REQUIRED_COLUMNS
from tillhouse.sources.schemas import PRIMARY_KEYS, Tables

# Source columns that are not checked directly, but whose nulls fail checks on the enriched lines.
REQUIRED_DOWNSTREAM = {"ecom_sales": ("segment", "sales", "profit")}


def required_source_columns(table: str) -> list[str]:
    """Return the source columns, excluding the primary key, where a null fails a check."""
    required = (*REQUIRED_COLUMNS[table], *REQUIRED_DOWNSTREAM.get(table, ()))
    return [column for column in required if column != PRIMARY_KEYS[table]]


def missing_values(sources: Tables) -> DataFrame:
    """Return one row per null value in a required source column."""

    def find_nulls(table: str, key: str) -> DataFrame:
        null_conditions = {
            column: isnull(column) for column in required_source_columns(table)
        }
        return _explode_failed_columns(sources[table], null_conditions).select(
            lit(table).alias("table_name"),
            "column_name",
            col(key).cast("string").alias("row_key"),
        )

    return union_all(find_nulls(table, key) for table, key in PRIMARY_KEYS.items())


def orphan_lines(marts: Tables) -> DataFrame:
    """Return one row per order line and foreign key that has no match in its dimension."""
    dims = {key: marts[dimension] for key, dimension in FOREIGN_KEYS.items()}
    flagged, orphan_conditions = flag_orphans(marts["fct_sales"], dims)
    missing_id = coalesce(*(when(col("column_name") == key, col(key)) for key in dims))
    orphans = _explode_failed_columns(flagged, orphan_conditions)
    return orphans.select("row_id", "column_name", missing_id.alias("missing_id"))


def _explode_failed_columns(
    df: DataFrame, failure_conditions: dict[str, Column]
) -> DataFrame:
    """Explode each row into one row per failed column, identified by ``column_name``."""
    names = array(
        [when(condition, name) for name, condition in failure_conditions.items()]
    )
    failed_rows = df.filter(reduce(or_, failure_conditions.values()))
    return failed_rows.withColumn("column_name", explode(names)).filter(
        isnotnull("column_name")
    )
