"""Audits of how cleaning product and region codes affects sales attribution.

Only the codes on order lines are cleaned, so cleaning can merge two distinct products or turn a
valid key into an unmatched one. An orphan check cannot detect the first case.
Both audits aggregate order lines by code before joining.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    rtrim,
    substring_index,
    when,
)

from tillhouse.functions.measures import net_sales, sum_revenue
from tillhouse.functions.text import CODE_PREFIXES, ascii_lower, collapse_prefix
from tillhouse.operators.frames import union_all
from tillhouse.sources.schemas import Tables

# Maps each foreign key column on an order line to the source table it references.
KEY_TABLES = {
    "customer_id": "ecom_customer",
    "product_code": "ecom_product",
    "region_code": "ecom_region",
}


def code_collisions(sources: Tables) -> DataFrame:
    """Return cleaned codes with multiple raw codes, flagging those that merge dimension members."""
    columns = list(CODE_PREFIXES)
    codes = _flag_key_matches(
        _aggregate_code_usage(sources, columns),
        _get_dimension_keys(sources, columns),
        "raw",
        "raw_is_key",
    )
    changed_lines = when(col("raw") != col("cleaned"), col("line_count")).otherwise(0)
    dimension = substring_index("column_name", "_", 1)
    return (
        codes.filter(isnotnull("raw"))
        .groupBy(dimension.alias("dimension"), col("cleaned").alias("clean_id"))
        .agg(
            count("*").alias("raw_codes"),
            F.sum("line_count").alias("line_count"),
            F.sum(changed_lines).alias("changed_lines"),
            count("raw_is_key").alias("dimension_keys"),
        )
        .filter(col("raw_codes") > 1)
        .withColumn("merges_members", col("dimension_keys") > 1)
    )


def code_match_audit(sources: Tables) -> DataFrame:
    """Aggregate line counts and revenue by key column and dimension match outcome.

    The source database ignores case and trailing spaces in string comparisons, but the warehouse
    does not. ``case_or_space`` covers the lines that fail to match for that reason alone.
    """
    columns = list(KEY_TABLES)
    keys = _get_dimension_keys(sources, columns)
    normalized_keys = keys.withColumn(
        "key", _normalize_case_and_padding(col("key"))
    ).distinct()
    codes = _aggregate_code_usage(sources, columns).withColumn(
        "loose", _normalize_case_and_padding(col("raw"))
    )
    codes = _flag_key_matches(codes, keys, "raw", "raw_is_key")
    codes = _flag_key_matches(codes, keys, "cleaned", "cleaned_is_key")
    codes = _flag_key_matches(codes, normalized_keys, "loose", "loose_is_key")

    raw_is_key = col("raw_is_key")
    cleaned_is_key = col("cleaned_is_key")
    outcome = (
        when(isnull("raw"), "missing")
        .when(raw_is_key & (col("raw") == col("cleaned")), "clean")
        .when(raw_is_key & cleaned_is_key, "redirected")
        .when(cleaned_is_key, "repaired")
        .when(raw_is_key, "broken")
        .when(col("loose_is_key"), "case_or_space")
        .otherwise("unknown")
    )
    return codes.groupBy("column_name", outcome.alias("outcome")).agg(
        F.sum("line_count").alias("line_count"), sum_revenue().alias("net_sales")
    )


def _aggregate_code_usage(sources: Tables, columns: list[str]) -> DataFrame:
    """Return the ``cleaned`` code, line count and revenue per key column and ``raw`` value."""
    lines = sources["ecom_sales"].withColumn("net_sales", net_sales())
    codes = lines.unpivot("net_sales", columns, "column_name", "raw").groupBy(
        "column_name", "raw"
    )
    cleaning_exprs = [
        when(col("column_name") == column, collapse_prefix(col("raw"), prefix))
        for column, prefix in CODE_PREFIXES.items()
    ]
    totals = codes.agg(count("*").alias("line_count"), sum_revenue().alias("net_sales"))
    return totals.withColumn("cleaned", coalesce(*cleaning_exprs, "raw"))


def _get_dimension_keys(sources: Tables, columns: list[str]) -> DataFrame:
    return union_all(
        sources[KEY_TABLES[column]]
        .select(lit(column), column)
        .toDF("column_name", "key")
        for column in columns
    )


def _flag_key_matches(
    codes: DataFrame, keys: DataFrame, code_col: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: true where ``code_col`` matches a key of its dimension, otherwise null."""
    lookup = keys.select(
        "column_name", col("key").alias(code_col), lit(True).alias(flag_col)
    )
    return codes.join(lookup, ["column_name", code_col], "left")


def _normalize_case_and_padding(text: Column) -> Column:
    return ascii_lower(rtrim(text))
