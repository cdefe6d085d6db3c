"""Profiling of source string columns to infer foreign keys and find inconsistent spellings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit, min_by, struct, trim

from tillhouse.functions.measures import safe_divide
from tillhouse.functions.text import ascii_lower
from tillhouse.operators.frames import union_all
from tillhouse.sources.schemas import PRIMARY_KEYS, Tables

COLUMN_KEY = ["table_name", "column_name"]

# The source columns that reports group by.
LABEL_COLUMNS = {
    "ecom_sales": ("segment",),
    "ecom_customer": (
        "marital_status",
        "gender",
        "education_level",
        "occupation",
        "home_owner",
    ),
    "ecom_product": ("category", "subcategory"),
    "ecom_region": ("country", "region", "market"),
}


def source_references(sources: Tables) -> DataFrame:
    """Return string columns that match a source table's primary key, with their match rates.

    The source declares no foreign keys, so relationships are inferred from the data. A match rate
    near 1 indicates a foreign key, but the database could only enforce it at exactly 1.
    """
    str_cols = {
        table: [
            name for name, data_type in sources[table].dtypes if data_type == "string"
        ]
        for table in PRIMARY_KEYS
    }
    keys = union_all(
        sources[table].select(lit(table).alias("refers_to"), F.col(key).alias("value"))
        for table, key in PRIMARY_KEYS.items()
        if key in str_cols[table]
    )
    candidates = {
        t: [col for col in str_cols[t] if col != key] for t, key in PRIMARY_KEYS.items()
    }
    value_counts = _count_values(sources, candidates)
    non_null_counts = value_counts.groupBy(COLUMN_KEY).agg(
        F.sum("row_count").alias("filled_rows")
    )
    matches = value_counts.join(keys, "value").groupBy(*COLUMN_KEY, "refers_to")
    match_counts = matches.agg(F.sum("row_count").alias("matched_rows"))
    match_rate = safe_divide("matched_rows", "filled_rows")
    return match_counts.join(non_null_counts, COLUMN_KEY).withColumn(
        "match_share", match_rate
    )


def spelling_variants(sources: Tables) -> DataFrame:
    """Return labels that differ from the most common spelling only in case or surrounding spaces.

    The source database treats most of these as equal, but each forms a separate group in reports.
    The canonical spelling is the most frequent one, with ties going to the first in sort order.
    """
    spellings = _count_values(sources, LABEL_COLUMNS)
    spellings = spellings.withColumn("folded", ascii_lower(trim("value")))
    most_common = min_by("value", struct(-F.col("row_count"), "value"))
    canonical = spellings.groupBy(*COLUMN_KEY, "folded").agg(
        most_common.alias("usual_spelling")
    )
    return (
        spellings.join(canonical, [*COLUMN_KEY, "folded"])
        .filter(F.col("value") != F.col("usual_spelling"))
        .select(
            *COLUMN_KEY, F.col("value").alias("spelling"), "usual_spelling", "row_count"
        )
    )


def _count_values(sources: Tables, columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Count rows per non-null value in the given string columns, scanning each table once."""
    unpivoted = union_all(
        sources[table]
        .withColumn("table_name", lit(table))
        .unpivot("table_name", list(names), "column_name", "value")
        for table, names in columns.items()
    )
    non_null = unpivoted.filter(isnotnull("value"))
    return non_null.groupBy(*COLUMN_KEY, "value").agg(count("*").alias("row_count"))
