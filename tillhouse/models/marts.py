"""Star schema of two fact tables and four dimensions. The facts share the customer dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff

from tillhouse.functions.dates import age_in_year, calendar_parts
from tillhouse.functions.text import full_name
from tillhouse.models.intermediate import MEASURES
from tillhouse.operators.frames import global_aggregate
from tillhouse.operators.spine import build_date_spine


def dim_customer(customers: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return all customers with their full name and their age at ``as_of`` (default: today)."""
    identity_cols = ["id", "first_name", "last_name"]
    return customers.select(
        *identity_cols,
        full_name("first_name", "last_name").alias("full_name"),
        "birth_date",
        age_in_year("birth_date", as_of).alias("age"),
        *customers.drop(*identity_cols, "birth_date").columns,
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Return all staged products unchanged, including those with no sales."""
    return products


def dim_region(regions: DataFrame) -> DataFrame:
    """Return all staged regions unchanged, including those with no sales."""
    return regions


def dim_date(lines: DataFrame) -> DataFrame:
    """Build a date spine from the first order to the last, so time series have no gaps."""
    return build_date_spine(lines, "order_date").withColumns(calendar_parts("date_day"))


def fct_sales(lines: DataFrame) -> DataFrame:
    """Select the keys and measures of each order line, leaving attributes to the dimensions."""
    keys = (
        "row_id",
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "region_id",
    )
    return lines.select(*keys, "customer_segment", *MEASURES)


def is_returning_customer() -> Column:
    """Flag customers with more than one order. Multiple lines of one order count once."""
    return (col("total_orders") > 1).alias("is_returning_customer")


def fct_customer_summary(histories: DataFrame) -> DataFrame:
    """Return one row of lifetime metrics per customer with orders.

    Recency is measured from the latest order date in the data rather than from today, so an old
    extract does not make every customer look churned.
    """
    max_order_date = global_aggregate(histories, F.max("last_order_date"))
    return histories.select(
        *("customer_id", "first_order_date", "last_order_date"),
        datediff(max_order_date, "last_order_date").alias("days_since_last_order"),
        *("total_orders", "total_net_sales", "total_profit"),
        is_returning_customer(),
    )
