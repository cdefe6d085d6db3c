"""Row-level reports that join fact tables to their dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from tillhouse.functions.dates import calendar_parts
from tillhouse.operators.lookups import join_dimensions
from tillhouse.sources.schemas import Tables


def add_dimension_attributes(
    lines: DataFrame, marts: Tables, **attributes: Sequence[str]
) -> DataFrame:
    """Left join attributes of the named dimensions to order lines. Unmatched lines get nulls.

    Example: ``add_dimension_attributes(lines, marts, product=["category"], region=["market"])``.
    """
    lookups = {
        f"{dimension}_id": marts[f"dim_{dimension}"].select("id", *columns)
        for dimension, columns in attributes.items()
    }
    return join_dimensions(lines, lookups)


def select_dimension(marts: Tables, name: str, *attributes: str) -> DataFrame:
    """Select dimension attributes, aliasing ``id`` to the foreign key for joins to aggregates."""
    return marts[f"dim_{name}"].select(col("id").alias(f"{name}_id"), *attributes)


def get_dated_lines(marts: Tables) -> DataFrame:
    """Return order lines with a non-null order date, adding their calendar attributes.

    The attributes use the same expressions as the date dimension, which avoids a join.
    """
    lines = marts["fct_sales"].filter(isnotnull("order_date"))
    return lines.withColumns(calendar_parts("order_date"))


def star_join_sales(marts: Tables) -> DataFrame:
    """Return one denormalized row per order line, so analysts can query without joins."""
    customer_columns = ("full_name", "gender", "annual_income")
    product_columns = ("product_name", "category", "sub_category")
    region_columns = ("city", "country", "region", "market")
    joined_df = add_dimension_attributes(
        marts["fct_sales"],
        marts,
        customer=customer_columns,
        product=product_columns,
        region=region_columns,
    )
    return joined_df.withColumns(calendar_parts("order_date")).select(
        *("row_id", "order_id", "order_date", "year", "quarter_name", "month_name"),
        *("customer_id", *customer_columns),
        *("product_id", *product_columns),
        *("region_id", *region_columns),
        *("net_sales", "profit"),
    )


def star_join_summary(marts: Tables) -> DataFrame:
    """Return each buyer's lifetime totals with their customer dimension attributes."""
    attributes = ("full_name", "age", "gender", "annual_income", "edu_level")
    customers_df = select_dimension(marts, "customer", *attributes).withColumn(
        "found", lit(True)
    )
    buyers_df = marts["fct_customer_summary"].join(customers_df, "customer_id", "left")
    return buyers_df.select(
        "customer_id",
        isnotnull("found").alias("in_dimension"),
        *attributes,
        *("last_order_date", "total_orders", "total_net_sales", "total_profit"),
        "is_returning_customer",
    )


def customers_without_orders(marts: Tables) -> DataFrame:
    """Return customers with no orders, who are absent from the customer fact table."""
    customers_df = select_dimension(marts, "customer", "full_name", "email")
    return customers_df.join(marts["fct_customer_summary"], "customer_id", "left_anti")


def unprofitable_lines(marts: Tables) -> DataFrame:
    """Return order lines whose profit is negative, zero or null."""
    lines = marts["fct_sales"].filter(~col("is_profitable"))
    return add_dimension_attributes(
        lines, marts, product=["product_name", "category"]
    ).select(
        *("row_id", "order_id", "order_date", "product_id", "product_name", "category"),
        *("discount", "net_sales", "profit"),
    )
