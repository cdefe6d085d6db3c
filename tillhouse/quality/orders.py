"""Audits of the models' assumptions about orders and prices."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    struct,
    when,
)

from tillhouse.functions.measures import zero_if_null, safe_divide, sum_revenue
from tillhouse.operators.joins import attach
from tillhouse.storage.scratch import materialize

# Unit prices are rounded to cents, so two derived from the same list price can differ by this much.
PRICE_TOLERANCE = Decimal("0.01")

# Prices within this factor of each other count as one list price when discounts are added back.
SAME_PRICE_FACTOR = 1.02

# Header columns that should match across all lines of an order, keyed by distinct-count alias.
ORDER_HEADER = {
    "customers": "customer_id",
    "order_dates": "order_date",
    "segments": "segment",
    "regions": "region_id",
}


def unit_price_invariance(staged_lines: DataFrame) -> DataFrame:
    """Check whether each product's unit price varies across discount levels.

    Net sales subtracts the discount from ``sales``, which is only correct if ``sales`` is the list
    price. A product whose price varies here may have its discount applied twice.
    """
    unit_price = (col("sales") / col("quantity")).cast("decimal(11,2)")
    totals = _aggregate_by_product_discount(staged_lines).withColumn(
        "price", unit_price
    )
    products = totals.groupBy("product_id").agg(
        count("*").alias("discount_levels"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    price_varies = col("max_price") - col("min_price") > PRICE_TOLERANCE
    return products.filter(col("discount_levels") > 1).withColumn(
        "varies", price_varies
    )


def discounts_taken_twice(staged_lines: DataFrame) -> DataFrame:
    """Return products whose sales are recorded net of discount, with the understated revenue.

    Their unit price varies with the discount but is stable once the discount is added back. This
    distinguishes them from products whose price has simply changed over time.
    """
    totals = _aggregate_by_product_discount(staged_lines).filter(
        (col("level") >= 0) & (col("level") < 1)
    )
    unit_price = safe_divide("sales", "quantity")

    def is_stable(price: Column) -> Column:
        return F.max(price) <= F.min(price) * SAME_PRICE_FACTOR

    is_net_price = ~is_stable(unit_price) & is_stable(
        safe_divide(unit_price, 1 - col("level"))
    )
    products = totals.groupBy("product_id").agg(
        count("*").alias("discount_levels"),
        F.sum(when(col("level") > 0, col("lines"))).alias("discounted_lines"),
        sum_revenue(col("sales") * col("level")).alias("understated_net_sales"),
        is_net_price.alias("booked_net"),
    )
    return products.filter("booked_net").drop("booked_net")


def _aggregate_by_product_discount(staged_lines: DataFrame) -> DataFrame:
    """Aggregate sales by product and discount level, excluding returns and free lines."""
    paid_lines = staged_lines.filter(
        isnotnull("product_id") & (col("sales") > 0) & (col("quantity") > 0)
    )
    return paid_lines.groupBy(
        "product_id", zero_if_null("discount").alias("level")
    ).agg(
        count("*").alias("lines"),
        F.sum("sales").alias("sales"),
        F.sum("quantity").alias("quantity"),
    )


def grain_violations(staged_lines: DataFrame) -> DataFrame:
    """Return (order, product) pairs with multiple lines, and how many of those are duplicates."""
    amounts = struct("quantity", "sales", "discount", "profit")
    return (
        staged_lines.dropna(subset=["order_id", "product_id"])
        .groupBy("order_id", "product_id")
        .agg(
            count("*").alias("line_count"),
            F.min("row_id").alias("first_row_id"),
            (count("*") - count_distinct(amounts)).alias("repeated_lines"),
        )
        .filter(col("line_count") > 1)
    )


def order_header_conflicts(staged_lines: DataFrame) -> DataFrame:
    """Return orders with conflicting header values, which reports count in multiple groups.

    Four distinct counts would shuffle every order five times, so they are computed only for the
    few orders that have more than one distinct header.
    """
    lines = staged_lines.filter(isnotnull("order_id"))
    headers = lines.select(
        col("order_id").alias("id"), *ORDER_HEADER.values()
    ).distinct()
    candidates = materialize(
        headers.groupBy("id").count().filter(col("count") > 1), "suspects"
    )
    orders = (
        attach(lines, {"order_id": candidates})
        .filter(isnotnull("count"))
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            *(
                count_distinct(column).alias(name)
                for name, column in ORDER_HEADER.items()
            ),
        )
    )
    return orders.filter(greatest(*ORDER_HEADER) > 1)
