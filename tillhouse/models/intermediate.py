"""Intermediate models: enriched order lines and per-customer order summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tillhouse.functions import measures
from tillhouse.operators.lookups import join_dimensions

PLACE = ("region", "market", "country")
KIND = ("category", "sub_category")
SOURCE_MEASURES = ("quantity", "sales", "discount", "profit")
DERIVED_MEASURES = {
    "net_sales": measures.net_sales,
    "profit_margin": measures.profit_margin,
    "unit_price": measures.unit_price,
    "discount_amount": measures.discount_amount,
    "is_profitable": measures.is_profitable,
}
MEASURES = (*SOURCE_MEASURES, *DERIVED_MEASURES)


def with_derived_measures(staged: DataFrame) -> DataFrame:
    """Add the five derived measures to staged order lines. None requires a dimension join."""
    derived_cols = {name: build_expr() for name, build_expr in DERIVED_MEASURES.items()}
    return staged.withColumnRenamed("segment", "customer_segment").withColumns(
        derived_cols
    )


def int_sales_enriched(
    staged: DataFrame, products: DataFrame, regions: DataFrame
) -> DataFrame:
    """Add derived measures and product and region attributes, keeping unmatched order lines."""
    lookups = {
        "product_id": products.select("id", *KIND),
        "region_id": regions.select("id", *PLACE),
    }
    # Join first to keep the derived measures out of any shuffle.
    return with_derived_measures(join_dimensions(staged, lookups)).select(
        *("row_id", "order_id", "order_date", "customer_id", "customer_segment"),
        *("region_id", *PLACE),
        *("product_id", *KIND),
        *MEASURES,
    )


def int_customer_order_summary(lines: DataFrame) -> DataFrame:
    """Aggregate order lines to one row per customer. Null customer ids form a single group.

    Spark counts distinct orders by first grouping on customer and order together, so the lines of
    a shared account are distributed across tasks and do not cause skew.
    """
    return lines.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        count_distinct("order_id").alias("total_orders"),
        measures.sum_revenue().alias("total_net_sales"),
        measures.sum_amount("profit").alias("total_profit"),
    )
