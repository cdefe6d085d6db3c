"""Product page reports: sales, profitability and discount impact.

Additive measures are pre-aggregated by product. The join with the product dimension then has
one row per key, which avoids skew from best-selling products.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc_nulls_last,
    grouping,
    isnotnull,
    lit,
    when,
)

from tillhouse.functions.measures import (
    sum_amount,
    safe_divide,
    sum_revenue_and_profit,
    sum_revenue,
)
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.operators.ranking import sample_per_group, get_top_n_per_group, get_top_n
from tillhouse.reports.star import (
    get_dated_lines,
    add_dimension_attributes,
    select_dimension,
)
from tillhouse.sources.schemas import Tables
from tillhouse.storage.scratch import materialize
from tillhouse.tasks import TASK_BYTES, limit_task_size

# Use smaller tasks because each order item expands into several pairs that are counted in memory.
PAIRING_TASK_BYTES = TASK_BYTES // 4
PRODUCT_TOTALS = "product_totals"


def with_product_totals(marts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return ``marts`` with materialized per-product totals for reuse across reports."""
    return {
        **marts,
        PRODUCT_TOTALS: materialize(_get_product_totals(marts), "products"),
    }


def revenue_profit_by_category(marts: Tables) -> DataFrame:
    """Return revenue and profit by subcategory, flagging those with negative profit."""
    totals = (
        _aggregate_by_product(marts)
        .groupBy("category", "sub_category")
        .agg(F.sum("line_count").alias("line_count"), *sum_revenue_and_profit())
    )
    return totals.withColumn("is_loss", coalesce(col("profit") < 0, lit(False)))


def top_products(marts: Tables, count: int = 10) -> DataFrame:
    """Return the top products by revenue, excluding those missing from the product dimension.

    Ties are broken by the lowest product ID.
    """
    totals = _get_product_totals(marts)
    matched_products = totals.join(
        select_dimension(marts, "product", "product_name", "category"), "product_id"
    )
    return get_top_n(
        matched_products, _order_by_net_sales_desc(), count, "sales_rank"
    ).select(
        "sales_rank", "product_id", "product_name", "category", "net_sales", "profit"
    )


def top_products_by_category(marts: Tables, count: int = 10) -> DataFrame:
    """Return the top products per year and category, with their share of category revenue."""
    group_cols = ["year", "category"]
    by_year_product = get_dated_lines(marts).groupBy("year", "product_id")
    totals = by_year_product.agg(sum_revenue().alias("net_sales"))
    matched_products = totals.join(
        select_dimension(marts, "product", "category"), "product_id"
    )
    category_totals = matched_products.groupBy(group_cols).agg(
        F.sum("net_sales").alias("whole")
    )
    top_sellers = get_top_n_per_group(
        matched_products, group_cols, _order_by_net_sales_desc(), count, "sales_rank"
    )
    return null_safe_join(top_sellers, category_totals, group_cols).select(
        *(*group_cols, "sales_rank", "product_id", "net_sales"),
        safe_divide("net_sales", "whole").alias("category_share"),
    )


def discount_vs_margin(marts: Tables) -> DataFrame:
    """Return the mean margin per discount level, both weighted by list price and unweighted."""
    with_margin = marts["fct_sales"].filter(isnotnull("profit_margin"))
    return with_margin.groupBy("discount").agg(
        F.count("*").alias("line_count"),
        sum_amount("sales").alias("sales"),
        sum_amount("profit").alias("profit"),
        safe_divide(F.sum("profit"), F.sum("sales")).alias("weighted_margin"),
        avg("profit_margin").alias("avg_margin"),
    )


def discount_margin_sample(
    marts: Tables, sample_size: int = 500, seed: int = 0
) -> DataFrame:
    """Return a uniform, reproducible sample of lines per category for a scatter plot."""
    valid_lines = marts["fct_sales"].filter(
        isnotnull("discount") & isnotnull("profit_margin")
    )
    lines = add_dimension_attributes(valid_lines, marts, product=["category"])
    points = lines.select("row_id", "category", "discount", "profit_margin")
    return sample_per_group(points, ["category"], "row_id", sample_size, seed)


def quantity_by_month(marts: Tables) -> DataFrame:
    """Return units sold per month, net of returns."""
    by_month = get_dated_lines(marts).groupBy("year", "month")
    return by_month.agg(
        F.count("*").alias("line_count"), F.sum("quantity").alias("quantity")
    )


def unit_price_compare(marts: Tables) -> DataFrame:
    """Return the minimum, maximum and mean list unit price per product and per category."""
    products = _aggregate_by_product(marts).filter(col("priced_lines") > 0)
    group_cols = ["category", "product_id"]
    price_stats = products.groupingSets([group_cols, ["category"]], *group_cols).agg(
        when(grouping("product_id") == 1, "category")
        .otherwise("product")
        .alias("grain"),
        F.sum("priced_lines").alias("line_count"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        safe_divide(F.sum("price_total"), F.sum("priced_lines")).alias("avg_price"),
    )
    return price_stats.select("grain", *price_stats.drop("grain").columns)


def discount_amount_by_category(marts: Tables) -> DataFrame:
    """Return the total discount amount and sales at list price by category."""
    products = _aggregate_by_product(marts)
    return products.groupBy("category").agg(
        sum_amount("sales").alias("sales"),
        F.sum("discount_amount").cast("decimal(32,2)").alias("discount_amount"),
        F.sum("discounted_lines").alias("discounted_lines"),
    )


def loss_share_by_category(marts: Tables) -> DataFrame:
    """Return the share of unprofitable lines, and of orders containing one, by category."""
    lines = add_dimension_attributes(marts["fct_sales"], marts, product=["category"])
    orders = lines.groupBy("category", "order_id").agg(
        F.count("*").alias("lines"), count_if(~col("is_profitable")).alias("losses")
    )
    order_count = F.count("order_id")
    loss_order_count = F.count(when(col("losses") > 0, col("order_id")))
    return orders.groupBy("category").agg(
        F.sum("lines").alias("line_count"),
        F.sum("losses").alias("loss_lines"),
        safe_divide(F.sum("losses"), F.sum("lines")).alias("loss_line_share"),
        order_count.alias("orders"),
        loss_order_count.alias("loss_orders"),
        safe_divide(loss_order_count, order_count).alias("loss_order_share"),
    )


def products_bought_together(marts: Tables, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    lines = marts["fct_sales"].filter(isnotnull("order_id") & isnotnull("product_id"))
    basket_items = lines.select("order_id", "product_id").toDF("basket", "item")
    with limit_task_size(basket_items, PAIRING_TASK_BYTES):
        distinct_basket_items = materialize(basket_items.distinct(), "entries")
        [total_orders] = distinct_basket_items.agg(count_distinct("basket")).first()
        pairs = materialize(
            find_frequent_pairs(distinct_basket_items, min_orders), "frequent"
        )
    expected_orders = safe_divide("baskets_a", lit(total_orders)) * col("baskets_b")
    return pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("baskets").alias("pair_orders"),
        col("baskets_a").alias("orders_a"),
        col("baskets_b").alias("orders_b"),
        safe_divide("baskets", expected_orders).alias("lift"),
    )


def _get_product_totals(marts: Tables) -> DataFrame:
    """Return per-product totals, reusing the materialized ones if available.

    Otherwise, Spark prunes any aggregates that the report does not use.
    """
    if isinstance(marts, Mapping) and PRODUCT_TOTALS in marts:
        return marts[PRODUCT_TOTALS]
    by_product = marts["fct_sales"].groupBy("product_id")
    return by_product.agg(
        F.count("*").alias("line_count"),
        *sum_revenue_and_profit(),
        F.sum("sales").alias("sales"),
        F.sum("discount_amount").alias("discount_amount"),
        count_if(col("discount") > 0).alias("discounted_lines"),
        F.count("unit_price").alias("priced_lines"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.sum("unit_price").alias("price_total"),
    )


def _aggregate_by_product(marts: Tables) -> DataFrame:
    """Return totals per product ID, with its category where the product dimension has a match."""
    categories = select_dimension(marts, "product", "category", "sub_category")
    return _get_product_totals(marts).join(categories, "product_id", "left")


def _order_by_net_sales_desc() -> list[Column]:
    return [desc_nulls_last("net_sales"), asc("product_id")]
