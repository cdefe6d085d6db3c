"""Entry points that run each report directly on a directory of Parquet extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.live import load_live_models
from tillhouse.models.warehouse import create_scratch_warehouse
from tillhouse.reports import (
    customers,
    estimates,
    identity,
    lifecycle,
    overview,
    products,
    restatements,
    star,
    trends,
)
from tillhouse.sources.schemas import SNAPSHOT_DAY


def star_join_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order line with its customer, product, region and calendar attributes."""
    return star.star_join_sales(load_live_models(spark, source_dir))


def star_join_summary(
    spark: SparkSession, source_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return each buyer's lifetime totals with their customer attributes."""
    return star.star_join_summary(load_live_models(spark, source_dir, as_of))


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return registered customers with no orders."""
    return star.customers_without_orders(load_live_models(spark, source_dir))


def unprofitable_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines with zero or negative profit."""
    return star.unprofitable_lines(load_live_models(spark, source_dir))


def kpi_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total revenue, profit, orders, buyers and registered customers."""
    return overview.kpi_overview(load_live_models(spark, source_dir))


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue, profit and orders by month."""
    return overview.revenue_by_month(load_live_models(spark, source_dir))


def revenue_by_market_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return line counts, revenue and profit by market and region."""
    return overview.revenue_by_market_region(load_live_models(spark, source_dir))


def revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue, profit and orders by customer segment."""
    return overview.revenue_by_segment(load_live_models(spark, source_dir))


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue, profit and orders by country."""
    return overview.revenue_by_country(load_live_models(spark, source_dir))


def date_hierarchy_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue, profit and orders by month, quarter and year, plus a grand total."""
    return overview.date_hierarchy_rollup(load_live_models(spark, source_dir))


def dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return KPIs for every combination of the year, market, segment and category filters."""
    return overview.dashboard_cube(load_live_models(spark, source_dir))


def revenue_profit_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue and profit by subcategory, flagging those with negative profit."""
    return products.revenue_profit_by_category(load_live_models(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return products.top_products(load_live_models(spark, source_dir))


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each year and category."""
    return products.top_products_by_category(load_live_models(spark, source_dir))


def discount_vs_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the profit margin at each discount level."""
    return products.discount_vs_margin(load_live_models(spark, source_dir))


def discount_margin_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a reproducible sample of 500 lines per category to plot margin against discount."""
    return products.discount_margin_sample(load_live_models(spark, source_dir))


def quantity_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return line counts and units sold by month."""
    return products.quantity_by_month(load_live_models(spark, source_dir))


def unit_price_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return list unit price statistics per product and per category."""
    return products.unit_price_compare(load_live_models(spark, source_dir))


def discount_amount_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the total discount amount by category."""
    return products.discount_amount_by_category(load_live_models(spark, source_dir))


def loss_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the share of unprofitable lines, and of orders containing one, by category."""
    return products.loss_share_by_category(load_live_models(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return products.products_bought_together(load_live_models(spark, source_dir))


def customer_demographics(
    spark: SparkSession, source_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return customer counts and mean income by age band and gender, and by education level."""
    return customers.customer_demographics(load_live_models(spark, source_dir, as_of))


def customer_income_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer counts, buyer counts and revenue by annual income band."""
    return customers.customer_income_bands(load_live_models(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten customers by revenue."""
    return customers.top_customers(load_live_models(spark, source_dir))


def new_vs_returning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare one-time and returning buyers by their share of customers and revenue."""
    return customers.new_vs_returning(load_live_models(spark, source_dir))


def recency_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count buyers by days since their last order, in 30-day bins."""
    return customers.recency_distribution(load_live_models(spark, source_dir))


def orders_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count buyers by number of orders."""
    return customers.orders_distribution(load_live_models(spark, source_dir))


def revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all buyers by revenue, with running totals and cumulative shares."""
    return customers.revenue_concentration(load_live_models(spark, source_dir))


def spend_by_demographics(
    spark: SparkSession, source_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return buyer counts and revenue by age band, gender and category."""
    return customers.spend_by_demographics(load_live_models(spark, source_dir, as_of))


def new_vs_returning_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return first and repeat purchase totals by month."""
    return lifecycle.new_vs_returning_by_month(load_live_models(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return retention for each monthly cohort by months since first purchase."""
    return lifecycle.cohort_retention(load_live_models(spark, source_dir))


def repurchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number each customer's orders, with days since the previous order."""
    return lifecycle.repurchase_gaps(load_live_models(spark, source_dir))


def revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly revenue by market, with growth rates and year-to-date totals."""
    return trends.revenue_growth(load_live_models(spark, source_dir))


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down each batch's changes to monthly revenue into added, corrected and moved lines."""
    tables = load_live_models(spark, source_dir)
    return restatements.revenue_restatement(
        tables["ecom_sales"], tables["ecom_sales_feed"]
    )


def daily_revenue_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue and buyer counts per day and over a trailing 30-day window."""
    return trends.daily_revenue_rolling(load_live_models(spark, source_dir))


def duplicate_customer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customer accounts that belong to the same person."""
    return identity.duplicate_customer_groups(load_live_models(spark, source_dir))


def approx_distinct_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct orders and buyers per period."""
    sketch_table = create_scratch_warehouse(spark).table("monthly_sketches", "reports")
    sketch_table.replace(
        estimates.monthly_sketches(load_live_models(spark, source_dir))
    )
    return estimates.distinct_rollup(sketch_table.read())


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate five quantiles of unit price and margin for each category."""
    return estimates.price_quantiles(load_live_models(spark, source_dir))


def approx_frequent_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find customer, product and region keys that appear in at least 1% of all lines."""
    return estimates.frequent_keys(load_live_models(spark, source_dir))
