"""Overview page reports: KPIs by period, geography and customer segment.

An order is counted in every group that contains one of its lines, so order counts are not additive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    make_date,
    when,
    year,
)

from tillhouse.functions.dates import calendar_parts
from tillhouse.functions.measures import (
    AMOUNT_TOTAL_TYPE,
    REVENUE_TOTAL_TYPE,
    sum_revenue_and_profit,
)
from tillhouse.operators.frames import global_aggregate
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.subtotals import cube_levels, rollup_levels, compute_subtotals
from tillhouse.reports.star import (
    get_dated_lines,
    add_dimension_attributes,
    select_dimension,
)
from tillhouse.sources.schemas import Tables

DATE_HIERARCHY = ("year", "quarter", "month")
DASHBOARD_FILTERS = ("year", "market", "customer_segment", "category")


def kpi_overview(marts: Tables) -> DataFrame:
    """Return revenue, profit, orders, buyers and registered customers as a single row."""
    lines = marts["fct_sales"]
    # Aggregate separately: each count reads and shuffles only its own column, and the sums
    # avoid shuffling line-level data.
    return lines.agg(*sum_revenue_and_profit()).withColumns(
        {
            "orders": global_aggregate(lines, count_distinct("order_id")),
            "buyers": global_aggregate(lines, count_distinct("customer_id")),
            "customers": global_aggregate(marts["dim_customer"], count("*")),
        }
    )


def revenue_by_month(marts: Tables) -> DataFrame:
    """Return revenue, profit and orders by month, excluding undated lines."""
    monthly_totals = _aggregate_with_order_counts(
        get_dated_lines(marts), "year", "month"
    )
    with_calendar = monthly_totals.withColumns(
        calendar_parts(make_date("year", "month", lit(1)))
    )
    return with_calendar.select(
        "year", "month", "month_name", "net_sales", "profit", "orders"
    )


def revenue_by_segment(marts: Tables) -> DataFrame:
    """Return totals by the order line's segment. A customer may appear in several segments."""
    return _aggregate_with_order_counts(marts["fct_sales"], "customer_segment")


def revenue_by_country(marts: Tables) -> DataFrame:
    """Return totals by country, grouping lines with no matching region under null."""
    return _aggregate_with_order_counts(
        add_dimension_attributes(marts["fct_sales"], marts, region=["country"]),
        "country",
    )


def revenue_by_market_region(marts: Tables) -> DataFrame:
    """Return totals by market and region, grouping lines with no matching region under null."""
    by_region = marts["fct_sales"].groupBy("region_id")
    return (
        by_region.agg(count("*").alias("line_count"), *sum_revenue_and_profit())
        .join(
            select_dimension(marts, "region", "market", "region"), "region_id", "left"
        )
        .groupBy("market", "region")
        .agg(F.sum("line_count").alias("line_count"), *sum_revenue_and_profit())
    )


def date_hierarchy_rollup(marts: Tables) -> DataFrame:
    """Return totals by month, quarter and year, plus a grand total of all dated lines."""
    levels = rollup_levels(DATE_HIERARCHY)
    totals = _compute_sales_subtotals(
        get_dated_lines(marts), DATE_HIERARCHY, levels, orders="order_id"
    )
    return totals.select(date_grain(), *DATE_HIERARCHY, "net_sales", "profit", "orders")


def dashboard_cube(marts: Tables) -> DataFrame:
    """Return KPIs for every combination of the four dashboard filters.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, from 8 for year down to 1 for
    category. It distinguishes "all markets" from "unknown market", which are both null.
    """
    lines = add_dimension_attributes(
        marts["fct_sales"], marts, product=["category"], region=["market"]
    )
    lines = lines.withColumn("year", year("order_date"))
    levels = cube_levels(DASHBOARD_FILTERS)
    return _compute_sales_subtotals(
        lines, DASHBOARD_FILTERS, levels, orders="order_id", buyers="customer_id"
    )


def date_grain() -> Column:
    """Return the name of a row's finest non-null date hierarchy level, or 'total'."""
    grain_exprs = (when(isnotnull(level), level) for level in reversed(DATE_HIERARCHY))
    return coalesce(*grain_exprs, lit("total")).alias("grain")


def _aggregate_with_order_counts(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Return revenue, profit and distinct order counts per group.

    The sums are aggregated separately to avoid shuffling them with every order ID.
    """
    grouped = lines.groupBy(*group_cols)
    order_counts = grouped.agg(count_distinct("order_id").alias("orders"))
    return null_safe_join(
        grouped.agg(*sum_revenue_and_profit()), order_counts, group_cols, "inner"
    )


def _compute_sales_subtotals(
    lines: DataFrame,
    dimensions: Sequence[str],
    levels: Sequence[int],
    **distinct_counts: str
) -> DataFrame:
    measure_types = {"net_sales": REVENUE_TOTAL_TYPE, "profit": AMOUNT_TOTAL_TYPE}
    totals = compute_subtotals(
        lines, dimensions, levels, list(measure_types), distinct_counts
    )
    return totals.withColumns(
        {name: col(name).cast(dtype) for name, dtype in measure_types.items()}
    )
