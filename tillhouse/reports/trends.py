"""Gap-filled time series, where days or months without sales are reported as zero."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
    year,
)

from tillhouse.functions.dates import month_start, month_diff
from tillhouse.functions.measures import (
    REVENUE_TOTAL_TYPE,
    zero_if_null,
    safe_divide,
    sum_revenue,
)
from tillhouse.operators.frames import global_aggregate, union_all
from tillhouse.operators.joins import null_safe_join
from tillhouse.reports.star import get_dated_lines, select_dimension
from tillhouse.sources.schemas import Tables
from tillhouse.storage.scratch import materialize

MARKET_MONTH = ("market", "month_start")
TRAILING_DAYS = 30


def monthly_revenue_by_market(marts: Tables) -> DataFrame:
    """Aggregate and materialize revenue for each market and month that has order lines."""
    by_region_month = get_dated_lines(marts).groupBy(
        "region_id", month_start("order_date").alias("month_start")
    )
    by_market_month = (
        by_region_month.agg(sum_revenue().alias("net_sales"))
        .join(select_dimension(marts, "region", "market"), "region_id", "left")
        .groupBy(*MARKET_MONTH)
    )
    return materialize(
        by_market_month.agg(zero_if_null(sum_revenue()).alias("net_sales")), "months"
    )


def revenue_growth(marts: Tables) -> DataFrame:
    """Return each market's monthly and year-to-date revenue, with MoM and YoY growth."""
    monthly_df = monthly_revenue_by_market(marts)
    first_month = global_aggregate(monthly_df, F.min("month_start"))
    last_month = global_aggregate(monthly_df, F.max("month_start"))
    calendar_df = (
        monthly_df.select("market")
        .distinct()
        .withColumns({"first": first_month, "last": last_month})
        .withColumn("offset", explode(sequence(lit(0), month_diff("first", "last"))))
        .select("market", add_months("first", "offset").alias("month_start"))
    )
    series_df = null_safe_join(calendar_df, monthly_df, MARKET_MONTH)
    series_df = series_df.withColumn("net_sales", zero_if_null("net_sales"))

    market_window = Window.partitionBy("market").orderBy("month_start")
    ytd_window = Window.partitionBy("market", year("month_start")).orderBy(
        "month_start"
    )

    def growth_rate(lag_months: int) -> Column:
        prior_sales = lag("net_sales", lag_months).over(market_window)
        return safe_divide(col("net_sales") - prior_sales, F.abs(prior_sales))

    return series_df.select(
        *("market", "month_start", "net_sales"),
        F.sum("net_sales")
        .over(ytd_window)
        .cast(REVENUE_TOTAL_TYPE)
        .alias("ytd_net_sales"),
        growth_rate(1).alias("mom_growth"),
        growth_rate(12).alias("yoy_growth"),
    )


def daily_revenue_rolling(marts: Tables) -> DataFrame:
    """Return daily and trailing 30-day revenue and distinct buyer counts.

    Each purchase starts an active interval that lasts 30 days or until the customer's next purchase.
    A customer's intervals never overlap, so summing them gives an exact distinct count without
    exploding each customer into 30 windows. A customer has at most one interval per calendar day.
    """
    lines = get_dated_lines(marts)
    purchases_df = lines.select("customer_id", "order_date").dropna().distinct()
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    next_purchase_date = lead("order_date").over(customer_window)
    days_active = least(datediff(next_purchase_date, "order_date"), lit(TRAILING_DAYS))
    by_interval = purchases_df.withColumn("days", days_active).groupBy(
        "order_date", "days"
    )
    revenue_df = lines.groupBy("order_date").agg(
        lit(TRAILING_DAYS).alias("days"), sum_revenue().alias("net_sales")
    )

    intervals_df = union_all([by_interval.agg(count("*").alias("buyers")), revenue_df])
    exploded_df = intervals_df.withColumn(
        "offset", explode(sequence(lit(0), col("days") - 1))
    )
    is_order_day = col("offset") == 0
    totals_df = exploded_df.groupBy(
        date_add("order_date", "offset").alias("date_day")
    ).agg(
        sum_revenue(when(is_order_day, col("net_sales"))).alias("net_sales"),
        F.sum(when(is_order_day, col("buyers"))).alias("buyers"),
        sum_revenue().alias("net_sales_30d"),
        F.sum("buyers").alias("buyers_30d"),
    )
    daily_df = marts["dim_date"].join(totals_df, "date_day", "left")
    return daily_df.select(
        "date_day", *(zero_if_null(name).alias(name) for name in totals_df.columns[1:])
    )
