"""Twelve-month revenue forecast by market."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
)

from tillhouse.functions.dates import day_literal, month_start, month_diff
from tillhouse.functions.measures import zero_if_null, safe_divide
from tillhouse.operators.frames import global_aggregate
from tillhouse.operators.joins import null_safe_join
from tillhouse.reports.trends import MARKET_MONTH, monthly_revenue_by_market
from tillhouse.sources.schemas import Tables


def revenue_forecast(marts: Tables, cutoff: date, memory: float = 0.7) -> DataFrame:
    """Return forecast and actual revenue for the twelve months starting with the ``cutoff`` month.

    The forecast uses only earlier months. It multiplies a market's trailing twelve-month revenue by
    a year-over-year growth factor and the month's seasonal share. Per-market data is noisy, so
    growth and seasonality are pooled across markets. The order lines are scanned once, and the
    model is fit on monthly totals. ``memory`` is the annual decay factor for the growth estimate:
    each year is weighted ``memory`` times as much as the following year.
    """
    forecast_start = month_start(day_literal(cutoff))
    monthly_df = monthly_revenue_by_market(marts)
    month_offset = month_diff(forecast_start, "month_start")
    history_df = monthly_df.withColumn("ahead", month_offset).filter(col("ahead") < 0)
    pooled_df = history_df.groupBy("ahead").agg(
        F.sum("net_sales").cast("double").alias("total")
    )
    pooled_df = pooled_df.withColumn("season", pmod("ahead", lit(12)))

    markets_df = history_df.groupBy("market").agg(
        F.min("ahead").alias("since"),
        F.sum(when(col("ahead") >= -12, col("net_sales"))).alias("last_year"),
    )
    market_months_df = (
        markets_df.withColumn("season", explode(sequence(lit(0), lit(11))))
        .join(_compute_seasonal_indices(pooled_df), "season", "left")
        .fillna({"weight": 1.0})
    )
    # Annualize markets with less than a year of history from the months they were active.
    was_active = col("season") - 12 >= col("since")
    active_weight = F.sum(when(was_active, col("weight"))).over(
        Window.partitionBy("market")
    )
    forecast_df = market_months_df.withColumn(
        "level", zero_if_null(safe_divide("last_year", active_weight))
    ).select(
        "market",
        add_months(forecast_start, "season").alias("month_start"),
        (col("level") * col("weight") * _yoy_growth_factor(pooled_df, memory)).alias(
            "forecast_net_sales"
        ),
    )
    return null_safe_join(forecast_df, monthly_df, MARKET_MONTH).select(
        *MARKET_MONTH,
        zero_if_null("net_sales").alias("actual_net_sales"),
        "forecast_net_sales"
    )


def _compute_seasonal_indices(pooled_df: DataFrame) -> DataFrame:
    """Return each month's revenue relative to the monthly average, using complete years only."""
    year_window = Window.partitionBy(floor(col("ahead") / 12))
    year_stats = {
        "months": count("*").over(year_window),
        "mean": avg("total").over(year_window),
    }
    complete_years_df = pooled_df.withColumns(year_stats).filter(
        (col("months") == 12) & (col("mean") > 0)
    )
    return complete_years_df.groupBy("season").agg(
        safe_divide(F.sum("total"), F.sum("mean")).alias("weight")
    )


def _yoy_growth_factor(pooled_df: DataFrame, memory: float) -> Column:
    """Return the year-over-year growth factor, or 1 if it cannot be estimated.

    An estimate from only a few months is noisy, so it is damped by the fraction of the year covered.
    """
    prior_year_window = (
        Window.partitionBy("season").orderBy("ahead").rangeBetween(-12, -12)
    )
    yoy_pairs_df = pooled_df.withColumn(
        "base", F.sum("total").over(prior_year_window)
    ).filter(col("base") > 0)
    decay_weight = F.pow(lit(memory), -col("ahead") / 12)
    growth_factor = safe_divide(
        F.sum(decay_weight * col("total")), F.sum(decay_weight * col("base"))
    )
    damped_factor = when(
        growth_factor > 0, F.pow(growth_factor, count_distinct("season") / 12)
    )
    return global_aggregate(yoy_pairs_df, coalesce(damped_factor, lit(1.0)))
