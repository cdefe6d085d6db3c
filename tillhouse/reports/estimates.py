"""Approximate metrics from bounded-size sketches, for when shuffling every key is too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.profile import find_frequent_values
from tillhouse.reports.overview import DATE_HIERARCHY, date_grain
from tillhouse.reports.star import get_dated_lines, add_dimension_attributes
from tillhouse.sources.schemas import Tables

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

PERCENTILES = (5, 25, 50, 75, 95)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

MIN_FREQUENT_KEY_SHARE = 0.01


def monthly_sketches(marts: Tables) -> DataFrame:
    """Return one row per month with HyperLogLog sketches of its orders and buyers."""

    def build_hll_sketch(column: str) -> Column:
        # Hash the values first: the sketch skips empty strings, which are valid IDs.
        return hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), HLL_LG_CONFIG_K
        )

    by_month = get_dated_lines(marts).groupBy(*DATE_HIERARCHY)
    return by_month.agg(
        count("*").alias("line_count"),
        build_hll_sketch("order_id").alias("orders"),
        build_hll_sketch("customer_id").alias("buyers"),
    )


def distinct_rollup(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct orders and buyers by month, quarter, year and overall."""
    agg_exprs = {
        "line_count": F.sum("line_count"),
        "approx_orders": hll_sketch_estimate(hll_union_agg("orders")),
        "approx_buyers": hll_sketch_estimate(hll_union_agg("buyers")),
    }
    by_period = sketches.rollup(*DATE_HIERARCHY)
    totals = by_period.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    return totals.select(date_grain(), *DATE_HIERARCHY, *agg_exprs)


def price_quantiles(marts: Tables) -> DataFrame:
    """Estimate unit price and margin quantiles by category, a summary robust to outliers."""
    measures = ("unit_price", "profit_margin")
    probabilities = [percentile / 100 for percentile in PERCENTILES]

    def summarize_measure(measure: str) -> Column:
        quantiles = percentile_approx(
            col(measure).cast("double"), probabilities, QUANTILE_ACCURACY
        )
        quantile_map = map_from_arrays(lit(list(PERCENTILES)), quantiles)
        return struct(count(measure).alias("n"), quantile_map.alias("quantiles")).alias(
            measure
        )

    lines = add_dimension_attributes(marts["fct_sales"], marts, product=["category"])
    summaries = lines.groupBy("category").agg(*map(summarize_measure, measures))
    return (
        summaries.unpivot("category", measures, "measure", "summary")
        .select("*", explode("summary.quantiles").alias("pct", "estimate"))
        .select("category", "measure", "pct", "summary.n", "estimate")
    )


def frequent_keys(
    marts: Tables, min_share: float = MIN_FREQUENT_KEY_SHARE
) -> DataFrame:
    """Find customer, product and region keys that appear in at least ``min_share`` of all lines."""
    keys = marts["fct_sales"].select("customer_id", "product_id", "region_id")
    return find_frequent_values(keys, min_share).toDF(
        "column_name", "key_value", "approx_lines"
    )
