"""Model the effect of discounts on margin and predict unprofitable order lines."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    covar_pop,
    isnotnull,
    rint,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tillhouse.functions.dates import day_literal
from tillhouse.functions.measures import zero_if_null
from tillhouse.predictions.logistic import fit_probability_model
from tillhouse.reports.star import get_dated_lines, add_dimension_attributes
from tillhouse.sources.schemas import Tables

# A correlation this close to zero is floating-point noise, so its sign is meaningless.
CORRELATION_EPSILON = 1e-12


def discount_margin_regression(marts: Tables) -> DataFrame:
    """Fit a least-squares regression of margin on discount per category, with its break-even point.

    Order lines with an invalid discount or an outlier margin are excluded.
    """
    is_valid = zero_if_null("discount").between(0, 1) & col("profit_margin").between(
        -1, 1
    )
    lines_df = add_dimension_attributes(
        marts["fct_sales"].filter(is_valid), marts, product=["category"]
    )
    # Divide whole cents so that lines with equal margins produce identical doubles.
    margin = try_divide(_to_cents("profit"), _to_cents("sales"))
    points_df = lines_df.withColumns(
        {"x": zero_if_null("discount").cast("double"), "y": margin}
    )
    moments_df = points_df.groupBy("category").agg(
        count("*").alias("line_count"),
        *(avg(axis).alias(f"mean_{axis}") for axis in "xy"),
        *(
            when(F.min(axis) < F.max(axis), var_pop(axis)).alias(f"var_{axis}")
            for axis in "xy"
        ),
        covar_pop("x", "y").alias("covariance"),
    )
    correlation = try_divide("covariance", sqrt(col("var_x") * col("var_y")))
    covariance = when(
        F.abs(correlation) > CORRELATION_EPSILON, col("covariance")
    ).otherwise(0.0)
    slope = try_divide(covariance, "var_x")
    intercept = col("mean_y") - slope * col("mean_x")
    return moments_df.select(
        "category",
        "line_count",
        slope.alias("slope"),
        intercept.alias("intercept"),
        correlation.alias("correlation"),
        when(slope < 0, try_divide(-intercept, slope)).alias("break_even_discount"),
    )


def loss_line_classifier(marts: Tables, cutoff: date) -> DataFrame:
    """Train an unprofitable-line classifier on lines before ``cutoff`` and score the rest."""
    lines_df = get_dated_lines(marts).filter(isnotnull("profit"))
    lines_df = add_dimension_attributes(
        lines_df, marts, product=["category", "sub_category"], region=["market"]
    )
    # A discount outside [0, 1] is a data entry error, so treat it as missing.
    valid_discount = when(col("discount").between(0, 1), col("discount").cast("double"))
    features = {
        "usable_discount": valid_discount,
        "lacks_discount": valid_discount.isNull(),
        "kind": concat_ws("/", "category", "sub_category"),
        "direction": signum("sales").cast("string"),
    }
    labeled_df = lines_df.withColumns({**features, "is_loss": ~col("is_profitable")})
    is_before_cutoff = col("order_date") < day_literal(cutoff)
    model = fit_probability_model(
        labeled_df.filter(is_before_cutoff),
        [*features, "category", "market"],
        "is_loss",
    )
    scored_df = model.score(labeled_df.filter(~is_before_cutoff), "loss_probability")
    return scored_df.select("row_id", "is_loss", "loss_probability")


def _to_cents(amount_col: str) -> Column:
    return rint(col(amount_col).cast("double") * 100)
