"""Predict which existing customers will order again within a year."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    log1p,
    rint,
    struct,
    when,
)

from tillhouse.functions.dates import day_literal
from tillhouse.predictions.logistic import fit_probability_model
from tillhouse.reports.star import get_dated_lines
from tillhouse.sources.schemas import Tables
from tillhouse.storage.scratch import materialize

FEATURES = ("recency", "tenure", "purchases", "recent_purchases")
STEPS_PER_LOG_UNIT = 4


def repeat_purchase_model(marts: Tables, cutoff: date) -> DataFrame:
    """Predict the one-year repurchase probability of each customer who bought before ``cutoff``.

    The model is trained on features as of a year earlier, so all training labels are known by the
    cutoff. The returned ``bought_again`` is the holdout label and is not used in training.
    """
    lines_df = get_dated_lines(marts).filter(isnotnull("customer_id"))
    purchases_df = lines_df.select("customer_id", "order_date").distinct()
    cutoff_date = day_literal(cutoff)
    snapshots_df = purchases_df.groupBy("customer_id").agg(
        _purchase_history_as_of(add_months(cutoff_date, -12)).alias("earlier"),
        _purchase_history_as_of(cutoff_date).alias("current"),
    )
    snapshots_df = materialize(snapshots_df, "standings")

    def get_buyer_features(snapshot_col: str) -> DataFrame:
        return snapshots_df.select("customer_id", f"{snapshot_col}.*").filter(
            isnotnull("recency")
        )

    model = fit_probability_model(
        get_buyer_features("earlier"), FEATURES, "bought_again"
    )
    scored_df = model.score(get_buyer_features("current"), "return_probability")
    return scored_df.select("customer_id", "bought_again", "return_probability")


def _purchase_history_as_of(as_of: Column) -> Column:
    """Build a struct of purchase features before ``as_of`` and the next year's repurchase label."""
    order_date = col("order_date")
    prior_order_date = when(order_date < as_of, order_date)
    raw_features = {
        "recency": datediff(as_of, F.max(prior_order_date)),
        "tenure": datediff(as_of, F.min(prior_order_date)),
        "purchases": count(prior_order_date),
        "recent_purchases": count_if(prior_order_date >= add_months(as_of, -12)),
    }
    bought_again = bool_or((order_date >= as_of) & (order_date < add_months(as_of, 12)))
    binned_features = (_log_bin(raw_features[name]).alias(name) for name in FEATURES)
    return struct(*binned_features, bought_again.alias("bought_again"))


def _log_bin(value: Column) -> Column:
    """Bin ``value`` on a log scale.

    This dampens outliers such as shared accounts and lets similar customers be aggregated into
    one weighted training row.
    """
    return rint(log1p(value) * STEPS_PER_LOG_UNIT) / STEPS_PER_LOG_UNIT
