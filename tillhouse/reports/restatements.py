"""Restatement reports that explain changes to previously reported figures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    year,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import (
    REVENUE_TOTAL_TYPE,
    net_sales,
    zero_if_null,
    sum_revenue_and_profit,
    sum_revenue,
)
from tillhouse.operators.joins import null_safe_join, build_key_range_filter
from tillhouse.sources.feed import get_latest_per_batch
from tillhouse.storage.scratch import materialize, materialize_large

CAUSES = ("added", "corrected", "moved_in", "moved_out")


def revenue_restatement(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """Return opening revenue, changes by cause and closing revenue per batch and affected month.

    Only lines present in the feed are tracked across versions. The baseline comes from summing
    the snapshot by month.
    """
    month = month_start("order_date").alias("month_start")
    amount = zero_if_null(net_sales())
    affected_lines = snapshot.filter(build_key_range_filter(feed, "row_id")).join(
        feed, "row_id", "left_semi"
    )
    versions = get_latest_per_batch(feed).unionByName(
        affected_lines, allowMissingColumns=True
    )
    state = struct(month, amount.alias("amount"))
    previous_state = lag(state).over(
        Window.partitionBy("row_id").orderBy(asc_nulls_first("batch_no"))
    )
    transitions = versions.select(
        "batch_no", previous_state.alias("old"), state.alias("new")
    )

    def sum_for_cause(cause: str) -> Column:
        return zero_if_null(F.sum(when(col("cause") == cause, col("amount")))).alias(
            cause
        )

    entries = transitions.dropna(subset="batch_no").select(
        "batch_no", inline(_build_restatement_entries())
    )
    changes = entries.groupBy("batch_no", "month_start").agg(
        *map(sum_for_cause, CAUSES)
    )
    baseline = snapshot.groupBy(month).agg(sum_revenue(amount).alias("first_total"))

    net_change = F.expr("added + corrected + moved_in - moved_out")
    cumulative_window = Window.partitionBy("month_start").orderBy("batch_no")
    closing = zero_if_null("first_total") + F.sum(net_change).over(cumulative_window)
    amounts = {
        "opening": closing - net_change,
        **{cause: col(cause) for cause in CAUSES},
        "closing": closing,
    }
    return null_safe_join(changes, baseline, ["month_start"]).select(
        "batch_no",
        "month_start",
        *(expr.cast(REVENUE_TOTAL_TYPE).alias(name) for name, expr in amounts.items()),
    )


def reclassified_revenue(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return yearly totals by old and new market and category for two versions of enriched lines.

    Each (market, category) pair is encoded as a surrogate key to keep the ``row_id`` join narrow.
    """
    label_cols = ["market", "category"]
    label_lookup = before.select(label_cols).union(after.select(label_cols)).distinct()
    label_lookup = materialize(
        label_lookup.withColumn("kind", monotonically_increasing_id()), "labels"
    )
    old_lines = null_safe_join(
        before, label_lookup.withColumnRenamed("kind", "old"), label_cols
    )
    new_lines = null_safe_join(
        after, label_lookup.withColumnRenamed("kind", "new"), label_cols
    )
    comparison_cols = [
        f"{prefix}_{name}" for name in label_cols for prefix in ("old", "new")
    ]
    totals = (
        old_lines.withColumn("year", year("order_date"))
        .join(new_lines.select("row_id", "new").hint("merge"), "row_id")
        .groupBy("year", "old", "new")
        .agg(count("*").alias("line_count"), *sum_revenue_and_profit())
        .join(label_lookup.toDF("old_market", "old_category", "old"), "old")
        .join(label_lookup.toDF("new_market", "new_category", "new"), "new")
        .select("year", *comparison_cols, "line_count", "net_sales", "profit")
        .withColumn(
            "moved",
            ~F.expr("old_market <=> new_market AND old_category <=> new_category"),
        )
    )
    return materialize_large(totals, "reclassified")


def _build_restatement_entries() -> Column:
    """Build the (cause, month, amount) entries for a line's change from ``old`` to ``new``."""
    old, new = col("old"), col("new")

    def build_entry(cause: str, state: Column, amount: Column) -> Column:
        month = state["month_start"].alias("month_start")
        return struct(lit(cause).alias("cause"), month, amount.alias("amount"))

    is_same_month = old["month_start"].eqNullSafe(new["month_start"])
    move_entries = array(
        build_entry("moved_in", new, new["amount"]),
        build_entry("moved_out", old, old["amount"]),
    )
    return (
        when(old.isNull(), array(build_entry("added", new, new["amount"])))
        .when(
            is_same_month,
            array(build_entry("corrected", new, new["amount"] - old["amount"])),
        )
        .otherwise(move_entries)
    )
