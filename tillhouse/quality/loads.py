"""Audits of load strategies for dropped, duplicated and stale records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.dates import day_literal
from tillhouse.functions.measures import net_sales, sum_revenue
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.operators.joins import build_key_range_filter
from tillhouse.operators.keys import split_by_bloom_filter
from tillhouse.operators.profile import audit_key
from tillhouse.sources.feed import get_latest_per_batch
from tillhouse.sources.schemas import SALES_SCHEMA
from tillhouse.storage.scratch import materialize_large

MERGE_KEY_CANDIDATES = (("row_id",), ("order_id",), ("order_id", "product_code"))
LOOKBACK_CANDIDATES = (0, 1, 7, 30, 90, 180, 365)


def merge_key_audit(
    lines: DataFrame, candidates: Sequence[Sequence[str]] = MERGE_KEY_CANDIDATES
) -> DataFrame:
    """Count the lines that would be lost by merging on each candidate key."""
    return union_all(audit_key(lines, key) for key in candidates)


def repeated_deliveries(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the lines an append-only load would duplicate, with record and version counts.

    ``row_id`` is the snapshot's primary key, so only its rows in the feed's key range are read.
    IDs are counted first so that full rows are compared only for potential duplicates.
    """
    pruned_snapshot = snapshot.filter(build_key_range_filter(feed, "row_id"))
    combined = pruned_snapshot.unionByName(feed.select(SALES_SCHEMA.names))
    duplicate_ids = (
        combined.groupBy("row_id").count().filter(col("count") > 1).select("row_id")
    )
    [(candidates, _)] = split_by_bloom_filter(
        materialize_large(duplicate_ids, "ids"), combined
    )
    versions = candidates.groupBy(SALES_SCHEMA.names).count()
    counts = versions.groupBy("row_id").agg(
        F.sum("count").alias("n_records"), count("*").alias("n_versions")
    )
    return materialize_large(counts.filter(col("n_records") > 1), "repeated")


def missed_by_cursor(
    snapshot: DataFrame, feed: DataFrame, initial_cursor: date
) -> DataFrame:
    """Return the lines an incremental load on order date skips, with the cursor in effect.

    The snapshot is the initial load and has no ``batch_no``. Each feed batch is a subsequent load.
    """
    initial_load = snapshot.withColumns(
        {"cursor_date": day_literal(initial_cursor), "offered_before": lit(False)}
    )

    # Deduplication leaves at most one row per line and batch, which bounds each window partition.
    first_batch = F.min("batch_no").over(Window.partitionBy("row_id"))
    deduped_feed = get_latest_per_batch(feed).withColumn("first_batch", first_batch)
    pruned_snapshot = snapshot.filter(build_key_range_filter(feed, "row_id"))
    snapshot_ids = pruned_snapshot.select("row_id", lit(1).alias("known"))
    previously_seen = isnotnull("known") | (col("first_batch") < col("batch_no"))
    incremental_loads = (
        deduped_feed.join(snapshot_ids, "row_id", "left")
        .join(
            _compute_batch_cursors(snapshot, deduped_feed, initial_cursor), "batch_no"
        )
        .withColumn("offered_before", previously_seen)
    )

    is_missed = isnull("order_date") | (col("order_date") < col("cursor_date"))
    return (
        union_all([initial_load, incremental_loads])
        .filter(is_missed)
        .select(
            *("row_id", "batch_no", "order_date", "cursor_date"),
            datediff("cursor_date", "order_date").alias("days_behind"),
            "offered_before",
            net_sales().alias("net_sales"),
        )
    )


def lookback_audit(
    missed: DataFrame,
    initial_cursor: date,
    candidates: Sequence[int] = LOOKBACK_CANDIDATES,
) -> DataFrame:
    """Count the ``missed_by_cursor`` lines that each lookback window (in days) would recover.

    No lookback recovers lines with a null order date or one before the initial cursor.
    """

    def measure(days: int) -> Column:
        in_scope = col("order_date") >= day_literal(initial_cursor)
        is_recovered = coalesce(in_scope & (col("days_behind") <= days), lit(False))
        return struct(
            lit(days).alias("lookback_days"),
            count_if(is_recovered).alias("recovered_lines"),
            count_if(~is_recovered).alias("missed_lines"),
            sum_revenue(when(~is_recovered, col("net_sales"))).alias(
                "missed_net_sales"
            ),
        )

    return missed.agg(array(*map(measure, candidates)).alias("trials")).select(
        inline("trials")
    )


def _compute_batch_cursors(
    snapshot: DataFrame, feed: DataFrame, initial_cursor: date
) -> DataFrame:
    """Return the cursor at the start of each batch, one row per load run."""
    dates = union_all(
        [snapshot.select("order_date"), feed.select("batch_no", "order_date")]
    )
    max_dates = dict(dates.groupBy("batch_no").agg(F.max("order_date")).collect())
    cursor = max(initial_cursor, max_dates.pop(None, None) or initial_cursor)
    batch_cursors = []
    for batch_no in sorted(max_dates):
        batch_cursors.append((batch_no, cursor))
        cursor = max(cursor, max_dates[batch_no] or cursor)
    return create_literal_df(
        snapshot.sparkSession, batch_cursors, "batch_no int, cursor_date date"
    )


def stale_dimension_orphans(
    lines: DataFrame, landed: DataFrame, current: DataFrame
) -> DataFrame:
    """Return customers with sales who are missing from the landed table, current source, or both.

    A reload would add those marked ``needs_reload`` and drop those marked ``removed``.
    """
    customer_totals = (
        lines.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("orders"),
            sum_revenue(net_sales()).alias("net_sales"),
        )
    )
    for flag_col, customers in {"in_landed": landed, "in_current": current}.items():
        lookup = customers.select("customer_id", lit(True).alias(flag_col))
        customer_totals = customer_totals.join(lookup, "customer_id", "left")
    status = (
        when(col("in_current"), "needs_reload")
        .when(col("in_landed"), "removed")
        .otherwise("unknown")
    )
    return customer_totals.filter(isnull("in_landed") | isnull("in_current")).select(
        "customer_id", status.alias("status"), "line_count", "orders", "net_sales"
    )
