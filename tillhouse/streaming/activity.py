"""Per-customer order summary, updated incrementally from a stream of new order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from tillhouse.functions.measures import (
    sum_amount,
    net_sales,
    zero_if_null,
    sum_revenue,
)
from tillhouse.models.marts import is_returning_customer
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.operators.joins import (
    null_safe_join,
    build_key_range_filter,
    anti_join_null_safe,
)
from tillhouse.operators.merge import filter_new_records
from tillhouse.sources.schemas import SALES_SCHEMA
from tillhouse.storage.scratch import materialize
from tillhouse.streaming.inbox import Inbox

ORDER_KEY = ("customer_id", "order_id")


def follow_activity(warehouse: Warehouse, inbox: Inbox) -> None:
    """Merge each micro-batch of new order lines into the customer summary."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_activity_batch(warehouse, batch_df, batch_id)

    inbox.drain(
        inbox.stream(warehouse.spark, SALES_SCHEMA),
        process_batch,
        warehouse.state("follow_activity"),
    )
    if not warehouse.table("customer_activity", "live").exists():
        process_batch(create_literal_df(warehouse.spark, [], SALES_SCHEMA), -1)


def read_customer_activity(warehouse: Warehouse) -> DataFrame:
    """Return the summary as of the latest micro-batch, one row per customer."""
    return warehouse.table("customer_activity", "live").read()


def merge_activity_batch(
    warehouse: Warehouse, batch_df: DataFrame, batch_id: int
) -> None:
    """Merge a micro-batch into the summary, skipping a replay of the last committed batch.

    Dates and sums can be merged directly, but an order may span batches and must be counted once.
    Previously seen orders are therefore stored, one row per order. A set per customer would grow
    without bound for a shared account.
    """
    summary_table = warehouse.table("customer_activity", "live")
    orders_table = warehouse.table("customer_orders", "live")
    summary_version = summary_table.version()
    if summary_version.notes.get("delivery") == batch_id:
        return

    new_orders_df = batch_df.filter(isnotnull("order_id")).select(*ORDER_KEY).distinct()
    if orders_table.exists():
        existing_orders_df = orders_table.read().filter(
            build_key_range_filter(batch_df, "order_id")
        )
        new_orders_df = filter_new_records(existing_orders_df, new_orders_df, ORDER_KEY)
    orders_table.append(new_orders_df)
    # Diff against the version recorded in the summary to include orders from an interrupted attempt.
    orders_version = orders_table.version()
    removed_df, added_df = orders_table.changes(
        orders_table.version(summary_version.notes.get("orders", 0)), orders_version
    )
    partial_dfs = [
        _to_activity_measures(batch_df),
        filter_new_records(removed_df, added_df, ORDER_KEY).select(
            "customer_id", lit(1).alias("total_orders")
        ),
    ]
    totals_df = _merge_customer_totals(union_all(partial_dfs))
    if summary_version.number:
        # Materializing gives the updates a known size, which avoids shuffling unaffected customers.
        updates_df = materialize(totals_df, "activity")
        summary_df = summary_table.read(summary_version)
        join_keys = ["customer_id"]
        matched_df = null_safe_join(
            summary_df, updates_df.select(join_keys), join_keys, "left_semi"
        )
        totals_df = anti_join_null_safe(summary_df, updates_df, join_keys).union(
            _merge_customer_totals(matched_df.union(updates_df))
        )
    summary_table.replace(
        totals_df, {"delivery": batch_id, "orders": orders_version.number}
    )


def _to_activity_measures(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(
        "customer_id",
        col("order_date").alias("first_order_date"),
        col("order_date").alias("last_order_date"),
        net_sales().alias("total_net_sales"),
        col("profit").alias("total_profit"),
    )


def _merge_customer_totals(partials_df: DataFrame) -> DataFrame:
    totals_df = partials_df.groupBy("customer_id").agg(
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        zero_if_null(F.sum("total_orders")).alias("total_orders"),
        sum_revenue("total_net_sales").alias("total_net_sales"),
        sum_amount("total_profit").alias("total_profit"),
    )
    return totals_df.select("*", is_returning_customer())
