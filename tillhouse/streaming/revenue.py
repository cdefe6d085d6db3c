"""Monthly revenue by segment, updated incrementally as order lines are added and corrected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import sum_amount, net_sales, sum_revenue
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.frames import union_all
from tillhouse.streaming.inbox import Inbox
from tillhouse.streaming.lines import follow_lines

GROUP_COLUMNS = ("month_start", "customer_segment")


def follow_revenue(warehouse: Warehouse, inbox: Inbox) -> None:
    """Consume the change feed, updating the raw lines and monthly totals for each micro-batch."""
    follow_lines(warehouse, inbox, then=[update_monthly_revenue])


def read_monthly_revenue(warehouse: Warehouse) -> DataFrame:
    """Return the totals as of the latest micro-batch, one row per month and segment with lines."""
    totals_df = warehouse.table("monthly_revenue", "live").read()
    return totals_df.select(*GROUP_COLUMNS, "line_count", "net_sales", "profit")


def update_monthly_revenue(warehouse: Warehouse) -> None:
    """Update the totals from the raw lines by subtracting replaced partitions and adding new ones.

    This retracts the previous version of a corrected line from its original month without a join.
    The totals record the last source table version processed, which prevents double counting.
    """
    lines_table = warehouse.table("ecom_sales")
    totals_table = warehouse.table("monthly_revenue", "live")
    latest_version = lines_table.version()
    processed_version_number = totals_table.version().notes.get("ecom_sales", 0)
    if processed_version_number == latest_version.number:
        return
    removed_df, added_df = lines_table.changes(
        lines_table.version(processed_version_number), latest_version
    )
    partial_dfs = [
        _aggregate_signed_totals(added_df, 1),
        _aggregate_signed_totals(removed_df, -1),
    ]
    if processed_version_number:
        partial_dfs.append(totals_table.read())
    # Track non-null counts so that a sum reverts to null when its last value is retracted.
    updated_df = (
        union_all(partial_dfs)
        .groupBy(*GROUP_COLUMNS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("line_count", "net_sales_values", "profit_values")
            ),
            when(F.sum("net_sales_values") > 0, sum_revenue()).alias("net_sales"),
            when(F.sum("profit_values") > 0, sum_amount("profit")).alias("profit"),
        )
    )
    totals_table.replace(
        updated_df.filter(col("line_count") > 0), {"ecom_sales": latest_version.number}
    )


def _aggregate_signed_totals(lines_df: DataFrame, sign: int) -> DataFrame:
    measures = {
        "line_count": count("*"),
        "net_sales_values": count("sales"),
        "profit_values": count("profit"),
        "net_sales": F.sum(net_sales()),
        "profit": F.sum("profit"),
    }
    return (
        lines_df.filter(isnotnull("order_date"))
        .groupBy(month_start("order_date"), "segment")
        .agg(*(total * sign for total in measures.values()))
        .toDF(*GROUP_COLUMNS, *measures)
    )
