"""Incremental updates of the customer fact, with cost proportional to the changed order lines.

Totals cannot be adjusted from a changed line alone: it may be one of several in its order, or the
customer's latest. Lines are therefore also aggregated by order, customer and day. A change is
applied by comparing the aggregates of the affected orders before and after it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tillhouse.functions.measures import (
    AMOUNT_TOTAL_TYPE,
    REVENUE_TOTAL_TYPE,
    zero_if_null,
)
from tillhouse.models.marts import fct_customer_summary
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import (
    attach,
    null_safe_join,
    build_key_range_filter,
    anti_join_null_safe,
)
from tillhouse.operators.keys import split_by_bloom_filter
from tillhouse.storage.ranges import in_ranges
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table, TableVersion

ORDER_AGGREGATE_KEY = ("order_id", "customer_id", "order_date")
# Track non-null counts so that a sum reverts to null when its last value is removed.
ORDER_AGGREGATE_TYPES = {
    "lines": "bigint",
    "net_sales_values": "bigint",
    "profit_values": "bigint",
    "net_sales": REVENUE_TOTAL_TYPE,
    "profit": AMOUNT_TOTAL_TYPE,
}


def update_customer_fact(warehouse: Warehouse) -> None:
    """Sync the customer fact with the sales fact, however many batches it is behind.

    The first call after a build aggregates the whole sales fact; later calls read only its
    rewritten files. Each table records the upstream version it reflects, so the next call recovers
    from an interrupted run.
    """
    sales_table = warehouse.table("fct_sales")
    summary_table = warehouse.table("fct_customer_summary")
    aggregates_table = warehouse.table("order_days", "intermediate")
    sales_version = sales_table.version()
    summary_version = summary_table.version()
    if summary_version.notes.get("fct_sales") == sales_version.number:
        return
    if "order_days" in summary_version.notes:
        applied_version = aggregates_table.version(summary_version.notes["order_days"])
        _update_order_aggregates(aggregates_table, sales_table, sales_version)
        totals_df = _apply_order_changes(
            summary_table.read(summary_version), aggregates_table, applied_version
        )
    else:
        lines = sales_table.read(sales_version)
        aggregates_df = in_ranges(
            _sum_order_measures(_to_order_measures(lines)), "order_id", lines.count()
        )
        aggregates_table.replace(aggregates_df, {"fct_sales": sales_version.number})
        totals_df = materialize(
            _aggregate_by_customer(aggregates_table.read()), "totals"
        )
    source_versions = {
        "fct_sales": sales_version.number,
        "order_days": aggregates_table.version().number,
    }
    summary_table.replace(fct_customer_summary(totals_df), source_versions)


def _update_order_aggregates(
    tallies: Table, sales_table: Table, sales_version: TableVersion
) -> None:
    applied_version_number = tallies.version().notes["fct_sales"]
    if applied_version_number == sales_version.number:
        return
    removed_df, added_df = map(
        _to_order_measures,
        sales_table.changes(sales_table.version(applied_version_number), sales_version),
    )
    changes_df = materialize(_compute_net_change(removed_df, added_df), "changes")
    [stored_df] = _filter_to_changed_keys(
        changes_df, ORDER_AGGREGATE_KEY, tallies.read()
    )
    updated_df = materialize(
        _sum_order_measures(stored_df.unionByName(changes_df)), "tallies"
    )
    upserts_df = updated_df.filter("lines > 0")
    deletes_df = updated_df.filter("lines = 0")
    tallies.upsert(
        upserts_df,
        ORDER_AGGREGATE_KEY,
        notes={"fct_sales": sales_version.number},
        removed=deletes_df,
    )


def _apply_order_changes(
    summary_df: DataFrame, tallies: Table, applied_version: TableVersion
) -> DataFrame:
    """Return all customers' totals, updated with the order changes since ``applied_version``."""
    changes_df = materialize(
        _compute_net_change(*tallies.changes(applied_version, tallies.version())),
        "changes",
    )
    snapshots = _filter_to_changed_keys(
        changes_df,
        ORDER_AGGREGATE_KEY[:2],
        tallies.read(applied_version),
        tallies.read(),
    )
    old_df, new_df = map(_aggregate_by_customer, snapshots)
    customer_ids_df = changes_df.select("customer_id")
    [(summary_df, unaffected_df)] = split_by_bloom_filter(
        customer_ids_df, summary_df.select(new_df.columns)
    )
    stored_df = null_safe_join(
        summary_df, customer_ids_df.distinct(), ["customer_id"], "left_semi"
    )

    totals_by_state = {"stored": stored_df, "old": old_df, "new": new_df}
    combined_df = (
        union_all(
            df.select("customer_id", struct("*").alias(state))
            for state, df in totals_by_state.items()
        )
        .groupBy("customer_id")
        .agg(*(F.max(state).alias(state) for state in totals_by_state))
    )
    adjusted_df = materialize(
        combined_df.select(
            "customer_id", *_build_adjusted_totals(), _needs_recompute()
        ),
        "totals",
    )
    result_dfs = [
        anti_join_null_safe(summary_df, adjusted_df, ["customer_id"]),
        adjusted_df.filter("NOT in_doubt"),
    ]
    recompute_ids_df = adjusted_df.filter("in_doubt").select(
        col("customer_id").alias("id"), "in_doubt"
    )
    if not recompute_ids_df.isEmpty():
        [(candidate_df, _)] = split_by_bloom_filter(
            recompute_ids_df.select(col("id").alias("customer_id")), tallies.read()
        )
        flagged_df = attach(
            candidate_df,
            {"customer_id": recompute_ids_df},
            ["order_id"],
            match_nulls=True,
        )
        result_dfs.append(
            materialize(_aggregate_by_customer(flagged_df.filter("in_doubt")), "totals")
        )
    return union_all([unaffected_df, *result_dfs]).drop("in_doubt")


def _build_adjusted_totals() -> list[Column]:
    """Build columns that adjust stored totals from the changed orders' old state to the new."""
    stored, old, new = map(col, ("stored", "old", "new"))

    def adjust_total(name: str, data_type: str) -> Column:
        amount = (
            zero_if_null(stored[name])
            - zero_if_null(old[name])
            + zero_if_null(new[name])
        )
        has_values = stored[name].isNotNull() | new[name].isNotNull()
        return when(has_values, amount).cast(data_type).alias(name)

    return [
        least(stored["first_order_date"], new["first_order_date"]).alias(
            "first_order_date"
        ),
        greatest(stored["last_order_date"], new["last_order_date"]).alias(
            "last_order_date"
        ),
        adjust_total("total_orders", "bigint"),
        adjust_total("total_net_sales", REVENUE_TOTAL_TYPE),
        adjust_total("total_profit", AMOUNT_TOTAL_TYPE),
    ]


def _needs_recompute() -> Column:
    """Flag customers who may have lost a first or last order date, or their only line or amount.

    Their totals must be recomputed from all of their order aggregates.
    """
    stored, old, new = map(col, ("stored", "old", "new"))
    replacement_checks = {
        "first_order_date": new["first_order_date"] <= old["first_order_date"],
        "last_order_date": new["last_order_date"] >= old["last_order_date"],
        **{
            name: new[name].isNotNull()
            for name in ("total_orders", "total_net_sales", "total_profit")
        },
    }
    recompute_conditions = [
        (old[name] == stored[name]) & ~is_replaced.eqNullSafe(True)
        for name, is_replaced in replacement_checks.items()
    ]
    return greatest(lit(False), *recompute_conditions).alias("in_doubt")


def _filter_to_changed_keys(
    changes_df: DataFrame, key: Sequence[str], *snapshots: DataFrame
) -> list[DataFrame]:
    """Filter each snapshot to the changed keys, skipping files outside their order id range."""
    in_key_range = build_key_range_filter(changes_df, "order_id") | isnull("order_id")
    keys_df = changes_df.select(*key)
    splits = split_by_bloom_filter(
        keys_df, *(snapshot.filter(in_key_range) for snapshot in snapshots)
    )
    return [null_safe_join(split.near, keys_df, key, "left_semi") for split in splits]


def _to_order_measures(lines: DataFrame) -> DataFrame:
    counts = [
        lit(1),
        isnotnull("net_sales").cast("int"),
        isnotnull("profit").cast("int"),
    ]
    amounts = [zero_if_null("net_sales"), zero_if_null("profit")]
    return lines.select(*ORDER_AGGREGATE_KEY, *counts, *amounts).toDF(
        *ORDER_AGGREGATE_KEY, *ORDER_AGGREGATE_TYPES
    )


def _sum_order_measures(tallies: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).cast(data_type).alias(name)
        for name, data_type in ORDER_AGGREGATE_TYPES.items()
    )
    return tallies.groupBy(*ORDER_AGGREGATE_KEY).agg(*sums)


def _compute_net_change(removed_df: DataFrame, added_df: DataFrame) -> DataFrame:
    net_df = _sum_order_measures(
        added_df.union(
            removed_df.withColumns({name: -col(name) for name in ORDER_AGGREGATE_TYPES})
        )
    )
    return net_df.filter(greatest(*(col(name) != 0 for name in ORDER_AGGREGATE_TYPES)))


def _aggregate_by_customer(tallies: DataFrame) -> DataFrame:
    def sum_or_null(name: str) -> Column:
        amount = when(F.sum(f"{name}_values") > 0, F.sum(name))
        return amount.cast(ORDER_AGGREGATE_TYPES[name]).alias(f"total_{name}")

    return tallies.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        count_distinct("order_id").alias("total_orders"),
        sum_or_null("net_sales"),
        sum_or_null("profit"),
    )
