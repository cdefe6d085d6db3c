"""Incrementally update the fact tables and date dimension from changed order lines."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, isnotnull, isnull

from tillhouse.models.intermediate import with_derived_measures
from tillhouse.models.marts import dim_date, fct_sales
from tillhouse.models.staging import stg_sales
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.diff import find_unmatched_rows
from tillhouse.plans.customer_totals import update_customer_fact
from tillhouse.quality.quarantine import get_quarantine_tables, add_rejection_reasons
from tillhouse.sources.schemas import LINE_KEY
from tillhouse.storage.scratch import materialize_large
from tillhouse.storage.table import TableVersion


class QuarantineChanges(NamedTuple):
    """Order lines an update released from quarantine to the facts, or withdrew to quarantine."""

    released: DataFrame
    withdrawn: DataFrame


def apply_batch(
    warehouse: Warehouse, batch_df: DataFrame, validate: bool = False
) -> QuarantineChanges | None:
    """Upsert deduplicated order lines into the raw table and propagate them to the marts."""
    warehouse.table("ecom_sales").upsert(batch_df, LINE_KEY)
    return update_facts(warehouse, validate)


def update_facts(
    warehouse: Warehouse, validate: bool = False
) -> QuarantineChanges | None:
    """Apply raw inserts, updates and deletes to both fact tables and the date dimension.

    If ``validate`` is set, or the facts were already built from validated lines, each changed line
    is routed to either the facts or the quarantine and removed from the other. The sales fact
    records the last raw version it processed, so the next call resumes an interrupted update.
    """
    raw_table = warehouse.table("ecom_sales")
    lineage = warehouse.origin("fct_sales")
    was_validated = lineage.get("screened", False)
    latest_version = raw_table.version()
    quarantine_changes = None
    processed_version = raw_table.version(
        0 if validate and not was_validated else lineage.get("ecom_sales", 0)
    )
    if processed_version.number != latest_version.number:
        changed_df, stale_df = _get_changed_lines(
            warehouse, processed_version, latest_version
        )
        if validate or was_validated:
            quarantine_changes = _update_with_quarantine(
                warehouse, changed_df, stale_df, afresh=not processed_version.number
            )
        else:
            update_sales_fact(
                warehouse, changed_df, {"ecom_sales": latest_version.number}, stale_df
            )
    update_customer_fact(warehouse)
    update_calendar(warehouse)
    return quarantine_changes


def update_sales_fact(
    warehouse: Warehouse,
    raw_lines_df: DataFrame,
    metadata: dict | None = None,
    removed_df: DataFrame | None = None,
) -> None:
    """Upsert deduplicated order lines into the sales fact, rewriting only the affected key ranges.

    The fact is partitioned by line ID rather than by date, because a correction can change a line's
    date but not its ID. The upsert is idempotent.
    """
    fact_table = warehouse.table("fct_sales")
    sort_columns = warehouse.models["fct_sales"].sorted_by
    sales_df = fct_sales(with_derived_measures(stg_sales(raw_lines_df)))
    fact_table.upsert(
        sales_df, LINE_KEY, notes=metadata, removed=removed_df, sorted_by=sort_columns
    )


def update_calendar(warehouse: Warehouse) -> None:
    """Rebuild the date dimension to span the first and last order dates in the customer fact."""
    order_dates = explode(array("first_order_date", "last_order_date")).alias(
        "order_date"
    )
    warehouse.store(
        "dim_date", dim_date(warehouse["fct_customer_summary"].select(order_dates))
    )


def _get_changed_lines(
    warehouse: Warehouse, processed_version: TableVersion, latest_version: TableVersion
) -> tuple[DataFrame, DataFrame]:
    """Return the lines inserted or updated since ``processed_version``, and the stale rows.

    If the last processed version is unknown, every row in the sales fact is treated as stale.
    """
    raw_table = warehouse.table("ecom_sales")
    fact_table = warehouse.table("fct_sales")
    removed_df, added_df = raw_table.changes(processed_version, latest_version)
    if not processed_version.number:
        return added_df, fact_table.read() if fact_table.exists() else removed_df
    diff_df = materialize_large(find_unmatched_rows(added_df, removed_df), "changes")
    return diff_df.filter("surplus > 0").drop("surplus"), diff_df.filter("surplus < 0")


def _update_with_quarantine(
    warehouse: Warehouse, changed_df: DataFrame, stale_df: DataFrame, afresh: bool
) -> QuarantineChanges:
    """Route each changed line to the quarantine or the sales fact. The fact is written last."""
    (accepted_table, quarantine_table), fact_table = get_quarantine_tables(
        warehouse
    ), warehouse.table("fct_sales")
    validated_df = materialize_large(
        add_rejection_reasons(changed_df, warehouse, warehouse.as_of), "judged"
    )
    rejected_df = validated_df.filter(isnotnull("reasons"))
    accepted_df = validated_df.filter(isnull("reasons")).drop("reasons")

    lineage = warehouse.origin("ecom_sales")
    previous_versions = {
        table: table.version() for table in (quarantine_table, fact_table)
    }
    pending_writes = {quarantine_table: rejected_df}
    if accepted_table.exists():
        pending_writes[accepted_table] = accepted_df
    for table, df in pending_writes.items():
        if afresh:
            table.replace(df, lineage)
        else:
            table.upsert(df, LINE_KEY, notes=lineage, removed=stale_df)
    update_sales_fact(warehouse, accepted_df, {**lineage, "screened": True}, stale_df)

    removed_by_table = {
        table: table.changes(version, table.version())[0]
        for table, version in previous_versions.items()
    }
    return QuarantineChanges(
        released=accepted_df.join(
            removed_by_table[quarantine_table], list(LINE_KEY), "left_semi"
        ),
        withdrawn=rejected_df.join(
            removed_by_table[fact_table], list(LINE_KEY), "left_semi"
        ),
    )
