"""Reconcile an incrementally loaded warehouse against a full source extract."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.models.warehouse import RowCountError, Warehouse
from tillhouse.operators.diff import filter_to_differing_blocks, diff_by_key
from tillhouse.operators.frames import count_rows_by_name
from tillhouse.plans.incremental import update_facts
from tillhouse.sources.schemas import LINE_KEY, SALES_SCHEMA
from tillhouse.storage.scratch import materialize_large

ACTIONS = {"added": "insert", "changed": "update", "removed": "delete"}


def resync_lines(extract_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Sync the raw order lines to ``extract_df``, update the marts, and return the repairs.

    A date cursor misses late-arriving lines and corrections, and no load detects source deletes.
    Each repair includes its ``action`` and the line's net sales in the fact before and after.
    ``extract_df`` is read more than once and must not change between reads.
    """
    raw_table = warehouse.table("ecom_sales")
    fact_table = warehouse.table("fct_sales")
    update_facts(warehouse)
    previous_version = fact_table.version()

    target_df, source_df = filter_to_differing_blocks(
        raw_table.read(), extract_df, "row_id", SALES_SCHEMA.names
    )
    changes_df = diff_by_key(target_df.select(SALES_SCHEMA.names), source_df, "row_id")
    repairs_df = changes_df.select(
        "row_id", col("change_type").alias("action")
    ).replace(ACTIONS)
    repairs_df = materialize_large(repairs_df, "repairs")
    upserts_df = materialize_large(
        source_df.join(repairs_df, "row_id", "left_semi"), "lines"
    )
    raw_table.upsert(upserts_df, LINE_KEY, removed=repairs_df)

    row_counts = count_rows_by_name(
        warehouse.spark, {"source": extract_df, "raw": raw_table.read()}
    )
    if row_counts["source"] != row_counts["raw"]:
        raise RowCountError(f"the raw lines still differ from the source: {row_counts}")
    update_facts(warehouse)

    for suffix, df in zip(
        ("before", "after"),
        fact_table.changes(previous_version, fact_table.version()),
        strict=True,
    ):
        net_sales_df = df.select(
            "row_id", col("net_sales").alias(f"net_sales_{suffix}")
        )
        repairs_df = repairs_df.join(net_sales_df, "row_id", "left")
    return repairs_df
