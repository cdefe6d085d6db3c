"""Cleaned and enriched history of every ingested version of each order line."""

from pyspark.sql import DataFrame

from tillhouse.models.intermediate import with_derived_measures
from tillhouse.models.staging import with_clean_ids
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.joins import attach, build_key_range_filter
from tillhouse.sources.schemas import (
    FEED_VERSION_COLUMNS,
    LINE_KEY,
    SALES_FEED_SCHEMA,
    Tables,
)
from tillhouse.streaming.inbox import Inbox

VERSION_KEY = [*LINE_KEY, *FEED_VERSION_COLUMNS]


def follow_history(warehouse: Warehouse, inbox: Inbox) -> None:
    """Append each micro-batch's line versions to the history, skipping duplicates.

    A duplicate has the same ``batch_no`` as its original, no matter how late it arrives, so each
    micro-batch is deduplicated only against history within its own ``batch_no`` range.
    """
    spark = warehouse.spark
    history_table = warehouse.table("line_history", "live")
    if not history_table.exists():
        history_table.replace(
            enrich_line_versions(
                create_literal_df(spark, [], SALES_FEED_SCHEMA), warehouse
            )
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        existing_df = history_table.read().filter(
            build_key_range_filter(batch_df, "batch_no")
        )
        versions_df = enrich_line_versions(batch_df.distinct(), warehouse)
        history_table.append(versions_df.join(existing_df, VERSION_KEY, "left_anti"))

    inbox.drain(
        inbox.stream(spark, SALES_FEED_SCHEMA),
        process_batch,
        warehouse.state("follow_history"),
    )


def read_line_history(warehouse: Warehouse) -> DataFrame:
    """Return the history as of the latest micro-batch, one row per order line version."""
    return warehouse.table("line_history", "live").read()


def enrich_line_versions(versions_df: DataFrame, staging_tables: Tables) -> DataFrame:
    """Clean the IDs of feed rows and add category, market, net sales and a profitability flag."""
    lookups = {
        "product_id": staging_tables["stg_product"].select("id", "category"),
        "region_id": staging_tables["stg_region"].select("id", "market"),
    }
    return with_derived_measures(
        attach(with_clean_ids(versions_df), lookups, VERSION_KEY)
    ).select(
        *(*VERSION_KEY, "order_date", "product_id", "category", "region_id", "market"),
        *("net_sales", "is_profitable"),
    )
