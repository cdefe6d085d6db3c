"""Streaming upserts from the change feed into the raw order lines table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillhouse.models.warehouse import Warehouse
from tillhouse.sources.schemas import (
    FEED_VERSION_COLUMNS,
    LINE_KEY,
    SALES_SCHEMA,
    SALES_FEED_SCHEMA,
)
from tillhouse.streaming.inbox import Inbox


def seed_lines(warehouse: Warehouse, snapshot_df: DataFrame) -> None:
    """Initialize the raw table from a snapshot, treating its rows as older than any feed row."""
    table = warehouse.table("ecom_sales")
    if not table.exists():
        table.upsert(
            snapshot_df.select(SALES_SCHEMA.names).to(SALES_FEED_SCHEMA), LINE_KEY
        )


def follow_lines(
    warehouse: Warehouse, inbox: Inbox, then: Sequence[Callable[[Warehouse], None]] = ()
) -> None:
    """Upsert each micro-batch into the raw sales table, then run the downstream updates in ``then``.

    Each line stores the batch number and timestamp of its extract, and the latest version is kept.
    Duplicates, replays and out-of-order arrival therefore do not affect the result.
    """

    def update_downstream_tables() -> None:
        for update in then:
            update(warehouse)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.table("ecom_sales").upsert(batch_df, LINE_KEY, FEED_VERSION_COLUMNS)
        update_downstream_tables()

    if warehouse.table("ecom_sales").exists():
        update_downstream_tables()
    inbox.drain(
        inbox.stream(warehouse.spark, SALES_FEED_SCHEMA),
        process_batch,
        warehouse.state("follow_lines"),
    )
