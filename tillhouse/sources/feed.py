"""The change feed of new and updated order lines, which may hold several versions of a line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.joins import build_key_range_filter
from tillhouse.operators.merge import get_latest_records, upsert_sparse
from tillhouse.sources.schemas import FEED_VERSION_COLUMNS, LINE_KEY, SALES_SCHEMA
from tillhouse.storage.scratch import materialize_large


def get_latest_lines(feed_df: DataFrame) -> DataFrame:
    """Return the latest version of each order line, projected to the sales schema."""
    return get_latest_records(feed_df, LINE_KEY, FEED_VERSION_COLUMNS).select(
        SALES_SCHEMA.names
    )


def get_latest_per_batch(feed_df: DataFrame) -> DataFrame:
    """Return the latest version of each order line per batch, as input for each load run."""
    # Putting batch_no first leaves the rows already sorted for a write partitioned by batch.
    return get_latest_records(feed_df, ["batch_no", *LINE_KEY], ["extracted_at"])


def get_current_lines(snapshot_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return the current sales table by upserting the whole feed into the snapshot.

    Lines absent from the feed pass through without a shuffle, and the feed is deduplicated only
    once, however often the result is read.
    """
    in_key_range = build_key_range_filter(feed_df, "row_id")
    latest_df = materialize_large(get_latest_lines(feed_df), "latest")
    merged_df = upsert_sparse(snapshot_df.filter(in_key_range), latest_df, LINE_KEY)
    return snapshot_df.filter(~in_key_range).unionByName(merged_df)


def split_into_batches(feed_df: DataFrame) -> dict[int, DataFrame]:
    """Return each batch's deduplicated order lines, keyed and ordered by batch number.

    The feed is deduplicated once and partitioned by batch, so each run reads only its own files.
    """
    lines = get_latest_per_batch(feed_df).select(*SALES_SCHEMA.names, "batch_no")
    materialized_df = materialize_large(lines, "batches", partition_by=["batch_no"])
    batch_numbers = sorted(
        batch_no
        for (batch_no,) in materialized_df.select("batch_no").distinct().collect()
    )
    return {
        n: materialized_df.filter(col("batch_no") == n).select(SALES_SCHEMA.names)
        for n in batch_numbers
    }
