"""Business rule monitoring for incoming order lines, to detect a bad extract the day it arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tillhouse.functions.dates import to_utc_date
from tillhouse.models.intermediate import with_derived_measures
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.frames import create_literal_df
from tillhouse.quality import rules
from tillhouse.session import with_settings
from tillhouse.sources.schemas import SALES_FEED_SCHEMA
from tillhouse.streaming.inbox import Inbox

# Each scan task emits one row per day, so a few state store partitions suffice at any data volume.
STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def follow_rules(warehouse: Warehouse, inbox: Inbox) -> None:
    """Keep the rule violation counts up to date.

    The running counts are held in Spark's checkpointed state, one row per day. The table is
    overwritten after each micro-batch, so replaying a batch after a restart is idempotent.
    """
    spark = with_settings(warehouse.spark, STATE_SETTINGS)
    table = warehouse.table("rule_counts", "live")
    counts_df = count_rule_violations(inbox.stream(spark, SALES_FEED_SCHEMA))
    checkpoint_dir = warehouse.state("follow_rules")
    inbox.drain(
        counts_df,
        lambda batch_df, _batch_id: table.replace(batch_df),
        checkpoint_dir,
        "complete",
    )
    if not table.exists():
        table.replace(create_literal_df(spark, [], counts_df.schema))


def read_rule_counts(warehouse: Warehouse) -> DataFrame:
    """Return the violation counts as of the latest micro-batch, one row per extraction date."""
    return warehouse.table("rule_counts", "live").read()


def count_rule_violations(feed_df: DataFrame) -> DataFrame:
    """Count total rows and violations of each rule per UTC extraction date."""
    violation_conditions = {
        "bad_quantity": rules.has_invalid_quantity(),
        "bad_discount": rules.has_invalid_discount(),
        "net_above_gross": rules.is_net_above_gross(),
        "odd_margin": rules.has_extreme_margin(),
        "future_date": rules.has_future_date(col("extract_day")),
    }
    enriched_df = with_derived_measures(feed_df).withColumn(
        "extract_day", to_utc_date("extracted_at")
    )
    return enriched_df.groupBy("extract_day").agg(
        count("*").alias("row_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in violation_conditions.items()
        ),
    )
