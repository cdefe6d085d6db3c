"""Entry points that fit models on Parquet extracts, using the snapshot's last year as the holdout."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.live import load_live_models
from tillhouse.predictions import forecast, margins, repeat
from tillhouse.sources.schemas import SNAPSHOT_DAY

HOLDOUT_START = date(SNAPSHOT_DAY.year, 1, 1)


def discount_margin_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each category's regression of margin on discount and its break-even discount."""
    return margins.discount_margin_regression(load_live_models(spark, source_dir))


def loss_line_classifier(
    spark: SparkSession, source_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return the loss probability and actual label of each order line on or after ``cutoff``."""
    return margins.loss_line_classifier(load_live_models(spark, source_dir), cutoff)


def repeat_purchase_model(
    spark: SparkSession, source_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return each past buyer's repurchase probability and label for the year from ``cutoff``."""
    return repeat.repeat_purchase_model(load_live_models(spark, source_dir), cutoff)


def revenue_forecast(
    spark: SparkSession, source_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return each market's forecast and actual revenue for the twelve months from ``cutoff``."""
    return forecast.revenue_forecast(load_live_models(spark, source_dir), cutoff)
