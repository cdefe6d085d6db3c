"""Date spine generation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, explode, sequence, unix_date


def build_date_spine(df: DataFrame, column: str) -> DataFrame:
    """Return one ``date_day`` row per day from the earliest to the latest date in ``column``.

    The bounds are evaluated lazily, so this triggers no job. The result is empty without dates.
    """
    bounds_df = df.agg(F.min(column).alias("first"), F.max(column).alias("last"))
    epoch_days = sequence(unix_date("first"), unix_date("last"))
    days_df = bounds_df.select(explode(epoch_days).alias("n"))
    return days_df.select(date_from_unix_date("n").alias("date_day"))
