"""Column encoding options for large Parquet files."""

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType, LongType

KEY_SUFFIXES = ("_id", "_code")


def get_encoding_options(df: DataFrame) -> dict[str, str]:
    """Return writer options that disable dictionary encoding for key and measure columns.

    Parquet attempts dictionary encoding on every column. For high-cardinality columns, this takes
    much of the write time and saves little space, so they rely on the compression codec instead.
    """
    return {
        f"parquet.enable.dictionary#{field.name}": "false"
        for field in df.schema
        if isinstance(field.dataType, LongType | FractionalType)
        or field.name.endswith(KEY_SUFFIXES)
    }
