"""Declared schemas and keys of the source tables."""

from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class Tables(Protocol):
    """Any object that maps table names to DataFrames, such as a source, a warehouse or a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SALES_SCHEMA = _build_schema(
    row_id=LongType(),
    order_id=StringType(),
    order_date=DateType(),
    customer_id=StringType(),
    segment=StringType(),
    region_code=StringType(),
    product_code=StringType(),
    quantity=IntegerType(),
    sales=DecimalType(10, 2),
    discount=DecimalType(10, 2),
    profit=DecimalType(10, 2),
)

SALES_FEED_SCHEMA = StructType(
    [
        *SALES_SCHEMA,
        *_build_schema(batch_no=IntegerType(), extracted_at=TimestampType()),
    ]
)

CUSTOMER_SCHEMA = _build_schema(
    customer_id=StringType(),
    first_name=StringType(),
    last_name=StringType(),
    birth_date=DateType(),
    marital_status=StringType(),
    gender=StringType(),
    email_address=StringType(),
    annual_income=IntegerType(),
    education_level=StringType(),
    occupation=StringType(),
    home_owner=StringType(),
)

PRODUCT_SCHEMA = _build_schema(
    product_code=StringType(),
    product=StringType(),
    category=StringType(),
    subcategory=StringType(),
)

REGION_SCHEMA = _build_schema(
    region_code=StringType(),
    city=StringType(),
    state=StringType(),
    country=StringType(),
    country_latitude=DecimalType(10, 6),
    country_longitude=DecimalType(10, 6),
    region=StringType(),
    market=StringType(),
)

SCHEMAS = {
    "ecom_sales": SALES_SCHEMA,
    "ecom_customer": CUSTOMER_SCHEMA,
    "ecom_product": PRODUCT_SCHEMA,
    "ecom_region": REGION_SCHEMA,
    "ecom_sales_feed": SALES_FEED_SCHEMA,
    "ecom_customer_next": CUSTOMER_SCHEMA,
}

# The four tables ingested into the raw layer, with the primary keys the source enforces.
PRIMARY_KEYS = {
    "ecom_sales": "row_id",
    "ecom_customer": "customer_id",
    "ecom_product": "product_code",
    "ecom_region": "region_code",
}
RAW_TABLES = tuple(PRIMARY_KEYS)

# An order has many lines, so merging on order_id would keep only one of them.
LINE_KEY = ("row_id",)

# Ordering columns for deduplication. The latest version of a line sorts highest.
FEED_VERSION_COLUMNS = ("batch_no", "extracted_at")

# The first run of an incremental load skips rows dated before this day.
INITIAL_CURSOR = date(2018, 1, 1)

# The date of the snapshot extracts, and the default as-of date for the built-in queries.
SNAPSHOT_DAY = date(2023, 12, 31)

# The date of the second customer table extract.
NEXT_SNAPSHOT_DAY = date(2024, 7, 1)
