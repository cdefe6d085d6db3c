"""Staging models: raw tables mapped one-to-one to warehouse column names, with no joins.

Every dimension's primary key is named ``id``. Order lines reference them through the foreign keys
``customer_id``, ``product_id`` and ``region_id``.
"""

from pyspark.sql import DataFrame

from tillhouse.functions.text import CODE_PREFIXES, clean_code
from tillhouse.sources import schemas


def with_clean_ids(raw_lines: DataFrame) -> DataFrame:
    """Clean the product and region codes of order lines and rename them to id columns."""
    cleaned = raw_lines.withColumns(
        {col_name: clean_code(col_name) for col_name in CODE_PREFIXES}
    )
    return cleaned.withColumnsRenamed(
        {"product_code": "product_id", "region_code": "region_id"}
    )


def stg_sales(raw: DataFrame) -> DataFrame:
    """Stage order lines with cleaned foreign keys. Dimension primary keys are never cleaned."""
    return with_clean_ids(raw.select(schemas.SALES_SCHEMA.names))


def stg_customer(raw: DataFrame) -> DataFrame:
    """Stage customers, leaving text values exactly as entered."""
    return raw.select(schemas.CUSTOMER_SCHEMA.names).withColumnsRenamed(
        {"customer_id": "id", "email_address": "email", "education_level": "edu_level"}
    )


def stg_product(raw: DataFrame) -> DataFrame:
    """Stage products. Primary keys that start with PP are valid and left unchanged."""
    return raw.select(schemas.PRODUCT_SCHEMA.names).withColumnsRenamed(
        {"product_code": "id", "product": "product_name", "subcategory": "sub_category"}
    )


def stg_region(raw: DataFrame) -> DataFrame:
    """Stage regions. Primary keys that start with RR are valid and left unchanged."""
    return raw.select(schemas.REGION_SCHEMA.names).withColumnRenamed(
        "region_code", "id"
    )
