"""Entry points that build a model from Parquet extracts in a scratch warehouse and read it back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.catalog import resolve_build_order
from tillhouse.models.live import load_live_models
from tillhouse.models.warehouse import Warehouse, create_scratch_warehouse
from tillhouse.sources.files import FileSource
from tillhouse.sources.schemas import SNAPSHOT_DAY


def stg_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the staging view of order lines with cleaned product and region codes."""
    return _build_model(spark, source_dir, "stg_sales")


def stg_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the staging view of customers with warehouse column names."""
    return _build_model(spark, source_dir, "stg_customer")


def stg_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the staging view of products with warehouse column names."""
    return _build_model(spark, source_dir, "stg_product")


def stg_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the staging view of regions with warehouse column names."""
    return _build_model(spark, source_dir, "stg_region")


def int_sales_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the order lines with product and region attributes and the five derived measures."""
    return _build_model(spark, source_dir, "int_sales_enriched")


def int_customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the per-customer summary: first and last order date, order count, revenue, profit."""
    name = "int_customer_order_summary"
    return _materialize_from_lines(spark, source_dir, name)[name]


def dim_customer(
    spark: SparkSession, source_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Build the customer dimension, with full name and age."""
    return _build_model(spark, source_dir, "dim_customer", as_of)


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the product dimension."""
    return _build_model(spark, source_dir, "dim_product")


def dim_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the region dimension."""
    return _build_model(spark, source_dir, "dim_region")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the date dimension, from the first order date to the last."""
    return _build_model(spark, source_dir, "dim_date")


def fct_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the order line fact table."""
    return _materialize_from_lines(spark, source_dir, "fct_sales")["fct_sales"]


def fct_customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer fact table, with recency and a returning-customer flag."""
    warehouse = _materialize_from_lines(spark, source_dir, "int_customer_order_summary")
    warehouse.build("fct_customer_summary")
    return warehouse["fct_customer_summary"]


def _build_model(
    spark: SparkSession, source_dir: str, name: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    warehouse = create_scratch_warehouse(
        spark, as_of, raw=FileSource(spark, source_dir)
    )
    for model_name in resolve_build_order(warehouse.models, [name]):
        warehouse.build(model_name)
    return warehouse[name]


def _materialize_from_lines(
    spark: SparkSession, source_dir: str, name: str
) -> Warehouse:
    """Materialize a model that needs only order lines, without writing ``int_sales_enriched``."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.store(name, load_live_models(spark, source_dir)[name])
    return warehouse
