"""Control totals to verify that no rows or amounts are lost or duplicated from source to facts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillhouse.functions.measures import (
    AMOUNT_TOTAL_TYPE,
    REVENUE_TOTAL_TYPE,
    net_sales,
    sum_revenue_and_profit,
)
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.sources.schemas import Tables

LINE_LAYERS = ("ecom_sales", "stg_sales", "int_sales_enriched", "fct_sales")
CUSTOMER_LAYERS = ("int_customer_order_summary", "fct_customer_summary")

SCHEMA = (
    "model string, row_count bigint, expected_rows bigint, "
    f"net_sales {REVENUE_TOTAL_TYPE}, profit {AMOUNT_TOTAL_TYPE}, ok boolean"
)


def reconcile_layers(tables: Tables) -> DataFrame:
    """Compute each layer's control totals independently and compare them to the raw order lines."""
    raw_lines = tables["ecom_sales"]
    layers = (*LINE_LAYERS, *CUSTOMER_LAYERS)
    totals = union_all(
        _compute_control_totals(name, tables[name]) for name in layers
    ).collect()
    totals_by_model = {row.model: row for row in totals}
    source = totals_by_model["ecom_sales"]
    customer_count = raw_lines.select("customer_id").distinct().count()

    report = []
    for name in layers:
        _, row_count, revenue, profit = totals_by_model[name]
        expected_rows = source.row_count if name in LINE_LAYERS else customer_count
        is_match = (row_count, revenue, profit) == (
            expected_rows,
            source.net_sales,
            source.profit,
        )
        report.append((name, row_count, expected_rows, revenue, profit, is_match))
    return create_literal_df(raw_lines.sparkSession, report, SCHEMA)


def _compute_control_totals(model: str, df: DataFrame) -> DataFrame:
    df = df.withColumnsRenamed(
        {"total_net_sales": "net_sales", "total_profit": "profit"}
    )
    if "net_sales" not in df.columns:
        df = df.withColumn("net_sales", net_sales())
    row_count = count("*").alias("row_count")
    return df.agg(lit(model).alias("model"), row_count, *sum_revenue_and_profit())
