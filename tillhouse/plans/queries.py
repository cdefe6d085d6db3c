"""Entry points that run a job on a directory of Parquet extracts and query its persisted output.

Jobs write to a scratch warehouse unless ``target_dir`` is given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.functions.measures import zero_if_null, sum_revenue
from tillhouse.models.catalog import MARTS
from tillhouse.models.live import LiveModels, load_live_models
from tillhouse.models.warehouse import Warehouse, create_scratch_warehouse
from tillhouse.operators.frames import create_literal_df, global_aggregate, union_all
from tillhouse.operators.merge import add_upsert_outcomes
from tillhouse.plans.customer_totals import update_customer_fact
from tillhouse.plans.dashboards import PAGES, query_dashboard_page, refresh_dashboards
from tillhouse.plans.export import MartExport
from tillhouse.plans.history import update_scd2_history
from tillhouse.plans.incremental import apply_batch, update_sales_fact
from tillhouse.plans.refresh import (
    DailyRefresh,
    compute_control_totals,
    build_gate_report,
)
from tillhouse.quality.quarantine import get_quarantine_tables
from tillhouse.reports.customers import new_vs_returning
from tillhouse.reports.products import revenue_profit_by_category
from tillhouse.sources.feed import (
    split_into_batches,
    get_current_lines,
    get_latest_lines,
)
from tillhouse.sources.files import FileSource
from tillhouse.sources.schemas import LINE_KEY, NEXT_SNAPSHOT_DAY, SNAPSHOT_DAY
from tillhouse.storage.scratch import materialize_large, create_scratch_folder

# The later customer extract, which replaces the original on a second load.
LATER_EXTRACTS = {"ecom_customer": "ecom_customer_next"}

# The revenue column of each fact table.
REVENUE_COLUMNS = {"fct_sales": "net_sales", "fct_customer_summary": "total_net_sales"}


def merge_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the full change feed and return the stored order lines with each one's outcome."""
    source = FileSource(spark, source_dir)
    table = create_scratch_warehouse(spark).table("ecom_sales")
    table.upsert(source["ecom_sales"], LINE_KEY)
    before_df = table.read()
    delta_df = materialize_large(get_latest_lines(source["ecom_sales_feed"]), "delta")
    table.upsert(delta_df, LINE_KEY)
    return add_upsert_outcomes(table.read(), before_df, delta_df, LINE_KEY)


def daily_refresh(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Run the daily job and return control totals from the published marts."""
    warehouse = _target(spark, target_dir, as_of)
    DailyRefresh(FileSource(spark, source_dir), warehouse).run()
    return compute_control_totals(warehouse)


def daily_refresh_gated(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Run the daily job with the quality gate enabled and return each model's status."""
    warehouse = _target(spark, target_dir, as_of)
    refresh_result = DailyRefresh(
        FileSource(spark, source_dir), warehouse, tests="gate"
    ).run()
    return build_gate_report(warehouse, refresh_result)


def fct_sales_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales fact from the snapshot, then apply each change feed batch."""
    source = FileSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    for batch_df in (
        source["ecom_sales"],
        *split_into_batches(source["ecom_sales_feed"]).values(),
    ):
        update_sales_fact(warehouse, batch_df)
    return warehouse["fct_sales"]


def customer_summary_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer fact from the snapshot, then apply each change feed batch."""
    source = FileSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    for batch_df in (
        source["ecom_sales"],
        *split_into_batches(source["ecom_sales_feed"]).values(),
    ):
        update_sales_fact(warehouse, batch_df)
        update_customer_fact(warehouse)
    return warehouse["fct_customer_summary"]


def mart_export(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Export the six marts, then read each back to report its row count, column count and revenue."""
    export = MartExport(
        spark, target_dir or (create_scratch_folder(spark, "export") / "marts").path
    )
    export.replace(load_live_models(spark, source_dir, as_of))
    return union_all(
        df.agg(
            lit(name).alias("mart"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            sum_revenue(REVENUE_COLUMNS.get(name, lit(None))).alias("net_sales"),
        )
        for name, df in export.read().items()
    )


def dashboard_filtered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Query the overview and two more reports with period, market, segment and category filters."""
    marts = load_live_models(spark, source_dir)
    markets = (
        marts["dim_region"]
        .select("market")
        .dropna()
        .distinct()
        .orderBy("market")
        .take(3)
    )
    return query_dashboard_page(
        marts,
        [*PAGES["overview"], revenue_profit_by_category, new_vs_returning],
        period=["2022", "2023-Q1", "2023-11"],
        market=[row.market for row in markets],
        segment=["Consumer", "Corporate"],
        category=["Audio", "Garden", "Kitchen"],
    ).select(
        *("report", "all_time", "year", "month", "month_name", "market", "region"),
        *(
            "customer_segment",
            "country",
            "category",
            "sub_category",
            "is_returning_customer",
        ),
        *(
            "line_count",
            "net_sales",
            "profit",
            "is_loss",
            "orders",
            "buyers",
            "customers",
        ),
        *("customer_share", "revenue_share"),
    )


def _target(
    spark: SparkSession, target_dir: str | None, as_of: date = SNAPSHOT_DAY
) -> Warehouse:
    return (
        Warehouse(spark, target_dir, as_of)
        if target_dir
        else create_scratch_warehouse(spark, as_of)
    )
