"""CLI command handlers. Handlers that validate data return whether the checks passed."""

import inspect
import json
from argparse import Namespace
from collections import Counter
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import queries as model_queries
from tillhouse.models.catalog import define_models
from tillhouse.models.warehouse import Warehouse
from tillhouse.plans import drills
from tillhouse.plans import queries as job_queries
from tillhouse.plans.build import build_models, inventory
from tillhouse.plans.cursor import CursorLoad
from tillhouse.plans.dashboards import REPORTS, query_dashboard_page, refresh_dashboards
from tillhouse.plans.dimensions import DIMENSIONS, reload_dimensions
from tillhouse.plans.export import MartExport
from tillhouse.plans.history import update_scd2_history
from tillhouse.plans.incremental import update_facts
from tillhouse.plans.load import load_tables, merge_tables, reconcile
from tillhouse.plans.refresh import DailyRefresh, build_gate_report
from tillhouse.plans.resync import resync_lines
from tillhouse.predictions import queries as prediction_queries
from tillhouse.quality import queries as quality_queries
from tillhouse.quality.checks import results_to_dataframe, run_checks
from tillhouse.quality.quarantine import quarantine_lines, without_rejected_lines
from tillhouse.quality.suite import get_checks_for_models, get_declared_checks
from tillhouse.reports import queries as report_queries
from tillhouse.reports.slicers import filter_marts
from tillhouse.sources.database import DatabaseSource
from tillhouse.sources.files import FORMAT_OPTIONS, FileSource
from tillhouse.sources.schemas import RAW_TABLES, Tables
from tillhouse.storage.scratch import materialize
from tillhouse.streaming.activity import follow_activity
from tillhouse.streaming.history import follow_history
from tillhouse.streaming.inbox import Inbox
from tillhouse.streaming.lines import follow_lines
from tillhouse.streaming.monitor import follow_rules
from tillhouse.streaming.revenue import follow_revenue

PREVIEW_ROWS = 100

STREAMING_JOBS = {
    "lines": follow_lines,
    "revenue": follow_revenue,
    "history": follow_history,
    "rules": follow_rules,
    "activity": follow_activity,
}

QUERIES = {
    name: function
    for module in (
        *(model_queries, job_queries, drills),
        *(quality_queries, report_queries, prediction_queries),
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def refresh(spark: SparkSession, args: Namespace) -> bool:
    """Run the daily job: load the sources, then rebuild and test every model."""
    source = _source(spark, args)
    warehouse = _open_warehouse(spark, args)
    job = DailyRefresh(
        source, warehouse, args.tests, _get_cursor_load(warehouse, args), args.run_id
    )
    outcome = job.run()
    _show_preview(build_gate_report(warehouse, outcome))
    return outcome.passed


def load(spark: SparkSession, args: Namespace) -> bool:
    """Load source tables into the raw layer."""
    source = _source(spark, args)
    warehouse = _open_warehouse(spark, args)
    table_names = args.table or RAW_TABLES
    if args.merge:
        merge_tables(source, warehouse, table_names)
    else:
        load_tables(source, warehouse, table_names, _get_cursor_load(warehouse, args))
    if not args.reconcile:
        return True
    reconciliation_df = reconcile(source, warehouse, table_names)
    _show_preview(reconciliation_df)
    return reconciliation_df.filter("NOT ok").isEmpty()


def reload(spark: SparkSession, args: Namespace) -> None:
    """Reload customers, products or regions and their models, leaving order lines unchanged."""
    warehouse = _open_warehouse(spark, args)
    rebuilt_models = reload_dimensions(
        _source(spark, args), warehouse, args.table or list(DIMENSIONS)
    )
    _show_preview(inventory(warehouse, rebuilt_models))


def resync(spark: SparkSession, args: Namespace) -> None:
    """Reconcile all order lines with the source, fix the raw and fact tables, and list changes."""
    source = _source(spark, args)
    sales_df = source["ecom_sales"]
    if isinstance(source, DatabaseSource):
        sales_df = materialize(sales_df, "extract")
    _write_or_preview(resync_lines(sales_df, _open_warehouse(spark, args)), args)


def build(spark: SparkSession, args: Namespace) -> None:
    """Build models from the raw layer, in dependency order."""
    warehouse = _open_warehouse(spark, args)
    if args.accepted_only:
        warehouse = without_rejected_lines(warehouse)
    _show_preview(
        inventory(
            warehouse, build_models(warehouse, args.model, upstream=not args.alone)
        )
    )


def update(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the fact tables and date dimension from changed raw order lines."""
    warehouse = _open_warehouse(spark, args)
    update_facts(warehouse, args.screen)
    _show_preview(
        inventory(warehouse, ["fct_sales", "fct_customer_summary", "dim_date"])
    )


def test(spark: SparkSession, args: Namespace) -> bool:
    """Run the declared data quality checks on stored tables. Checks on unbuilt models do not pass."""
    results = run_checks(
        _open_warehouse(spark, args), get_checks_for_models(args.model, args.as_of)
    )
    _show_preview(results_to_dataframe(spark, results))
    return all(result.passed for result in results)


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split raw order lines into accepted and rejected tables, recording rejection reasons."""
    for table in quarantine_lines(_open_warehouse(spark, args)):
        print(f"{table.read().count()} lines in {table.folder.path}")


def history(spark: SparkSession, args: Namespace) -> None:
    """Merge the current snapshot of a raw table into its SCD Type 2 history."""
    update_scd2_history(
        _open_warehouse(spark, args), args.table, _resolve_as_of_date(args)
    )


def follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on files added to the inbox folder since the last run."""
    stream_source = Inbox(args.inbox, args.format, poll_every=args.poll_every)
    STREAMING_JOBS[args.job](_open_warehouse(spark, args), stream_source)


def dashboards(spark: SparkSession, args: Namespace) -> None:
    """Materialize the reports for all three dashboard pages from a single snapshot of the marts."""
    _show_preview(refresh_dashboards(_open_warehouse(spark, args)))


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the two fact tables and four dimension tables, and print their output paths."""
    mart_export = MartExport(spark, args.target, args.archive)
    mart_export.replace(_open_warehouse(spark, args), args.format)
    if args.database:
        mart_export.publish(args.database)
    print(json.dumps(mart_export.folders(), indent=2))


def report(spark: SparkSession, args: Namespace) -> None:
    """Run one dashboard report against the marts, with optional filters on the order lines."""
    _write_or_preview(
        REPORTS[args.name](
            filter_marts(_open_warehouse(spark, args), **_get_filters(args))
        ),
        args,
    )


def page(spark: SparkSession, args: Namespace) -> None:
    """Run all reports on a dashboard page with the same filters."""
    _write_or_preview(
        query_dashboard_page(
            _open_warehouse(spark, args), args.name, **_get_filters(args)
        ),
        args,
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query with the warehouse tables and models registered as views."""
    _open_warehouse(spark, args).register_views()
    _write_or_preview(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query directly on a folder of extracts, without a warehouse."""
    query_fn = QUERIES[args.name]
    options = (
        {"as_of": _resolve_as_of_date(args)}
        if "as_of" in inspect.signature(query_fn).parameters
        else {}
    )
    _write_or_preview(query_fn(spark, args.source, **options), args)


def describe(_spark: SparkSession, _args: Namespace) -> None:
    """List the models with their inputs and test counts, and the predefined queries."""
    check_counts = Counter(check.model for check in get_declared_checks())
    print("Models")
    for name, model in define_models().items():
        inputs = ", ".join(model.inputs)
        print(
            f"  {name}: {model.layer} {model.stored_as} from {inputs}; {check_counts[name]} tests"
        )
    print("Queries")
    for name, function in QUERIES.items():
        print(f"  {name}: {function.__doc__.splitlines()[0]}")


def superseded(spark: SparkSession, args: Namespace) -> None:
    """Print folders and files not referenced by any recent table version. Nothing is deleted."""
    for path in _open_warehouse(spark, args).superseded(args.keep_versions):
        print(path)


def _source(spark: SparkSession, args: Namespace) -> Tables:
    table_mapping = dict(args.rename)
    drift_options = {"allow_missing": args.allow_missing_columns}
    if not args.source.startswith("jdbc:"):
        return FileSource(
            spark,
            args.source,
            args.source_format,
            table_mapping,
            args.multiline,
            **drift_options,
        )
    if not args.schema:
        raise ValueError("a database source needs --schema")
    jdbc_options = (
        json.loads(Path(args.jdbc_options).read_bytes()) if args.jdbc_options else None
    )
    return DatabaseSource(
        spark,
        args.source,
        args.schema,
        table_mapping,
        jdbc_options,
        args.readers,
        **drift_options,
    )


def _resolve_as_of_date(args: Namespace) -> date:
    return args.as_of or datetime.now(timezone.utc).date()


def _get_filters(args: Namespace) -> dict:
    filter_names = ("first_day", "last_day", "period", "segment", "market", "category")
    return {name: getattr(args, name) for name in filter_names}


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.as_of)


def _get_cursor_load(warehouse: Warehouse, args: Namespace) -> CursorLoad | None:
    return (
        CursorLoad(warehouse, lookback_days=args.lookback_days)
        if args.incremental
        else None
    )


def _write_or_preview(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.options(**FORMAT_OPTIONS[args.format]).save(args.output, args.format)
    else:
        _show_preview(df)


def _show_preview(df: DataFrame) -> None:
    df.show(PREVIEW_ROWS, truncate=False)
