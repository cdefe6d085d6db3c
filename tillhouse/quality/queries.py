"""Entry points for running data quality checks and audits on a directory of Parquet extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.models.live import load_live_models
from tillhouse.models.warehouse import create_scratch_warehouse
from tillhouse.operators.diff import diff_by_key
from tillhouse.operators.frames import union_all
from tillhouse.operators.profile import profile_columns
from tillhouse.quality import codes, findings, labels, loads, orders, quarantine
from tillhouse.quality.checks import results_to_dataframe, run_checks
from tillhouse.quality.reconcile import reconcile_layers
from tillhouse.quality.suite import get_checks_for_models, build_rule_checks
from tillhouse.sources.feed import get_current_lines
from tillhouse.sources.files import FileSource
from tillhouse.sources.schemas import INITIAL_CURSOR, RAW_TABLES, SNAPSHOT_DAY


def check_report(
    spark: SparkSession,
    source_dir: str,
    model: str | None = None,
    as_of: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Return failure counts per declared check, for ``model`` or for all sources and models."""
    checks = get_checks_for_models([model] if model else None, as_of)
    return results_to_dataframe(
        spark, run_checks(load_live_models(spark, source_dir, as_of), checks)
    )


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each source column: type, null and distinct counts, and candidate key status."""
    source = FileSource(spark, source_dir)
    return profile_columns({name: source[name] for name in RAW_TABLES})


def source_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer the source's undeclared foreign keys and report their match rates."""
    return labels.source_references(FileSource(spark, source_dir))


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return spelling variants that split a segment, category or country across report groups."""
    return labels.spelling_variants(FileSource(spark, source_dir))


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per null value in a required source column."""
    return findings.missing_values(FileSource(spark, source_dir))


def orphan_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines whose customer, product or region is missing from its dimension."""
    return findings.orphan_lines(load_live_models(spark, source_dir))


def lines_without_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines with a zero or negative quantity."""
    return build_rule_checks()["quantity"].violations(
        load_live_models(spark, source_dir)
    )


def lines_with_invalid_discount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines with a discount outside the range [0, 1]."""
    return build_rule_checks()["discount"].violations(
        load_live_models(spark, source_dir)
    )


def lines_with_net_above_gross(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines whose net sales exceed gross sales."""
    return build_rule_checks()["net_sales"].violations(
        load_live_models(spark, source_dir)
    )


def lines_with_extreme_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines whose profit or loss exceeds their list price."""
    return build_rule_checks()["profit_margin"].violations(
        load_live_models(spark, source_dir)
    )


def lines_dated_in_future(
    spark: SparkSession, source_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return order lines dated after ``as_of``."""
    return build_rule_checks(as_of)["order_date"].violations(
        load_live_models(spark, source_dir)
    )


def quarantine_lines(
    spark: SparkSession, source_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Split lines into accepted and quarantine tables and return each line's status and reasons."""
    warehouse = create_scratch_warehouse(
        spark, as_of, raw=FileSource(spark, source_dir)
    )
    accepted, rejected = quarantine.quarantine_lines(warehouse)
    return union_all(
        [
            rejected.read().select("row_id", "reasons", lit(False).alias("accepted")),
            accepted.read().select("row_id", lit(True).alias("accepted")),
        ]
    )


def unit_price_invariance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's unit price range across discount levels."""
    return orders.unit_price_invariance(
        load_live_models(spark, source_dir)["stg_sales"]
    )


def discounts_taken_twice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products whose revenue is understated because sales are already net of discount."""
    return orders.discounts_taken_twice(
        load_live_models(spark, source_dir)["stg_sales"]
    )


def grain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products that appear on multiple lines of the same order."""
    return orders.grain_violations(load_live_models(spark, source_dir)["stg_sales"])


def order_header_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose lines have conflicting customer, date, segment or region values."""
    return orders.order_header_conflicts(
        load_live_models(spark, source_dir)["stg_sales"]
    )


def code_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cleaned codes that multiple raw codes map to."""
    return codes.code_collisions(FileSource(spark, source_dir))


def code_match_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the revenue that code cleaning recovers, misattributes or leaves unmatched."""
    return codes.code_match_audit(FileSource(spark, source_dir))


def merge_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the lines that would be lost by merging on each candidate key."""
    return loads.merge_key_audit(FileSource(spark, source_dir)["ecom_sales"])


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return line IDs that occur more than once across the snapshot and the feed."""
    source = FileSource(spark, source_dir)
    return loads.repeated_deliveries(source["ecom_sales"], source["ecom_sales_feed"])


def incremental_missed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the late, corrected, historical and undated lines that an order date cursor skips."""
    source = FileSource(spark, source_dir)
    return loads.missed_by_cursor(
        source["ecom_sales"], source["ecom_sales_feed"], INITIAL_CURSOR
    )


def cursor_lookback_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the missed lines that an incremental load would recover with each lookback window."""
    return loads.lookback_audit(
        incremental_missed_lines(spark, source_dir), INITIAL_CURSOR
    )


def customer_reload_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the records that reloading the customer table would insert, delete or update."""
    source = FileSource(spark, source_dir)
    return diff_by_key(
        source["ecom_customer"], source["ecom_customer_next"], "customer_id"
    )


def stale_dimension_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return current sales totals for customers missing before or after a customer table reload."""
    source = FileSource(spark, source_dir)
    lines = get_current_lines(source["ecom_sales"], source["ecom_sales_feed"])
    landed = source["ecom_customer"]
    current = source["ecom_customer_next"]
    return loads.stale_dimension_orphans(lines, landed, current)
