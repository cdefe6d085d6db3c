"""Quarantine invalid order lines so that they do not block processing of the valid ones."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, isnull

from tillhouse.functions.dates import as_of_date
from tillhouse.functions.measures import net_sales
from tillhouse.functions.text import clean_code, concat_true_condition_names
from tillhouse.models.warehouse import Warehouse
from tillhouse.quality import rules
from tillhouse.quality.checks import flag_orphans
from tillhouse.quality.findings import required_source_columns
from tillhouse.sources.schemas import LINE_KEY, RAW_TABLES, Tables
from tillhouse.storage.table import Table


def add_rejection_reasons(
    lines: DataFrame, staged: Tables, as_of: date | None
) -> DataFrame:
    """Return the raw lines with an added column of rejection ``reasons``, null for valid lines.

    An extreme margin is only a warning and does not cause rejection.
    """
    keyed_lines = lines.withColumns(
        {
            "product_id": clean_code("product_code"),
            "region_id": clean_code("region_code"),
        }
    )
    dims = ("customer", "product", "region")
    flagged, is_orphan = flag_orphans(
        keyed_lines, {f"{d}_id": staged[f"stg_{d}"] for d in dims}
    )
    reasons = concat_true_condition_names(
        {
            "missing_value": greatest(
                *map(isnull, required_source_columns("ecom_sales"))
            ),
            **{
                f"orphan_{dimension}": is_orphan[f"{dimension}_id"]
                for dimension in dims
            },
            "bad_quantity": rules.has_invalid_quantity(),
            "bad_discount": rules.has_invalid_discount(),
            "net_above_gross": rules.is_net_above_gross(),
            "future_date": rules.has_future_date(as_of_date(as_of)),
        }
    )
    with_net_sales = flagged.withColumn("net_sales", net_sales())
    return with_net_sales.select(*lines.columns, reasons.alias("reasons"))


def get_quarantine_tables(warehouse: Warehouse) -> tuple[Table, Table]:
    """Return the tables for accepted lines and for rejected lines with their reasons."""
    accepted = warehouse.table("accepted_lines", "quality")
    return accepted, warehouse.table("quarantined_lines", "quality")


def quarantine_lines(warehouse: Warehouse) -> tuple[Table, Table]:
    """Split the raw lines into an accepted table and a quarantine table with rejection reasons.

    Accepted lines come from an anti join against the persisted quarantine table, so each line
    ends up in exactly one table.
    """
    lines = warehouse["ecom_sales"]
    origin = warehouse.origin("ecom_sales")
    accepted, rejected = get_quarantine_tables(warehouse)
    rejected.replace(
        add_rejection_reasons(lines, warehouse, warehouse.as_of).dropna(
            subset="reasons"
        ),
        origin,
    )
    accepted.replace(lines.join(rejected.read(), list(LINE_KEY), "left_anti"), origin)
    return accepted, rejected


def without_rejected_lines(warehouse: Warehouse) -> Warehouse:
    """Return a warehouse at the same path that builds its models from the latest accepted lines."""
    accepted, _ = get_quarantine_tables(warehouse)
    raw_tables = {name: warehouse[name] for name in RAW_TABLES} | {
        "ecom_sales": accepted.read()
    }
    origin = {**accepted.version().notes, "screened": True}
    return Warehouse(
        warehouse.spark,
        warehouse.root.path,
        warehouse.as_of,
        raw_tables,
        warehouse.models,
        origin,
    )
