"""The suite of 60 declared data quality checks."""

from collections.abc import Collection
from datetime import date

from tillhouse.functions.dates import as_of_date
from tillhouse.models.catalog import define_models
from tillhouse.quality import rules
from tillhouse.quality.checks import (
    Check,
    RelationshipCheck,
    RowCheck,
    UniqueCheck,
    not_null,
)
from tillhouse.sources.schemas import RAW_TABLES

# Non-nullable columns per table. The first is the primary key and must also be unique.
# Discount is nullable, as is margin, which is undefined when sales are zero.
REQUIRED_COLUMNS = {
    "ecom_customer": ("customer_id", "first_name", "last_name", "annual_income"),
    "ecom_sales": (
        *("row_id", "order_id", "order_date"),
        *("customer_id", "region_code", "product_code"),
    ),
    "ecom_product": ("product_code", "product", "category"),
    "ecom_region": ("region_code", "region", "city", "market"),
    "int_sales_enriched": (
        *("row_id", "order_id", "order_date", "customer_id", "customer_segment"),
        *("region_id", "product_id", "sales", "profit", "net_sales"),
    ),
    "int_customer_order_summary": (
        *("customer_id", "first_order_date", "last_order_date"),
        *("total_orders", "total_net_sales", "total_profit"),
    ),
    "dim_customer": ("id",),
    "dim_product": ("id", "product_name"),
    "dim_region": ("id",),
    "dim_date": ("date_day",),
    "fct_sales": ("row_id",),
    "fct_customer_summary": ("customer_id",),
}

# Maps each foreign key of the sales fact table to the dimension it references.
FOREIGN_KEYS = {
    "customer_id": "dim_customer",
    "product_id": "dim_product",
    "region_id": "dim_region",
}


def build_rule_checks(as_of: date | None = None) -> dict[str, RowCheck]:
    """Build the business rule checks for the sales fact table, keyed by column."""
    conditions = {
        "quantity": rules.has_invalid_quantity(),
        "discount": rules.has_invalid_discount(),
        "net_sales": rules.is_net_above_gross(),
        "profit_margin": rules.has_extreme_margin(),
        "order_date": rules.has_future_date(as_of_date(as_of)),
    }
    return {
        col: RowCheck("fct_sales", col, "rule", rule)
        for col, rule in conditions.items()
    }


def get_declared_checks(as_of: date | None = None) -> list[Check]:
    """Return all checks on the sources and models. ``as_of`` defaults to today."""
    checks: list[Check] = []
    for model, columns in REQUIRED_COLUMNS.items():
        checks.append(UniqueCheck(model, columns[0]))
        checks.extend(not_null(model, column) for column in columns)
    checks.extend(RelationshipCheck("fct_sales", *fk) for fk in FOREIGN_KEYS.items())
    checks.extend(build_rule_checks(as_of).values())
    return checks


def get_checks_for_models(
    models: Collection[str] | None, as_of: date | None = None
) -> list[Check]:
    """Return the checks for the given sources and models, or all checks if none are given."""
    unknown = set(models or ()) - {*RAW_TABLES, *define_models()}
    if unknown:
        raise KeyError(f"no such source or model: {', '.join(sorted(unknown))}")
    return [
        check
        for check in get_declared_checks(as_of)
        if not models or check.model in models
    ]
