"""Model catalog: each model's definition, dependencies and materialization."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.models import intermediate, marts, staging


@dataclass(frozen=True)
class Model:
    """A model definition. ``build`` takes a DataFrame for each raw table or model in ``inputs``.

    If ``same_rows_as`` is set, the model is published only if its row count matches that input's.
    Each file is sorted by the ``sorted_by`` columns, so filters on them can skip most of a file.
    A model that is updated incrementally is range-partitioned by its ``ranged_by`` key.
    """

    name: str
    layer: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    same_rows_as: str | None = None
    sorted_by: tuple[str, ...] = ()
    ranged_by: str | None = None

    @property
    def stored_as(self) -> str:
        return "view" if self.layer == "staging" else "table"


def define_models(as_of: date | None = None) -> dict[str, Model]:
    """Return the models by name, in dependency order. ``as_of`` defaults to today."""
    models = [
        Model("stg_sales", "staging", staging.stg_sales, ("ecom_sales",)),
        Model("stg_customer", "staging", staging.stg_customer, ("ecom_customer",)),
        Model("stg_product", "staging", staging.stg_product, ("ecom_product",)),
        Model("stg_region", "staging", staging.stg_region, ("ecom_region",)),
        Model(
            "int_sales_enriched",
            "intermediate",
            intermediate.int_sales_enriched,
            ("stg_sales", "stg_product", "stg_region"),
            same_rows_as="stg_sales",
        ),
        Model(
            "int_customer_order_summary",
            "intermediate",
            intermediate.int_customer_order_summary,
            ("int_sales_enriched",),
        ),
        Model(
            "dim_customer",
            "marts",
            partial(marts.dim_customer, as_of=as_of),
            ("stg_customer",),
        ),
        Model("dim_product", "marts", marts.dim_product, ("stg_product",)),
        Model("dim_region", "marts", marts.dim_region, ("stg_region",)),
        Model("dim_date", "marts", marts.dim_date, ("stg_sales",)),
        Model(
            "fct_sales",
            "marts",
            marts.fct_sales,
            ("int_sales_enriched",),
            sorted_by=("order_date",),
            ranged_by="row_id",
        ),
        Model(
            "fct_customer_summary",
            "marts",
            marts.fct_customer_summary,
            ("int_customer_order_summary",),
        ),
    ]
    return {model.name: model for model in models}


MARTS = tuple(name for name, model in define_models().items() if model.layer == "marts")


def resolve_build_order(models: Mapping[str, Model], names: Iterable[str]) -> list[str]:
    """Return the named models and all their upstream models, in build order."""
    required = {models[name].name for name in names}
    for model in reversed(list(models.values())):
        if model.name in required:
            required.update(model.inputs)
    return [name for name in models if name in required]
