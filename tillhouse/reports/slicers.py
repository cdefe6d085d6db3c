"""Apply dashboard filters to the marts so that any report can run on a subset of the data."""

import operator
import re
from calendar import monthrange
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import day_literal
from tillhouse.models.catalog import MARTS
from tillhouse.reports.star import add_dimension_attributes
from tillhouse.sources.schemas import Tables

FilterValues = str | Sequence[str] | None


def filter_marts(
    marts: Tables,
    first_day: date | None = None,
    last_day: date | None = None,
    segment: FilterValues = None,
    market: FilterValues = None,
    category: FilterValues = None,
    period: FilterValues = None,
) -> dict[str, DataFrame]:
    """Return all six marts, with the filters applied to the sales fact and the date dimension.

    A line is kept if it matches at least one value of every filter that is not None. Nulls and
    empty lists match nothing. A ``period`` is written as 2023, 2023-Q1 or 2023-11. The customer
    fact is not filtered: it holds lifetime totals with no date, region or product dimension.
    """
    tables = {name: marts[name] for name in MARTS}
    lines = tables["fct_sales"]
    dim_date = tables["dim_date"]
    date_filters = []
    if first_day or last_day:
        date_filters.append([(first_day or date.min, last_day or date.max)])
    if period is not None:
        date_filters.append(
            [get_period_bounds(period_str) for period_str in _to_list(period)]
        )
    for date_ranges in date_filters:
        lines = lines.filter(_in_date_ranges("order_date", date_ranges))
        dim_date = dim_date.filter(_in_date_ranges("date_day", date_ranges))
    if segment is not None:
        lines = lines.filter(col("customer_segment").isin(_to_list(segment)))
    dimension_filters = [
        ("region", "market", market),
        ("product", "category", category),
    ]
    for dimension, attribute, values in dimension_filters:
        if values is not None:
            enriched = add_dimension_attributes(
                lines, tables, **{dimension: [attribute]}
            )
            lines = enriched.filter(col(attribute).isin(_to_list(values))).drop(
                attribute
            )
    return {**tables, "fct_sales": lines, "dim_date": dim_date}


def get_period_bounds(period: str) -> tuple[date, date]:
    """Return the first and last day of a year, quarter or month."""
    match = re.fullmatch(r"(\d{4})(?:-Q([1-4])|-(0[1-9]|1[0-2]))?", period)
    if not match:
        raise ValueError(
            f"expected a period such as 2023, 2023-Q1 or 2023-11, not {period!r}"
        )
    year, quarter, month = (int(part or 0) for part in match.groups())
    first_month, last_month = (
        (3 * quarter - 2, 3 * quarter) if quarter else (month or 1, month or 12)
    )
    return date(year, first_month, 1), date(
        year, last_month, monthrange(year, last_month)[1]
    )


def _to_list(values: str | Sequence[str]) -> list[str]:
    return [values] if isinstance(values, str) else list(values)


def _in_date_ranges(column: str, date_ranges: Sequence[tuple[date, date]]) -> Column:
    predicates = (
        col(column).between(*map(day_literal, bounds)) for bounds in date_ranges
    )
    return reduce(operator.or_, predicates, lit(False))
