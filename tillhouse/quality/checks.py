"""Data quality check types and a runner that batches them to minimize table scans.

Each check exposes its failing rows through ``violations``. Failure counts use cheaper queries.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
)
from pyspark.sql.types import IntegralType

from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.joins import attach, get_broadcast_threshold, fits_broadcast
from tillhouse.operators.profile import has_duplicate_integers
from tillhouse.session import map_concurrently
from tillhouse.sources.schemas import Tables
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import MissingTableError


@dataclass(frozen=True, eq=False)
class RowCheck:
    """Row-level check that counts one failure per row where ``broken`` is true."""

    model: str
    column: str
    test: str
    broken: Column

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.model].filter(self.broken)


@dataclass(frozen=True)
class UniqueCheck:
    """Uniqueness check that counts one failure per duplicated non-null value."""

    model: str
    column: str
    test = "unique"

    def violations(self, tables: Tables) -> DataFrame:
        grouped = tables[self.model].filter(isnotnull(self.column)).groupBy(self.column)
        return grouped.agg(count("*").alias("n_records")).filter(col("n_records") > 1)

    def failures(self, tables: Tables) -> int:
        df = tables[self.model]
        is_integer = isinstance(df.schema[self.column].dataType, IntegralType)
        if is_integer and not has_duplicate_integers(df, self.column):
            return 0
        return self.violations(tables).count()


@dataclass(frozen=True)
class RelationshipCheck:
    """Foreign key check that counts rows whose non-null key matches no ``id`` in ``parent``."""

    model: str
    column: str
    parent: str
    test = "relationships"

    def violations(self, tables: Tables) -> DataFrame:
        df = tables[self.model]
        flagged, orphan_conditions = flag_orphans(
            df, {self.column: tables[self.parent]}
        )
        return flagged.filter(orphan_conditions[self.column]).select(df.columns)

    def failures(self, tables: Tables) -> int:
        """Count orphan rows, looking up each distinct key only once."""
        keys = tables[self.model].select(col(self.column).alias("id")).dropna()
        unmatched = (
            keys.groupBy("id").count().join(tables[self.parent], "id", "left_anti")
        )
        return unmatched.agg(F.sum("count")).first()[0] or 0


Check = RowCheck | UniqueCheck | RelationshipCheck


class CheckResult(NamedTuple):
    """Result of a check. It passes with zero failures; ``failures`` is None if it could not run."""

    model: str
    test: str
    column_name: str
    failures: int | None
    passed: bool


def not_null(model: str, column: str) -> RowCheck:
    return RowCheck(model, column, "not_null", isnull(column))


def flag_orphans(
    df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> tuple[DataFrame, dict[str, Column]]:
    """Join ``df`` to each key's dimension and return it with an orphan condition per key.

    A dimension too large to broadcast is compared against the distinct keys only. ``df`` is then
    joined to the small set of keys that are missing from or duplicated in that dimension.
    """
    lookups, orphan_conditions = {}, {}
    for key, dim_df in dimensions.items():
        flag_col = f"_in_{key}"
        lookups[key] = dim_df.select("id", lit(1).alias(flag_col))
        orphan_conditions[key] = isnotnull(key) & isnull(flag_col)
        if get_broadcast_threshold(df) >= 0 and not fits_broadcast(lookups[key]):
            lookups[key] = _find_missing_or_duplicate_keys(df, key, dim_df).toDF(
                "id", flag_col
            )
            orphan_conditions[key] = col(flag_col).eqNullSafe(False)
    return attach(df, lookups), orphan_conditions


def _find_missing_or_duplicate_keys(
    df: DataFrame, key: str, dim_df: DataFrame
) -> DataFrame:
    """Return keys of ``df`` missing or duplicated in ``dim_df``, preserving join cardinality."""
    used_keys = df.select(col(key).alias("id"), lit(0).alias("held")).dropna()
    by_id = used_keys.union(dim_df.select("id", lit(1))).groupBy("id")
    counts = by_id.agg(
        F.sum("held").cast("int").alias("times"), (F.min("held") == 0).alias("used")
    )
    flags = array_repeat(col("times") > 0, greatest("times", lit(1)))
    return materialize(
        counts.filter("used AND times <> 1").select("id", explode(flags)), "keys"
    )


def run_checks(tables: Tables, checks: Sequence[Check]) -> list[CheckResult]:
    """Run every check and count its failures, even if other checks fail.

    Row checks on the same table share one scan without a shuffle. Key checks run concurrently.
    A check on a table that has not been built cannot run and is reported as not passed.
    """
    if not checks:
        return []
    batches = defaultdict(list)
    for check in dict.fromkeys(checks):
        batches[check.model if isinstance(check, RowCheck) else check].append(check)

    def count_failures(batch: list[Check]) -> Sequence[int | None]:
        first = batch[0]
        try:
            if isinstance(first, RowCheck):
                return (
                    tables[first.model]
                    .agg(*(count_if(c.broken) for c in batch))
                    .first()
                )
            return [first.failures(tables)]
        except MissingTableError:
            return [None] * len(batch)

    counts = map_concurrently(SparkSession.active(), count_failures, batches.values())
    failures = dict(zip(chain(*batches.values()), chain(*counts), strict=True))
    return [
        CheckResult(c.model, c.test, c.column, failures[c], failures[c] == 0)
        for c in checks
    ]


def results_to_dataframe(
    spark: SparkSession, results: Sequence[CheckResult]
) -> DataFrame:
    schema = (
        "model string, test string, column_name string, failures bigint, passed boolean"
    )
    return create_literal_df(spark, results, schema)
