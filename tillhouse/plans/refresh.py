"""The daily job: load the sources, then rebuild and test every model."""

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, year

from tillhouse.functions.measures import sum_revenue_and_profit
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.lookups import join_dimensions
from tillhouse.plans.cursor import CursorLoad
from tillhouse.plans.load import load_tables
from tillhouse.plans.steps import FAILED, PASSED, SKIPPED, Journal, Step, run_steps
from tillhouse.quality.checks import (
    Check,
    CheckResult,
    RelationshipCheck,
    results_to_dataframe,
    run_checks,
)
from tillhouse.quality.suite import get_declared_checks
from tillhouse.sources.schemas import RAW_TABLES, Tables
from tillhouse.storage.scratch import materialize
from tillhouse.tasks import limit_aggregation_task_size

log = logging.getLogger(__name__)

LOAD_STEP = "extract_load"
TEST_MODES = ("record", "gate", "skip")
# The status of every model when the quality gate is disabled, regardless of test results.
BUILT = "built"


@dataclass(frozen=True)
class RefreshResult:
    """The status of each model and the result of each test executed in a refresh."""

    run_id: str
    statuses: dict[str, str]
    results: list[CheckResult]

    @property
    def passed(self) -> bool:
        """Whether every model passed the quality gate. Always true when the gate is disabled."""
        return all(status in (PASSED, BUILT) for status in self.statuses.values())


class DailyRefresh:
    """A single run of the daily job.

    ``tests`` controls how data test failures are handled. "record" only writes them to
    ``quality/test_results``. "gate" also skips the models downstream of a failed model, leaving
    their existing tables in place; tests on the raw tables never block. "skip" runs no tests.

    With a ``cursor`` the job is incremental: it loads only recent order lines, and the other three
    sources in full.

    Restarting with the same ``run_id`` reruns only the steps that did not complete.
    """

    def __init__(
        self,
        source: Tables,
        warehouse: Warehouse,
        tests: str = "record",
        cursor: CursorLoad | None = None,
        run_id: str | None = None,
    ):
        if tests not in TEST_MODES:
            raise ValueError(f"tests must be one of {TEST_MODES}, not {tests!r}")
        self.source = source
        self.warehouse = warehouse
        self.tests = tests
        self.cursor = cursor
        self.run_id = (
            run_id
            or f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"
        )
        self.journal = Journal(warehouse.state("refresh") / self.run_id)
        self._results: list[CheckResult] = []

    def run(self) -> RefreshResult:
        """Run the job. If a step raises, raise ``StepError`` after the other DAG branches finish."""
        log.info("starting run %s", self.run_id)
        self.journal.begin()
        self._results = []
        step_statuses = run_steps(self.warehouse.spark, self._steps())
        results = sorted(self._results)
        if results:
            table = self.warehouse.table("test_results", "quality")
            table.replace(
                results_to_dataframe(self.warehouse.spark, results),
                {"run_id": self.run_id},
            )
        model_statuses = dict.fromkeys(self.warehouse.models, BUILT)
        if self.tests == "gate":
            model_statuses = {
                model: step_statuses.get(f"test_{model}", step_statuses[model])
                for model in model_statuses
            }
        refresh_result = RefreshResult(self.run_id, model_statuses, results)
        log.info(
            "run %s %s; %d of %d tests found failures",
            self.run_id,
            PASSED if refresh_result.passed else FAILED,
            sum(not result.passed for result in results),
            len(results),
        )
        return refresh_result

    def _steps(self) -> list[Step]:
        """Build the step DAG.

        A model's tests start as soon as it is built. Downstream models wait for those tests only
        in gate mode.
        """
        checks = (
            [] if self.tests == "skip" else get_declared_checks(self.warehouse.as_of)
        )
        steps, gate_steps = [self._load_step()], {}
        if source_checks := [check for check in checks if check.model in RAW_TABLES]:
            steps.append(self._test_step("sources", source_checks, [LOAD_STEP]))
        for name in self.warehouse.models:
            steps.append(self._build_step(name, gate_steps))
            if model_checks := [check for check in checks if check.model == name]:
                # Relationship checks wait for the parent dimension's build, but not for its tests.
                parents = [
                    check.parent
                    for check in model_checks
                    if isinstance(check, RelationshipCheck)
                ]
                steps.append(self._test_step(name, model_checks, [name, *parents]))
                if self.tests == "gate":
                    gate_steps[name] = steps[-1].name
        return steps

    def _load_step(self) -> Step:
        load = partial(load_tables, self.source, self.warehouse, cursor=self.cursor)
        return Step(LOAD_STEP, partial(self.journal.once, LOAD_STEP, load))

    def _build_step(self, name: str, gate_steps: dict[str, str]) -> Step:
        model = self.warehouse.models[name]
        dependencies = [
            LOAD_STEP if upstream in RAW_TABLES else gate_steps.get(upstream, upstream)
            for upstream in model.inputs
        ]
        if model.stored_as == "view":
            # Views are session-scoped, so they are recreated on every attempt.
            return Step(name, partial(self.warehouse.build, name), dependencies)
        return Step(
            name,
            partial(self.journal.once, name, self.warehouse.build, name),
            dependencies,
        )

    def _test_step(
        self, target_name: str, checks: list[Check], dependencies: list[str]
    ) -> Step:
        name = f"test_{target_name}"

        def run_tests() -> bool:
            saved_results = self.journal.once(name, run_checks, self.warehouse, checks)
            results = [CheckResult(*result) for result in saved_results]
            self._results.extend(results)
            is_blocking = self.tests == "gate" and target_name in self.warehouse.models
            return not is_blocking or all(result.passed for result in results)

        return Step(name, run_tests, dependencies)


def build_gate_report(warehouse: Warehouse, refresh_result: RefreshResult) -> DataFrame:
    """Return each model's status, plus its failed test count and row count if it was rebuilt."""
    rebuilt_models = [
        name for name, status in refresh_result.statuses.items() if status != SKIPPED
    ]
    row_counts = warehouse.sizes(rebuilt_models)
    failure_counts = {
        name: sum(
            result.model == name and not result.passed
            for result in refresh_result.results
        )
        for name in rebuilt_models
    }
    rows = [
        (model, status, failure_counts.get(model), row_counts.get(model))
        for model, status in refresh_result.statuses.items()
    ]
    schema = "model string, status string, failed_tests int, row_count bigint"
    return create_literal_df(warehouse.spark, rows, schema)


def compute_control_totals(marts: Tables) -> DataFrame:
    """Total line counts, revenue and profit by year, market and category to verify the star joins.

    Unknown customers are found by an anti join on the distinct IDs. Dimension attributes are joined
    map-side, so each task shuffles only a few partial aggregates regardless of the product count.
    """
    sales_df = marts["fct_sales"]
    customer_ids_df = sales_df.select(col("customer_id").alias("id")).distinct()
    unknown_customers_df = customer_ids_df.join(
        marts["dim_customer"], "id", "left_anti"
    )
    with limit_aggregation_task_size(unknown_customers_df):
        unknown_customers_df = materialize(
            unknown_customers_df.withColumn("unknown", lit(1)), "strangers"
        )
    lookups = {
        "customer_id": unknown_customers_df,
        "product_id": marts["dim_product"].select("id", "category"),
        "region_id": marts["dim_region"].select("id", "market"),
    }
    is_known_customer = isnotnull("customer_id") & isnull("unknown")
    count_exprs = {
        "line_count": count("*"),
        "known_customer_lines": count_if(is_known_customer),
    }
    return (
        join_dimensions(sales_df, lookups)
        .groupBy(year("order_date").alias("year"), "market", "category")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            *sum_revenue_and_profit(),
        )
    )
