"""Recovery drills: inject a job failure in a scratch warehouse and restart from persisted state.

Run these on a new cluster or file system to verify that restarts neither lose nor duplicate data.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.warehouse import Warehouse, create_scratch_warehouse
from tillhouse.operators.frames import create_literal_df
from tillhouse.plans.cursor import CursorLoad
from tillhouse.plans.refresh import LOAD_STEP, DailyRefresh
from tillhouse.plans.steps import StepError
from tillhouse.sources.feed import split_into_batches
from tillhouse.sources.files import FileSource
from tillhouse.sources.schemas import RAW_TABLES


class InjectedFailureError(RuntimeError):
    """Raised deliberately by a recovery drill to simulate a failure."""


def incremental_load_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restart an interrupted cursor load and return its run history.

    The last run is interrupted after writing its order lines but before committing its cursor.
    """
    source = FileSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    batches = [
        source["ecom_sales"],
        *split_into_batches(source["ecom_sales_feed"]).values(),
    ]

    interrupted_load = CursorLoad(warehouse)
    for batch_df in batches[:-1]:
        interrupted_load.run(batch_df, count_offer=True)
    interrupted_load.store(batches[-1])

    restarted_load = CursorLoad(Warehouse(spark, warehouse.root.path))
    last_run = restarted_load.last_run()
    for batch_df in batches[last_run.run_no + 1 if last_run else 0 :]:
        restarted_load.run(batch_df, count_offer=True)
    return restarted_load.history()


def daily_refresh_resume(
    spark: SparkSession, source_dir: str, failing: str = "int_customer_order_summary"
) -> DataFrame:
    """Fail model ``failing`` once, resume the run, and report which attempt completed each step."""

    def raise_injected_failure(*_inputs: DataFrame) -> DataFrame:
        raise InjectedFailureError(f"{failing} was made to fail")

    source = FileSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    models = {
        **warehouse.models,
        failing: replace(warehouse.models[failing], build=raise_injected_failure),
    }
    faulty_warehouse = Warehouse(
        spark, warehouse.root.path, warehouse.as_of, models=models
    )
    try:
        DailyRefresh(source, faulty_warehouse, tests="skip", run_id="drill").run()
    except StepError as exc:
        if not all(
            isinstance(error, InjectedFailureError) for error in exc.errors.values()
        ):
            raise

    resumed_job = DailyRefresh(source, warehouse, tests="skip", run_id="drill")
    resumed_job.run()
    attempt_by_step = resumed_job.journal.finished()
    row_counts = warehouse.sizes({*RAW_TABLES, *attempt_by_step} - {LOAD_STEP})
    row_counts[LOAD_STEP] = sum(row_counts[name] for name in RAW_TABLES)
    rows = [
        (step, attempt, row_counts[step]) for step, attempt in attempt_by_step.items()
    ]
    return create_literal_df(
        spark, rows, "step string, finished_in_start int, row_count bigint"
    )
