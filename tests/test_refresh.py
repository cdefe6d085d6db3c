import pytest

from tests.compare import to_dict_by_key
from tests.faults import stopped_before_recording
from tests.samples import line
from tillhouse.plans.refresh import BUILT, DailyRefresh


def test_default_mode_records_failed_checks_without_blocking(source_of, warehouse):
    outcome = DailyRefresh(
        source_of(ecom_sales=[line(1, segment=None)]), warehouse
    ).run()
    results_df = warehouse.table("test_results", "quality").read()
    assert outcome.passed
    assert set(outcome.statuses.values()) == {BUILT}
    assert results_df.count() == 60
    failed_df = results_df.filter("NOT passed")
    assert to_dict_by_key(failed_df, "column_name", "failures") == {
        "customer_segment": 1
    }
    assert warehouse["fct_sales"].count() == 1


@pytest.mark.parametrize("tests", ["record", "gate"])
def test_resumed_run_rebuilds_only_interrupted_and_downstream_models(
    source_of, warehouse, tests
):
    with stopped_before_recording("int_customer_order_summary"):
        DailyRefresh(
            source_of(ecom_sales=[line(1)]), warehouse, tests, run_id="night"
        ).run()
    unreachable_source = {}
    resumed_job = DailyRefresh(unreachable_source, warehouse, tests, run_id="night")
    outcome = resumed_job.run()
    attempt_by_step = resumed_job.journal.finished()
    assert outcome.passed
    assert len(outcome.results) == 60
    assert {model for model in warehouse.models if attempt_by_step.get(model) == 2} == {
        "int_customer_order_summary",
        "fct_customer_summary",
    }
    assert warehouse.table("fct_sales").version().number == 1
    assert to_dict_by_key(
        warehouse["fct_customer_summary"], "customer_id", "total_orders"
    ) == {"C1": 1}


def test_rejects_unknown_test_mode(warehouse):
    with pytest.raises(ValueError, match="tests must be"):
        DailyRefresh({}, warehouse, tests="warn")
