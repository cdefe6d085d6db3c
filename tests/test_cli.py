import json

import pytest

from tests.compare import assert_same_rows, to_dict_by_key
from tests.samples import make_customer, write_inbox_file, make_feed_row, line
from tillhouse.cli import EXIT_DATA_FAILURE, main
from tillhouse.cli.commands import QUERIES
from tillhouse.models.catalog import MARTS


@pytest.fixture
def run(spark, warehouse):
    """Return a function that runs a CLI command on the test warehouse and returns the exit code."""

    def run_command(*args) -> int:
        return main([*map(str, args), "--warehouse", warehouse.root.path], spark)

    return run_command


def test_nightly_pipeline_end_to_end(spark, run, source_of, tmp_path, capsys):
    source = source_of(ecom_sales=[line(1), line(2, segment="Corporate")]).location
    assert run("refresh", "--source", source, "--tests", "gate") == 0
    for command in ("dashboards", "quarantine", "history"):
        assert run(command) == 0

    run(
        "report",
        "kpi_overview",
        "--segment",
        "Corporate",
        "--output",
        tmp_path / "report",
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "report")), [(10, 1, 1, 1, 2)])
    sql = "SELECT row_id, orders FROM fct_sales JOIN revenue_by_segment USING (customer_segment)"
    run("sql", sql, "--output", tmp_path / "answer")
    assert_same_rows(spark.read.parquet(str(tmp_path / "answer")), [(1, 1), (2, 1)])

    capsys.readouterr()
    assert run("export", "--target", tmp_path / "export", "--format", "csv") == 0
    assert tuple(json.loads(capsys.readouterr().out)) == MARTS


def test_failed_data_test_returns_data_failure_exit_code(run, source_of):
    source = source_of(ecom_sales=[line(1, order_date="2020-03-02")]).location
    assert run("load", "--source", source, "--reconcile") == 0
    assert run("build") == 0
    assert run("test", "--model", "fct_sales", "--as-of", "2020-03-02") == 0
    assert (
        run("test", "--model", "fct_sales", "--as-of", "2020-03-01")
        == EXIT_DATA_FAILURE
    )


def test_data_tests_report_results_after_quality_gate_skips_models(
    run, source_of, capsys
):
    source = source_of(ecom_sales=[line(1, order_id=None)]).location
    assert run("refresh", "--source", source, "--tests", "gate") == EXIT_DATA_FAILURE
    capsys.readouterr()
    assert (
        run("test", "--model", "fct_sales", "--model", "dim_product")
        == EXIT_DATA_FAILURE
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|fct_sales|unique|row_id|NULL|false|" in stdout
    assert "|dim_product|unique|id|0|true|" in stdout


def test_query_as_of_date_defaults_to_today_and_can_be_overridden(
    spark, source_of, capsys
):
    source = source_of(ecom_sales=[line(1, order_date="2024-02-02")]).location
    for options, is_future in [([], False), (["--as-of", "2024-02-01"], True)]:
        main(["query", "lines_dated_in_future", "--source", source, *options], spark)
        assert ("2024-02-02" in capsys.readouterr().out) == is_future


def test_accepted_only_build_excludes_quarantined_lines_and_passes_data_tests(
    run, source_of, warehouse
):
    source = source_of(
        ecom_sales=[line(1), line(2, quantity=0), line(3, product_code="P9")]
    )
    run("load", "--source", source.location)
    run("quarantine")
    run("build", "--accepted-only")
    assert run("test", "--model", "fct_sales") == 0
    assert to_dict_by_key(warehouse["fct_sales"], "row_id", "quantity") == {1: 1}


def test_loads_single_table_from_renamed_extract(run, source_of, warehouse, capsys):
    source = source_of(ecom_customer_next=[make_customer("C7")]).location
    load_args = "load", "--source", source, "--table", "ecom_customer"
    run(*load_args)
    run(*load_args, "--rename", "ecom_customer=ecom_customer_next")
    assert to_dict_by_key(warehouse["ecom_customer"], "customer_id", "last_name") == {
        "C7": "Last"
    }
    run("superseded", "--keep-versions", 1)
    assert capsys.readouterr().out.count("raw/ecom_customer/write-") == 1


def test_follow_upserts_feed_rows_after_incremental_load(
    run, source_of, warehouse, tmp_path
):
    source = source_of(ecom_sales=[line(1), line(2, order_date=None)]).location
    run("load", "--source", source, "--incremental")
    write_inbox_file(
        tmp_path / "inbox", "ecom_sales_feed", make_feed_row(1, 1, quantity=3)
    )
    assert run("follow", "lines", "--inbox", tmp_path / "inbox") == 0
    assert to_dict_by_key(warehouse["ecom_sales"], "row_id", "quantity") == {1: 3}
    assert run("update") == 0
    assert to_dict_by_key(warehouse["fct_sales"], "row_id", "quantity") == {1: 3}


def test_query_runs_without_warehouse(spark, source_of, capsys):
    source = source_of(ecom_sales=[line(1)]).location
    assert main(["query", "top_products", "--source", source], spark) == 0
    assert "Item P1" in capsys.readouterr().out


def test_describe_lists_every_query(spark, capsys):
    main(["describe"], spark)
    stdout = capsys.readouterr().out
    assert all(f"  {name}: " in stdout for name in QUERIES)
