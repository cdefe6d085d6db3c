"""Tests for dashboards, dashboard filters and the mart export."""

from datetime import date

import pytest

from tests.compare import assert_same_rows
from tests.faults import INJECTED_ERROR_MESSAGE, with_failing_column
from tests.samples import line, make_product, make_region
from tillhouse.models.catalog import MARTS
from tillhouse.models.live import LiveModels, load_live_models
from tillhouse.plans.dashboards import PAGES, REPORTS, query_dashboard_page
from tillhouse.plans.export import MartExport
from tillhouse.reports.overview import kpi_overview
from tillhouse.reports.slicers import get_period_bounds, filter_marts
from tillhouse.sqltext import statement

REVENUE_BREAKDOWNS = (
    *(
        "kpi_overview",
        "revenue_by_market_region",
        "revenue_by_segment",
        "revenue_by_country",
    ),
    *("revenue_profit_by_category", "new_vs_returning"),
)


def test_filters_apply_to_sales_but_not_all_time_customer_summary(source_of):
    source = source_of(
        ecom_sales=[
            line(1),
            line(2, customer_id="C2", order_date="2020-02-29"),
            line(3, segment="Corporate"),
            line(4, region_code="R2"),
            line(5, product_code="P2"),
        ],
        ecom_region=[make_region("R1"), make_region("R2", market="South")],
        ecom_product=[make_product("P1"), make_product("P2", category="Tools")],
    )
    marts = filter_marts(
        LiveModels(source), date(2020, 3, 1), None, "Consumer", "North", "Garden"
    )
    assert_same_rows(kpi_overview(marts), [(10, 1, 1, 1, 2)])
    assert marts["dim_date"].count() == 1
    assert marts["fct_customer_summary"].count() == 2


def test_page_accepts_multi_value_filters_and_flags_all_time_reports(source_of):
    order_dates = [
        "2021-12-31",
        "2022-06-01",
        "2023-03-31",
        "2023-04-01",
        "2023-11-30",
        None,
    ]
    lines = [line(n, order_date=order_date) for n, order_date in enumerate(order_dates)]
    lines += [
        line(n, order_date=order_dates[1], segment=segment)
        for n, segment in [(7, "Corporate"), (8, None)]
    ]
    marts = LiveModels(source_of(ecom_sales=lines))
    filters = {
        "period": ["2022", "2023-Q1", "2023-11"],
        "segment": ["Consumer", "Corporate"],
    }
    rows = query_dashboard_page(
        marts, "customers", **filters, market=["North", "South"]
    ).collect()
    assert {row.report for row in rows} == {
        report.__name__ for report in PAGES["customers"]
    }
    orders_by_segment = {
        row.customer_segment: row.orders for row in rows if not row.all_time
    }
    assert orders_by_segment == {"Consumer": 3, "Corporate": 1}
    assert [row.net_sales for row in rows if row.report == "new_vs_returning"] == [80]
    assert filter_marts(marts, market=[])["fct_sales"].isEmpty()
    assert not query_dashboard_page(marts, "product", **filters).isEmpty()


def test_get_period_bounds_parses_months_and_quarters_and_rejects_invalid_periods():
    assert get_period_bounds("2024-02") == (date(2024, 2, 1), date(2024, 2, 29))
    assert get_period_bounds("2024-Q4") == (date(2024, 10, 1), date(2024, 12, 31))
    with pytest.raises(ValueError, match="period"):
        get_period_bounds("2024-13")


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_export_round_trip_preserves_schema_and_rows(
    spark, awkward_dir, tmp_path, file_format
):
    marts = load_live_models(spark, awkward_dir)
    export = MartExport(spark, str(tmp_path / "export"))
    export.replace(marts, file_format)
    exported_marts = export.read()
    assert tuple(exported_marts) == MARTS
    for name, df in exported_marts.items():
        assert df.dtypes == marts[name].dtypes
        assert_same_rows(df, marts[name])


def test_export_replaces_previous_version_atomically(spark, source_of, tmp_path):
    export = MartExport(spark, str(tmp_path / "export"))
    export.replace(LiveModels(source_of(ecom_sales=[line(1)])))
    new_marts = filter_marts(LiveModels(source_of(ecom_sales=[line(2), line(3)])))
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        export.replace(
            {
                **new_marts,
                "dim_region": with_failing_column(new_marts["dim_region"], "city"),
            }
        )
    assert export.read()["fct_sales"].count() == 1
    export.replace(new_marts)
    assert spark.read.parquet(str(tmp_path / "export" / "fct_sales")).count() == 2
    assert {path.name for path in (tmp_path / "export").iterdir()} == set(MARTS)
    [previous_path] = (tmp_path / "export-editions").glob("*/earlier/fct_sales")
    assert spark.read.parquet(str(previous_path)).count() == 1


def test_export_does_not_overwrite_unmanaged_directories(spark, source_of, tmp_path):
    (tmp_path / "export" / "dim_date").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="dim_date"):
        MartExport(spark, str(tmp_path / "export")).replace(LiveModels(source_of()))


def test_published_catalog_views_point_to_latest_export_version(
    spark, source_of, tmp_path
):
    export = MartExport(spark, str(tmp_path / "for reports"))
    for row_id in (1, 2):
        export.replace(LiveModels(source_of(ecom_sales=[line(row_id)])))
        export.publish("retail")
        assert_same_rows(spark.sql("SELECT row_id FROM retail.fct_sales"), [(row_id,)])
    views_df = spark.sql("SHOW VIEWS IN retail").filter("NOT isTemporary")
    assert {view.viewName for view in views_df.collect()} == set(MARTS)
