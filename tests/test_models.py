from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, current_date, year

from tests.compare import assert_same_rows, to_dict_by_key, get_query_plan
from tests.samples import make_customer, line
from tillhouse.models.catalog import define_models, resolve_build_order
from tillhouse.models.live import LiveModels, load_live_models
from tillhouse.sources.schemas import RAW_TABLES


def test_models_are_defined_in_dependency_order():
    available_tables = set(RAW_TABLES)
    for model in define_models().values():
        assert available_tables.issuperset(model.inputs)
        available_tables.add(model.name)


def test_build_order_lists_upstream_models_first():
    assert resolve_build_order(define_models(), ["fct_sales"]) == [
        *("stg_sales", "stg_product", "stg_region"),
        *("int_sales_enriched", "fct_sales"),
    ]


def test_customer_summary_counts_orders_and_measures_recency_from_latest_order(
    source_of,
):
    lines = [
        line(1, order_id="A", order_date="2020-01-31", discount="0.10"),
        line(2, order_id="A", order_date="2020-01-31", discount=None),
        line(3, order_id="B", order_date="2020-03-01", profit=None),
        line(4, order_id="B", order_date="2020-03-07", customer_id="C2"),
        line(
            5, order_id=None, order_date=None, customer_id=None, sales=None, profit=None
        ),
    ]
    assert_same_rows(
        LiveModels(source_of(ecom_sales=lines))["fct_customer_summary"],
        [
            (
                "C1",
                date(2020, 1, 31),
                date(2020, 3, 1),
                6,
                2,
                Decimal(29),
                Decimal(2),
                True,
            ),
            (
                "C2",
                date(2020, 3, 7),
                date(2020, 3, 7),
                0,
                1,
                Decimal(10),
                Decimal(1),
                False,
            ),
            (None, None, None, None, 0, None, None, False),
        ],
    )


def test_date_dimension_has_no_gaps_when_time_zone_skips_a_day(source_of, set_conf):
    set_conf("spark.sql.session.timeZone", "Pacific/Apia")
    lines = [line(1, order_date="2011-12-29"), line(2, order_date="2012-01-01")]
    assert_same_rows(
        LiveModels(source_of(ecom_sales=lines))["dim_date"],
        [
            *((date(2011, 12, day), 2011, 4, "Q4", 12, "Dec") for day in (29, 30, 31)),
            (date(2012, 1, 1), 2012, 1, "Q1", 1, "Jan"),
        ],
    )


def test_customer_age_uses_current_date_by_default(spark, source_of):
    source = source_of(
        ecom_customer=[make_customer("C1", birth_date=date(2000, 12, 31))]
    )
    current_year = spark.range(1).select(year(current_date())).first()[0]
    assert to_dict_by_key(LiveModels(source)["dim_customer"], "id", "age") == {
        "C1": current_year - 2000
    }


def test_live_model_supports_predicate_pushdown_and_column_pruning(spark, small_dir):
    sales_df = load_live_models(spark, small_dir)["fct_sales"]
    plan = get_query_plan(sales_df.filter(col("quantity") <= 0).select("net_sales"))
    assert "LessThanOrEqual(quantity,0)" in plan
    assert (
        "ReadSchema: struct<quantity:int,sales:decimal(10,2),discount:decimal(10,2)>"
        in plan
    )
    assert "Join" not in plan
