import random
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from tests.compare import assert_same_rows, to_dict_by_key
from tests.samples import line, create_sales_df
from tillhouse.models.live import LiveModels
from tillhouse.plans.customer_totals import update_customer_fact
from tillhouse.plans.incremental import apply_batch, update_facts, update_sales_fact
from tillhouse.plans.resync import resync_lines
from tillhouse.quality.quarantine import quarantine_lines

FACT_TABLES = ("fct_sales", "fct_customer_summary")

BATCHES = [
    [
        line(1),
        line(2, order_id="O1"),
        line(3, customer_id="C2", order_date="2021-01-01"),
    ],
    # C2 loses their only line, which also had the latest order date overall.
    [line(3, customer_id=None, order_date=None), line(4, customer_id="C3")],
    # One of an order's two lines is reassigned to C3, and the other's amounts become null.
    [
        line(1, customer_id="C3"),
        line(2, order_id="O1", sales=None, profit=None),
        line(3),
    ],
]


def assert_matches_full_rebuild(
    spark, warehouse, applied_batches, table_names=FACT_TABLES
):
    latest_by_id = {row["row_id"]: row for batch in applied_batches for row in batch}
    rebuilt_models = LiveModels(
        {"ecom_sales": create_sales_df(spark, *latest_by_id.values())}
    )
    for name in table_names:
        assert_same_rows(warehouse[name], rebuilt_models[name])


def test_facts_match_full_rebuild_after_each_batch_and_replay(spark, warehouse):
    applied_batches = []
    for batch in [*BATCHES, BATCHES[-1]]:
        update_sales_fact(warehouse, create_sales_df(spark, *batch))
        update_customer_fact(warehouse)
        applied_batches.append(batch)
        assert_matches_full_rebuild(spark, warehouse, applied_batches)


def test_customer_fact_applies_multiple_pending_batches(spark, warehouse):
    update_sales_fact(warehouse, create_sales_df(spark, *BATCHES[0]))
    update_customer_fact(warehouse)
    for batch in BATCHES[1:]:
        update_sales_fact(warehouse, create_sales_df(spark, *batch))
    update_customer_fact(warehouse)
    assert_matches_full_rebuild(spark, warehouse, BATCHES)


def test_customer_fact_matches_full_rebuild_after_random_upserts(
    spark, warehouse, no_broadcast
):
    rng, applied_batches = random.Random(1), []

    def make_random_line(row_id: int) -> dict:
        return line(
            row_id,
            customer_id=rng.choice(
                [None, *[f"C{row_id // 3}"] * 8, f"C{row_id // 3 + 1}"]
            ),
            order_id=rng.choice([None, f"O{row_id // 2}", f"O{row_id // 5}"]),
            order_date=rng.choice([None, "2020-01-01", "2020-01-02", "2020-01-03"]),
            sales=rng.choice([None, "0.00", "5.00", "-5.00"]),
            profit=rng.choice([None, "0.00", "1.00"]),
        )

    for size in (500, 200, 200, 200):
        applied_batches.append(
            [make_random_line(row_id) for row_id in rng.sample(range(600), size)]
        )
        update_sales_fact(warehouse, create_sales_df(spark, *applied_batches[-1]))
        update_customer_fact(warehouse)
        assert_matches_full_rebuild(
            spark, warehouse, applied_batches, ["fct_customer_summary"]
        )


def test_raw_upserts_and_deletes_propagate_to_facts_and_date_dimension(
    spark, warehouse
):
    for batch in BATCHES:
        apply_batch(warehouse, create_sales_df(spark, *batch))
    update_facts(warehouse)
    assert_matches_full_rebuild(spark, warehouse, BATCHES, [*FACT_TABLES, "dim_date"])
    assert warehouse.table("fct_sales").version().number == len(BATCHES)

    remaining_lines = [line(1), line(9, order_date="2020-04-01")]
    warehouse.table("ecom_sales").replace(create_sales_df(spark, *remaining_lines))
    update_facts(warehouse)
    assert_matches_full_rebuild(
        spark, warehouse, [remaining_lines], [*FACT_TABLES, "dim_date"]
    )


def test_resync_repairs_differences_and_is_idempotent(spark, warehouse):
    apply_batch(
        warehouse,
        create_sales_df(spark, line(1), line(2, customer_id="C2"), line(3), line(5000)),
    )
    source_lines = [
        line(1),
        line(3, discount="0.50"),
        line(4, order_date=None),
        line(5000),
    ]
    expected_changes = [
        (2, "delete", 10, None),
        (3, "update", 10, 5),
        (4, "insert", None, 10),
    ]
    assert_same_rows(
        resync_lines(create_sales_df(spark, *source_lines), warehouse), expected_changes
    )
    assert_matches_full_rebuild(spark, warehouse, [source_lines])
    assert resync_lines(create_sales_df(spark, *source_lines), warehouse).isEmpty()


def test_totals_of_unchanged_customers_are_not_recomputed(spark, warehouse):
    update_sales_fact(
        warehouse, create_sales_df(spark, line(1), line(2, customer_id="C2"))
    )
    update_customer_fact(warehouse)
    summary_table = warehouse.table("fct_customer_summary")
    sentinel_df = summary_table.read().withColumn(
        "total_orders", expr("if(customer_id = 'C1', 99, total_orders)")
    )
    summary_table.replace(sentinel_df, summary_table.version().notes)

    update_sales_fact(
        warehouse, create_sales_df(spark, line(1), line(3, customer_id="C2"))
    )
    update_customer_fact(warehouse)
    assert to_dict_by_key(summary_table.read(), "customer_id", "total_orders") == {
        "C1": 99,
        "C2": 2,
    }
