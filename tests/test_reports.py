"""Tests for the more complex reports, using small inputs and hand-computed expected results."""

from datetime import date

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, to_dict_by_key
from tests.samples import make_customer, line, make_product, make_region
from tillhouse.models.live import LiveModels
from tillhouse.reports import customers, identity, lifecycle, overview, products, trends
from tillhouse.sqltext import statement

JANUARY, FEBRUARY, MARCH = (date(2020, month, 1) for month in (1, 2, 3))


@pytest.fixture
def marts_of(source_of):
    return lambda *lines, **tables: LiveModels(
        source_of(ecom_sales=list(lines), **tables)
    )


@pytest.fixture
def three_orders(marts_of):
    """Marts where C1 has two same-day orders and one in March. Order B has a late-entered line."""
    return marts_of(
        line(1, order_id="B", order_date="2020-01-31"),
        line(2, order_id="B", order_date="2020-02-02"),
        line(3, order_id="A", order_date="2020-01-31", sales=None),
        line(4, order_id="C", order_date="2020-03-01", sales="-5.00"),
    )


def test_revenue_growth_fills_missing_months_for_each_market(source_of):
    source = source_of(
        ecom_sales=[
            line(1, order_date="2020-01-15", sales="-10.00"),
            line(2, order_date="2020-02-15"),
            line(3, order_date="2020-03-15", region_code="R9"),
        ]
    )
    growth_df = trends.revenue_growth(LiveModels(source))
    assert_same_rows(
        growth_df,
        [
            ("North", JANUARY, -10, -10, None, None),
            ("North", FEBRUARY, 10, 0, 2.0, None),
            ("North", MARCH, 0, 0, -1.0, None),
            (None, JANUARY, 0, 0, None, None),
            (None, FEBRUARY, 0, 0, None, None),
            (None, MARCH, 10, 10, None, None),
        ],
    )
    assert_matches_sql(growth_df, statement("revenue_growth"), source.location)


def test_rolling_window_counts_distinct_buyers_over_thirty_days(marts_of):
    marts = marts_of(
        line(1, order_date="2020-01-01"),
        line(2, order_date="2020-01-02"),
        line(3, order_date="2020-02-01", customer_id=None),
    )
    metrics_by_day = {
        row.date_day: tuple(row[1:])
        for row in trends.daily_revenue_rolling(marts).collect()
    }
    assert len(metrics_by_day) == 32
    assert metrics_by_day[date(2020, 1, 2)] == (10, 1, 20, 1)
    assert metrics_by_day[date(2020, 1, 30)] == (0, 0, 20, 1)
    assert metrics_by_day[date(2020, 1, 31)] == (0, 0, 10, 1)
    assert metrics_by_day[FEBRUARY] == (10, 0, 10, 0)


def test_orders_are_sequenced_by_earliest_date_then_id(three_orders):
    assert_same_rows(
        lifecycle.repurchase_gaps(three_orders).drop("customer_id", "order_date"),
        [("A", 1, None, 0, 0), ("B", 2, 0, 20, 20), ("C", 3, 30, -5, 15)],
    )


def test_customer_can_be_new_and_returning_in_same_month(three_orders):
    assert_same_rows(
        lifecycle.new_vs_returning_by_month(three_orders),
        [
            (JANUARY, False, 1, 1, None),
            (JANUARY, True, 1, 1, 20),
            (MARCH, True, 1, 1, -5),
        ],
    )


def test_retention_is_share_of_cohort_that_reorders(marts_of):
    first_orders = [
        line(i, customer_id=f"C{i}", order_date="2020-01-31") for i in range(1, 5)
    ]
    assert_same_rows(
        lifecycle.cohort_retention(marts_of(*first_orders, line(5), line(6))),
        [(JANUARY, 0, 4, 4, 1.0, 40), (JANUARY, 2, 4, 1, 0.25, 20)],
    )


def test_cumulative_share_can_exceed_one_with_negative_sales(marts_of):
    amounts = {"a": "10.00", "B": "10.00", "C": "-4.00", "D": None, None: "99.00"}
    lines = [
        line(i, customer_id=customer_id, sales=amounts[customer_id])
        for i, customer_id in enumerate(amounts)
    ]
    ranked_df = customers.revenue_concentration(marts_of(*lines)).drop(
        "total_net_sales"
    )
    assert_same_rows(
        ranked_df,
        [
            ("B", 1, 10, 0.625),
            ("a", 2, 20, 1.25),
            ("D", 3, 20, 1.25),
            ("C", 4, 16, 1.0),
        ],
    )


def test_cube_rollups_count_distinct_orders(marts_of):
    marts = marts_of(
        line(1),
        line(2, order_id="O1", product_code="P2", region_code="R2"),
        line(3, product_code="P2"),
        ecom_product=[make_product("P1"), make_product("P2", category=None)],
        ecom_region=[make_region("R1"), make_region("R2", market="South")],
    )
    cube_df = overview.dashboard_cube(marts).filter("rolled_up >= 14")
    assert_same_rows(
        cube_df.select("rolled_up", "category", "net_sales", "orders", "buyers"),
        [(14, "Garden", 10, 1, 1), (14, None, 20, 2, 1), (15, None, 30, 2, 1)],
    )


def test_lift_is_ratio_of_observed_to_expected_cooccurrence(marts_of):
    baskets = [
        ("P1", "PP1", "P2"),
        ("P1", "P2", "P3"),
        ("P1", "P2", "P3"),
        ("P1",),
        ("P4",),
    ]
    order_items = [
        (f"O{number}", code) for number, codes in enumerate(baskets) for code in codes
    ]
    lines = [
        line(i, order_id=order_id, product_code=code)
        for i, (order_id, code) in enumerate(order_items)
    ]
    pairs_df = products.products_bought_together(marts_of(*lines))
    assert_same_rows(pairs_df, [("P1", "P2", 3, 4, 3, 1.25)])


def test_duplicate_customers_match_transitively_on_email_and_name_ignoring_blanks(
    marts_of,
):
    # All names and email addresses are synthetic.
    shared_dob = {"birth_date": date(1900, 1, 1)}
    accounts = [
        make_customer("C3", email_address=" Ann@Example.test"),
        make_customer(
            "C2", email_address="ann@example.test", first_name="Ann Marie", **shared_dob
        ),
        make_customer("C1", email_address=" ", first_name="ANN MARIE ", **shared_dob),
        make_customer(
            "C4",
            email_address=" ",
            first_name="Ann",
            last_name="Marie Last",
            **shared_dob,
        ),
        make_customer("C5", first_name="Ann Marie"),
    ]
    assert_same_rows(
        identity.duplicate_customer_groups(marts_of(ecom_customer=accounts)),
        [
            ("C1", "C1", 3),
            ("C2", "C1", 3),
            ("C3", "C1", 3),
            ("C4", "C4", 1),
            ("C5", "C5", 1),
        ],
    )


def test_top_customers_breaks_ties_by_id_and_ranks_null_revenue_last(marts_of):
    marts = marts_of(
        line(1, customer_id="C3"),
        line(2, customer_id="C2"),
        line(3, customer_id="C1", sales=None),
    )
    ranks = to_dict_by_key(customers.top_customers(marts), "customer_id", "sales_rank")
    assert ranks == {"C2": 1, "C3": 2, "C1": 3}
