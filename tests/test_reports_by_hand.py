"""Tests for the dashboard reports, using five order lines and hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tests.samples import make_customer, line, make_product, make_region, write_sources
from tillhouse.reports import queries
from tillhouse.sources.schemas import SALES_SCHEMA

# Net sales for these order lines are 90, 50, 36, 5 and 19.
LINES = [
    (1, "O1", "2020-01-10", "C1", "Consumer", "R1", "P1", 2, "100.00", "0.10", "20.00"),
    (2, "O1", "2020-02-01", "C1", "Corporate", "RR2", "PP2", 1, "50.00", None, "0.00"),
    (3, "O2", "2020-04-30", "C1", "Consumer", "R1", "P1", 4, "40.00", "0.10", "-4.00"),
    (4, "O3", "2020-01-31", "C2", "Consumer", "R2", "P3", 3, "10.00", "0.50", "-5.00"),
    (5, None, None, None, None, "R9", "P9", 0, "19.00", "0.00", None),
]
JAN_10, JAN_31, FEB_1, APR_30 = (
    date(2020, *month_day) for month_day in [(1, 10), (1, 31), (2, 1), (4, 30)]
)
TENTH = Decimal("0.10")
HALF = Decimal("0.50")
THIRD_OF_TEN = Decimal("3.33")

C1 = ("C1", "FirstC1 Last", "F", 100_000)
C2 = ("C2", "FirstC2 Last", "F", None)
P1 = ("P1", "Item P1", "Garden", "Pots")
P2 = ("P2", "Item P2", "Garden", "Seeds")
P3 = "P3", "Item P3", "Tools", "Saws"
R1 = ("R1", "Town", "Land", "Coast", "North")
R2 = ("R2", "Town", "Isle", "Coast", "South")

EXPECTED = {
    "star_join_sales": [
        (1, "O1", JAN_10, 2020, "Q1", "Jan", *C1, *P1, *R1, 90, 20),
        (2, "O1", FEB_1, 2020, "Q1", "Feb", *C1, *P2, *R2, 50, 0),
        (3, "O2", APR_30, 2020, "Q2", "Apr", *C1, *P1, *R1, 36, -4),
        (4, "O3", JAN_31, 2020, "Q1", "Jan", *C2, *P3, *R2, 5, -5),
        (
            5,
            *[None] * 9,
            "P9",
            None,
            None,
            None,
            "R9",
            None,
            None,
            None,
            None,
            19,
            None,
        ),
    ],
    "star_join_summary": [
        (
            "C1",
            True,
            "FirstC1 Last",
            33,
            "F",
            100_000,
            "School",
            APR_30,
            2,
            176,
            16,
            True,
        ),
        ("C2", True, "FirstC2 Last", 39, "F", None, "School", JAN_31, 1, 5, -5, False),
        (None, False, None, None, None, None, None, None, 0, 19, None, False),
    ],
    "customers_without_orders": [("C3", None, "c3@mail.example")],
    "revenue_by_month": [
        (2020, 1, "Jan", 95, 15, 2),
        (2020, 2, "Feb", 50, 0, 1),
        (2020, 4, "Apr", 36, -4, 1),
    ],
    "revenue_by_market_region": [
        ("North", "Coast", 2, 126, 16),
        ("South", "Coast", 2, 55, -5),
        (None, None, 1, 19, None),
    ],
    "revenue_by_segment": [
        ("Consumer", 131, 11, 3),
        ("Corporate", 50, 0, 1),
        (None, 19, None, 0),
    ],
    "revenue_by_country": [
        ("Land", 126, 16, 2),
        ("Isle", 55, -5, 2),
        (None, 19, None, 0),
    ],
    "revenue_profit_by_category": [
        ("Garden", "Pots", 2, 126, 16, False),
        ("Garden", "Seeds", 1, 50, 0, False),
        ("Tools", "Saws", 1, 5, -5, True),
        (None, None, 1, 19, None, False),
    ],
    "top_products": [(1, *P1[:3], 126, 16), (2, *P2[:3], 50, 0), (3, *P3[:3], 5, -5)],
    "top_products_by_category": [
        (2020, "Garden", 1, "P1", 126, 126 / 176),
        (2020, "Garden", 2, "P2", 50, 50 / 176),
        (2020, "Tools", 1, "P3", 5, 1.0),
    ],
    "discount_vs_margin": [
        (TENTH, 2, 140, 16, 16 / 140, 0.05),
        (None, 1, 50, 0, 0.0, 0.0),
        (HALF, 1, 10, -5, -0.5, -0.5),
    ],
    "quantity_by_month": [(2020, 1, 2, 5), (2020, 2, 1, 1), (2020, 4, 1, 4)],
    "unit_price_compare": [
        ("product", "Garden", "P1", 2, 10, 50, 30.0),
        ("product", "Garden", "P2", 1, 50, 50, 50.0),
        ("product", "Tools", "P3", 1, THIRD_OF_TEN, THIRD_OF_TEN, 3.33),
        ("category", "Garden", None, 3, 10, 50, 110 / 3),
        ("category", "Tools", None, 1, THIRD_OF_TEN, THIRD_OF_TEN, 3.33),
    ],
    "discount_amount_by_category": [
        ("Garden", 190, 14, 2),
        ("Tools", 10, 5, 1),
        (None, 19, 0, 0),
    ],
    "loss_share_by_category": [
        ("Garden", 3, 2, 2 / 3, 2, 2, 1.0),
        ("Tools", 1, 1, 1.0, 1, 1, 1.0),
        (None, 1, 1, 1.0, 0, 0, None),
    ],
    "unprofitable_lines": [
        (2, "O1", FEB_1, *P2[:3], None, 50, 0),
        (3, "O2", APR_30, *P1[:3], TENTH, 36, -4),
        (4, "O3", JAN_31, *P3[:3], HALF, 5, -5),
        (5, None, None, "P9", None, None, 0, 19, None),
    ],
    "date_hierarchy_rollup": [
        ("month", 2020, 1, 1, 95, 15, 2),
        ("month", 2020, 1, 2, 50, 0, 1),
        ("month", 2020, 2, 4, 36, -4, 1),
        ("quarter", 2020, 1, None, 145, 15, 2),
        ("quarter", 2020, 2, None, 36, -4, 1),
        ("year", 2020, None, None, 181, 11, 3),
        ("total", None, None, None, 181, 11, 3),
    ],
    "customer_demographics": [
        ("age_gender", 30, "F", None, 2, 100_000.0),
        ("age_gender", None, None, None, 1, 1.0),
        ("education", None, None, "School", 2, 100_000.0),
        ("education", None, None, None, 1, 1.0),
    ],
    "customer_income_bands": [
        (100_000, 1, 1, 1, 176),
        (None, 1, 1, 0, 5),
        (0, 1, 0, 0, None),
    ],
    "new_vs_returning": [(True, 1, 176, 1 / 3, 0.88), (False, 2, 24, 2 / 3, 0.12)],
    "recency_distribution": [(0, 1, 1 / 3), (90, 1, 1 / 3), (None, 1, 1 / 3)],
    "orders_distribution": [(0, 1, 1 / 3), (1, 1, 1 / 3), (2, 1, 1 / 3)],
    "spend_by_demographics": [
        (30, "F", "Garden", 1, 176, 1, 176),
        (30, "F", "Tools", 1, 5, 0, None),
    ],
}


@pytest.fixture(scope="module")
def extracts(tmp_path_factory) -> str:
    shared_attrs = {"gender": "F", "education_level": "School"}
    return write_sources(
        tmp_path_factory.mktemp("by-hand"),
        ecom_sales=[
            line(**dict(zip(SALES_SCHEMA.names, values, strict=True)))
            for values in LINES
        ],
        ecom_customer=[
            make_customer(
                "C1", birth_date=date(1990, 6, 1), annual_income=100_000, **shared_attrs
            ),
            make_customer(
                "C2", birth_date=date(1984, 12, 31), annual_income=None, **shared_attrs
            ),
            make_customer(
                "C3", last_name=None, annual_income=1, email_address="c3@mail.example"
            ),
        ],
        ecom_product=[
            make_product(code, category=category, subcategory=subcategory)
            for code, _, category, subcategory in (P1, P2, P3)
        ],
        ecom_region=[
            make_region("R1"),
            make_region("R2", country="Isle", market="South"),
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, extracts, name):
    assert_same_rows(getattr(queries, name)(spark, extracts), EXPECTED[name])
