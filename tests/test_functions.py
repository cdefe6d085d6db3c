"""Test business logic column expressions against hand-calculated values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from tests.samples import line, create_sales_df
from tillhouse.functions import dates, measures, text


def evaluate(spark, expression):
    return spark.range(1).select(expression).first()[0]


def evaluate_on_line(spark, expression, **overrides):
    return create_sales_df(spark, line(1, **overrides)).select(expression).first()[0]


@pytest.mark.parametrize(
    ("amount", "discount", "net", "given_away"),
    [
        ("100.00", "0.10", "90.0000", "10.00"),
        ("100.00", None, "100.0000", "0.00"),
        ("2.05", "0.50", "1.0250", "1.03"),
        ("-2.05", "0.50", "-1.0250", "-1.03"),
        ("10.00", "1.50", "-5.0000", "15.00"),
        (
            "99999999.99",
            "-99999999.99",
            "10000000097999999.9901",
            "-9999999998000000.00",
        ),
    ],
)
def test_net_sales_is_exact_and_discount_rounds_to_cents(
    spark, amount, discount, net, given_away
):
    overrides = {"sales": amount, "discount": discount}
    assert evaluate_on_line(spark, measures.net_sales(), **overrides) == Decimal(net)
    assert evaluate_on_line(spark, measures.discount_amount(), **overrides) == Decimal(
        given_away
    )


@pytest.mark.parametrize(
    ("amount", "quantity", "price"),
    [
        ("100.00", 3, Decimal("33.33")),
        ("100.05", 2, Decimal("50.03")),
        ("100.05", -2, Decimal("-50.03")),
        ("10.00", 0, None),
        ("10.00", None, None),
        (None, 1, None),
    ],
)
def test_unit_price_rounds_half_away_from_zero(spark, amount, quantity, price):
    assert (
        evaluate_on_line(spark, measures.unit_price(), sales=amount, quantity=quantity)
        == price
    )


def test_profit_margin_uses_gross_sales_and_is_null_for_zero_sales(spark):
    margin = measures.profit_margin()
    assert (
        evaluate_on_line(spark, margin, sales="10.00", discount="0.50", profit="2.00")
        == 0.2
    )
    assert evaluate_on_line(spark, margin, sales="0.00") is None


@pytest.mark.parametrize(
    ("profit", "flag"), [("0.01", True), ("0.00", False), (None, False)]
)
def test_is_profitable_requires_non_null_positive_profit(spark, profit, flag):
    assert evaluate_on_line(spark, measures.is_profitable(), profit=profit) is flag


@pytest.mark.parametrize(
    ("code", "cleaned"),
    [
        ("RRR0001", "R0001"),
        ("R0001", "R0001"),
        ("rr0001", "rr0001"),
        (" RR1", " RR1"),
        ("RR1RR ", "R1RR "),
        ("RR\nRR", "R\nRR"),
        ("", ""),
        (None, None),
    ],
)
def test_clean_code_collapses_only_leading_uppercase_letters(spark, code, cleaned):
    assert (
        evaluate_on_line(spark, text.clean_code("region_code"), region_code=code)
        == cleaned
    )


def test_ascii_lower_preserves_non_ascii_letters(spark):
    assert evaluate(spark, text.ascii_lower(lit("ZOË İ Ab"))) == "zoË İ ab"


@pytest.mark.parametrize(("value", "start"), [(0, 0), (29, 20), (-1, -10), (-10, -10)])
def test_floor_to_multiple_rounds_down(spark, value, start):
    assert evaluate(spark, measures.floor_to_multiple(lit(value), 10)) == start


def test_age_is_calendar_year_difference(spark):
    age = dates.age_in_year("order_date", date(2001, 1, 1))
    assert evaluate_on_line(spark, age, order_date="2000-12-31") == 1


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Anchorage"])
@pytest.mark.parametrize(
    ("seconds", "day"),
    [(-1, date(1969, 12, 31)), (0, date(1970, 1, 1)), (86_399, date(1970, 1, 1))],
)
def test_to_utc_date_ignores_session_time_zone(spark, set_conf, zone, seconds, day):
    set_conf("spark.sql.session.timeZone", zone)
    assert evaluate(spark, dates.to_utc_date(timestamp_seconds(lit(seconds)))) == day
