from collections import Counter
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tests.samples import line, make_product, create_sales_df
from tillhouse.models.live import LiveModels
from tillhouse.models.staging import stg_sales
from tillhouse.operators.frames import create_literal_df
from tillhouse.quality.checks import UniqueCheck, run_checks
from tillhouse.quality.labels import spelling_variants
from tillhouse.quality.orders import discounts_taken_twice
from tillhouse.quality.quarantine import quarantine_lines
from tillhouse.quality.suite import get_checks_for_models, get_declared_checks
from tillhouse.sources.schemas import SNAPSHOT_DAY


def test_declares_sixty_distinct_checks(spark):
    checks = get_declared_checks()
    assert len({(check.model, check.test, check.column) for check in checks}) == 60
    counts_by_type = Counter(check.test for check in checks)
    assert counts_by_type == {
        "not_null": 40,
        "unique": 12,
        "relationships": 3,
        "rule": 5,
    }


def test_unknown_model_name_raises_key_error(spark):
    with pytest.raises(KeyError, match="fct_sale"):
        get_checks_for_models(["fct_sale"])


def test_each_fct_sales_check_flags_only_its_violating_rows(source_of):
    lines = [
        line(
            1,
            discount="1.00",
            profit="-10.00",
            order_date="2023-12-31",
            product_code="PPP1",
        ),
        line(2, **dict.fromkeys(line(2).keys() - {"row_id"})),
        line(3, quantity=0),
        line(4, discount="1.01"),
        line(5, sales="-10.00", discount="0.10"),
        line(6, profit="10.01"),
        line(7, order_date="2024-01-01"),
        line(8, customer_id="c1"),
        line(9, product_code=""),
        line(10, region_code="rr1"),
    ]
    models = LiveModels(source_of(ecom_sales=[*lines, line(11), line(11)]))
    checks = get_checks_for_models(["fct_sales"], SNAPSHOT_DAY)
    failed_ids = [
        [row.row_id for row in check.violations(models).collect()] for check in checks
    ]
    assert {
        (c.test, c.column): row_ids
        for c, row_ids in zip(checks, failed_ids, strict=True)
    } == {
        ("not_null", "row_id"): [],
        ("rule", "quantity"): [3],
        ("rule", "discount"): [4],
        ("rule", "net_sales"): [5],
        ("rule", "profit_margin"): [6],
        ("rule", "order_date"): [7],
        ("relationships", "customer_id"): [8],
        ("relationships", "product_id"): [9],
        ("relationships", "region_id"): [10],
        ("unique", "row_id"): [11],
    }
    assert [result.failures for result in run_checks(models, checks)] == list(
        map(len, failed_ids)
    )


@pytest.mark.parametrize(
    ("values", "repeated"),
    [
        ([*range(-130, 130), -(2**63), 2**63 - 1, None, None], 0),
        ([0, 0, 0, 1, 1, 63, 63, 64, -1, -1, -65], 4),
    ],
)
def test_unique_check_counts_duplicate_values_not_rows(spark, values, repeated):
    numbers_df = create_literal_df(
        spark, [(value,) for value in values], "number bigint"
    )
    tables = {"keys": numbers_df.selectExpr("number", "string(number) AS text")}
    results = run_checks(
        tables, [UniqueCheck("keys", "number"), UniqueCheck("keys", "text")]
    )
    assert [(r.failures, r.passed) for r in results] == [(repeated, repeated == 0)] * 2


def test_distinguishes_double_discounts_from_price_changes(spark):
    prices = {
        "P1": ("10.00", "10.00"),
        "P2": ("10.00", "8.00"),
        "P3": ("10.00", "12.00"),
    }
    lines = [
        line(0, product_code=code, sales=list_price)
        for code, (list_price, _) in prices.items()
    ]
    lines += [
        line(0, product_code=p, sales=sale_price, discount="0.20")
        for p, (_, sale_price) in prices.items()
    ]
    result_df = discounts_taken_twice(stg_sales(create_sales_df(spark, *lines)))
    assert_same_rows(result_df, [("P2", 2, 1, Decimal("1.6"))])


def test_most_frequent_spelling_is_canonical(source_of):
    categories = ["garden", "garden", "Garden ", "Tools", "Île", "île"]
    products = [
        make_product(f"P{i}", category=category)
        for i, category in enumerate(categories)
    ]
    variants_df = spelling_variants(source_of(ecom_product=products))
    assert_same_rows(
        variants_df, [("ecom_product", "category", "Garden ", "garden", 1)]
    )
