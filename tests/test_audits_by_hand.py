"""Test the code, order and load audits on small inputs against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tests.samples import make_customer, make_feed_row, line, make_product, make_region
from tillhouse.quality import queries
from tillhouse.reports.queries import revenue_restatement

# The snapshot advances the cursor to 31 March. The feed rows are 0, 1, 30 and 31 days behind it.
LATE_ARRIVING_LINES = {
    "ecom_sales": [line(1, order_date="2020-03-31"), line(2, order_date="2017-12-31")],
    "ecom_sales_feed": [
        make_feed_row(3, 1, order_date="2020-03-31"),
        make_feed_row(1, 1, order_date="2020-03-30", discount="0.50"),
        make_feed_row(4, 1, order_date="2020-03-01"),
        make_feed_row(5, 1, order_date="2020-02-29"),
        make_feed_row(6, 1, order_date=None, sales=None),
    ],
}


@pytest.fixture
def ask(spark, source_of):
    """Return a function that runs a query on source extracts built from the given rows."""
    return lambda query, **tables: query(spark, source_of(**tables).location)


def test_code_match_audit_classifies_all_seven_outcomes(ask):
    outcomes = {
        None: "missing",
        "P1": "clean",
        "PP1": "redirected",
        "PPP1": "repaired",
        "PP2": "broken",
        "p1 ": "case_or_space",
        " P1": "unknown",
    }
    audit_df = ask(
        queries.code_match_audit,
        ecom_sales=[
            line(n, product_code=code, sales=str(n)) for n, code in enumerate(outcomes)
        ],
        ecom_product=[make_product("P1"), make_product("PP1"), make_product("PP2")],
    )
    expected = [
        ("product_code", outcome, 1, n) for n, outcome in enumerate(outcomes.values())
    ]
    assert_same_rows(
        audit_df,
        [*expected, ("customer_id", "clean", 7, 21), ("region_code", "clean", 7, 21)],
    )


def test_code_collisions_distinguish_typos_from_merged_dimension_members(ask):
    codes = [("P1", "R1"), ("P1", "RR1"), ("PP1", "RRR1"), ("PP2", None), ("PP2", "r1")]
    collisions_df = ask(
        queries.code_collisions,
        ecom_sales=[
            line(n, product_code=p, region_code=r) for n, (p, r) in enumerate(codes)
        ],
        ecom_product=[make_product("P1"), make_product("PP1")],
    )
    assert_same_rows(
        collisions_df,
        [("product", "P1", 2, 3, 1, 2, True), ("region", "R1", 3, 3, 2, 1, False)],
    )


def test_unit_price_invariance_has_one_cent_tolerance(ask):
    lines = [
        *(line(1), line(2, discount=None)),
        line(3, product_code="PP1", discount="0.20", quantity=2, sales="20.01"),
        *(
            line(4, product_code="P2"),
            line(5, product_code="P2", discount="0.50", sales="5.00"),
        ),
        *(
            line(6, product_code="P3"),
            line(7, product_code="P3", discount="0.50", quantity=-1),
        ),
    ]
    expected = [("P1", 2, 10, Decimal("10.01"), False), ("P2", 2, 5, 10, True)]
    assert_same_rows(ask(queries.unit_price_invariance, ecom_sales=lines), expected)


def test_source_profile_counts_empty_string_as_value_but_not_null(ask):
    products = [
        make_product("P1", product=""),
        make_product("p1", product=" "),
        make_product("P2", product=None),
    ]
    profile_df = ask(queries.source_profile, ecom_product=products)
    expected = [
        ("ecom_sales", "row_id", 1, "bigint", 0, 0, 0, False),
        ("ecom_product", "product_code", 1, "string", 3, 0, 3, True),
        ("ecom_product", "product", 2, "string", 3, 1, 2, False),
    ]
    predicate = "column_name = 'row_id' OR table_name = 'ecom_product' AND ordinal < 3"
    assert_same_rows(profile_df.filter(predicate), expected)


def test_source_references_reports_foreign_keys_with_match_rate(ask):
    lines = [line(1), line(2, customer_id=None, product_code="PP1")]
    expected = [
        ("ecom_sales", "customer_id", "ecom_customer", 1, 1, 1.0),
        ("ecom_sales", "product_code", "ecom_product", 1, 2, 0.5),
        ("ecom_sales", "region_code", "ecom_region", 2, 2, 1.0),
    ]
    assert_same_rows(ask(queries.source_references, ecom_sales=lines), expected)


def test_not_null_violations_exclude_empty_strings_and_nullable_columns(ask):
    violations_df = ask(
        queries.not_null_violations,
        ecom_sales=[
            line(-7, segment=None, profit=None),
            line(8, order_id="", discount=None),
        ],
        ecom_region=[make_region("R1", city=None, country=None)],
    )
    expected = [("ecom_sales", "segment", "-7"), ("ecom_sales", "profit", "-7")]
    assert_same_rows(violations_df, [*expected, ("ecom_region", "city", "R1")])


def test_merge_key_audit_reports_lines_lost_by_merging_on_order_id(ask):
    lines = [
        line(n, order_id="O1", product_code=code)
        for n, code in enumerate(["P1", "P1", "PP1", None])
    ]
    expected = [
        ("row_id", 0, 5, 0, 0, True),
        ("order_id", 1, 1, 1, 3, False),
        ("order_id+product_code", 2, 2, 1, 1, False),
    ]
    assert_same_rows(
        ask(queries.merge_key_audit, ecom_sales=[*lines, line(9, order_id=None)]),
        expected,
    )


def test_duplicate_keys_distinguish_exact_duplicates_from_corrections(ask):
    feed = [
        make_feed_row(1, 1),
        make_feed_row(2, 1, sales=None),
        make_feed_row(2, 2, sales=None),
        make_feed_row(3, 1),
    ]
    duplicates_df = ask(
        queries.duplicate_keys, ecom_sales=[line(1), line(2)], ecom_sales_feed=feed
    )
    assert_same_rows(duplicates_df, [(1, 2, 1), (2, 3, 2)])


def test_incremental_cursor_misses_early_late_corrected_and_undated_lines(ask):
    cursor = date(2020, 3, 31)
    expected = [
        (2, None, date(2017, 12, 31), date(2018, 1, 1), 1, False, 10),
        (1, 1, date(2020, 3, 30), cursor, 1, True, 5),
        (4, 1, date(2020, 3, 1), cursor, 30, False, 10),
        (5, 1, date(2020, 2, 29), cursor, 31, False, 10),
        (6, 1, None, cursor, None, False, None),
    ]
    assert_same_rows(
        ask(queries.incremental_missed_lines, **LATE_ARRIVING_LINES), expected
    )


def test_stale_dimension_orphans_are_classified_as_needs_reload_removed_or_unknown(ask):
    orphans_df = ask(
        queries.stale_dimension_orphans,
        ecom_sales=[
            line(1),
            line(2, customer_id="C2"),
            line(3, customer_id="C8"),
            line(4, customer_id="c1"),
        ],
        ecom_sales_feed=[make_feed_row(3, 1, customer_id="C3", order_id=None)],
        ecom_customer_next=[make_customer("C1"), make_customer("C3")],
    )
    expected = [
        ("C2", "removed", 1, 1, 10),
        ("C3", "needs_reload", 1, 0, 10),
        ("c1", "unknown", 1, 1, 10),
    ]
    assert_same_rows(orphans_df, expected)


def test_detects_grain_violations_and_order_header_conflicts(ask):
    lines = [
        *(
            line(4, order_id="A"),
            line(5, order_id="A", product_code="PP1", region_code="RR1"),
        ),
        line(6, order_id="A", discount=None, customer_id=None),
        *(
            line(7, order_id="B"),
            line(8, order_id="B", product_code="P2", segment="consumer"),
        ),
    ]
    assert_same_rows(
        ask(queries.grain_violations, ecom_sales=lines), [("A", "P1", 3, 4, 1)]
    )
    assert_same_rows(
        ask(queries.order_header_conflicts, ecom_sales=lines), [("B", 2, 1, 1, 2, 1)]
    )


def test_revenue_restatement_accounts_for_new_corrected_and_moved_lines(ask):
    feed = [
        *(
            make_feed_row(1, 1, sales="12.00"),
            make_feed_row(2, 1, order_date=None, sales="7.00"),
        ),
        *(
            make_feed_row(4, 1, sales="99.00"),
            make_feed_row(4, 1, hour=1, sales="5.00"),
        ),
        make_feed_row(2, 2, order_date=None, sales=None),
    ]
    restatement_df = ask(
        revenue_restatement,
        ecom_sales=[line(1), line(2), line(3)],
        ecom_sales_feed=feed,
    )
    expected = [(1, date(2020, 3, 1), 30, 5, 2, 0, 10, 27), (1, None, 0, 0, 0, 7, 0, 7)]
    assert_same_rows(restatement_df, [*expected, (2, None, 7, 0, -7, 0, 0, 0)])
