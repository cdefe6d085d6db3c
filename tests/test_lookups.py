"""Test joins to dimensions that exceed the broadcast threshold, which is lowered here."""

import pytest

from tests.compare import assert_same_rows, get_query_plan
from tillhouse.operators.joins import attach
from tillhouse.operators.lookups import PACKED_BYTES_SETTING, join_dimensions
from tillhouse.reports.star import add_dimension_attributes


@pytest.fixture(autouse=True)
def low_limit(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", 3_000)


@pytest.fixture
def lines(spark):
    return spark.range(9_000).selectExpr(
        "id AS row_id", "'é' || nullif(id, 5) AS product_id"
    )


@pytest.fixture
def products(spark):
    return spark.range(8_000).selectExpr(
        "'é' || nullif(id, 6) AS id",
        "string(nullif(id % 4, 0)) AS kind",
        "nullif(id, 9) AS own",
    )


@pytest.mark.parametrize("columns", [["kind", "own"], ["kind"], ["own"]])
def test_packed_dimension_matches_regular_join_without_shuffle(
    lines, products, columns
):
    lookups = {"product_id": products.select("id", *columns)}
    joined_df = join_dimensions(lines, lookups)
    assert "hashpartitioning" not in get_query_plan(joined_df)
    assert_same_rows(joined_df, attach(lines, lookups))


def test_duplicate_dimension_key_fans_out_like_regular_join(lines, products):
    lookups = {"product_id": products.union(products.filter("own = 1"))}
    assert join_dimensions(lines, lookups).count() == 9_001


def test_dimension_too_large_to_pack_uses_shuffled_hash_join(lines, products, set_conf):
    set_conf(PACKED_BYTES_SETTING, 1_000)
    joined_df = add_dimension_attributes(
        lines, {"dim_product": products}, product=["kind", "own"]
    )
    assert "ShuffledHashJoin" in get_query_plan(
        joined_df
    ) and "Sort" not in get_query_plan(joined_df)
    assert_same_rows(joined_df, attach(lines, {"product_id": products}))
