"""Test generic operators against plain Python results.

The skewed inputs have a single key that accounts for at least a third of the rows.
"""

import random
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    grouping_id,
    lit,
    spark_partition_id,
)

from tests.compare import assert_same_rows, to_dict_by_key, get_query_plan
from tillhouse.operators.components import connected_components
from tillhouse.operators.diff import compare_tables, diff_by_key
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.joins import attach, estimate_hot_key_salts
from tillhouse.operators.merge import upsert, add_upsert_outcomes
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.operators.profile import find_frequent_values
from tillhouse.operators.ranking import add_running_totals, get_top_n_per_group
from tillhouse.operators.subtotals import cube_levels, compute_subtotals

SKEWED_ROW_COUNT = 60_000


@pytest.fixture
def many_tasks(set_conf):
    """Force 12 shuffle partitions, even though the data would fit in one."""
    set_conf("spark.sql.shuffle.partitions", 12)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame whose keys are one third 0, one third null and one third unique."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    return spark.range(SKEWED_ROW_COUNT).select(
        col("id").alias("row_id"), key.alias("key")
    )


def test_small_lookup_is_broadcast_without_salting(spark, skewed):
    plan = get_query_plan(
        attach(skewed, {"key": spark.range(5).withColumn("name", lit("x"))})
    )
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


@pytest.mark.parametrize("match_nulls", [False, True])
def test_large_lookup_join_salts_hot_keys(
    spark, skewed, many_tasks, no_broadcast, match_nulls
):
    lookup_df = spark.range(-1, SKEWED_ROW_COUNT // 2).selectExpr(
        "nullif(id, -1) AS id", "id AS found"
    )
    joined_df = attach(skewed, {"key": lookup_df}, match_nulls=match_nulls)
    rows = joined_df.withColumn("task", spark_partition_id()).collect()

    def get_expected_match(key):
        if key is None:
            return -1 if match_nulls else None
        return key if key < SKEWED_ROW_COUNT // 2 else None

    assert sorted(row.row_id for row in rows) == list(range(SKEWED_ROW_COUNT))
    assert all(row.found == get_expected_match(row.key) for row in rows)
    assert max(Counter(row.task for row in rows).values()) < SKEWED_ROW_COUNT / 6
    assert "Broadcast" not in get_query_plan(joined_df)


def test_only_hot_keys_are_salted(skewed, many_tasks):
    assert estimate_hot_key_salts(skewed, "key").keys() == {0, None}


@pytest.mark.parametrize("group", [["key"], []])
def test_running_totals_carry_across_partition_boundaries(spark, many_tasks, group):
    choice = random.Random(3).choice
    keys = [None, "hot", "hot", "hot", *"abcd"]
    rows = [
        (choice(keys), step, step // 7, choice(range(-5, 9))) for step in range(600)
    ]
    expected = []
    for key in set(keys) if group else [None]:
        group_rows = [row for row in rows if not group or row[0] == key]
        totals = accumulate(row[3] for row in group_rows)
        prev_days = [None, *(row[2] for row in group_rows)]
        expected += [
            (*group_rows[i], i + 1, total, prev_days[i])
            for i, total in enumerate(totals)
        ]

    input_df = create_literal_df(
        spark, rows, "key string, step int, day int, amount int"
    )
    result_df = add_running_totals(input_df, group, ["step"], "amount", rising="day")
    assert_same_rows(result_df, expected)
    assert len(result_df.inputFiles()) == 12


def test_top_n_per_group_ranks_across_all_partitions(skewed):
    input_df = skewed.select(
        "row_id", expr("nullif(row_id % 3, 2) AS third")
    ).repartition(9)
    top_df = get_top_n_per_group(input_df, ["third"], [desc("row_id")], 2, "place")
    top_ids = range(SKEWED_ROW_COUNT - 6, SKEWED_ROW_COUNT)
    assert_same_rows(
        top_df, zip(top_ids, [0, 1, None] * 2, [2, 2, 2, 1, 1, 1], strict=True)
    )


@pytest.mark.parametrize(
    ("min_baskets", "small_basket"), [(3, 256), (3, 4), (2, 1), (1, 6)]
)
def test_frequent_pairs_are_exact_for_any_basket_size(spark, min_baskets, small_basket):
    rng = random.Random(4)
    sizes = [40, 33, 25, 18, 9, *rng.choices(range(1, 6), k=60)]
    baskets = [sorted(rng.sample(range(40), size)) for size in sizes]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )

    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = create_literal_df(spark, rows, "basket int, item int")
    assert_same_rows(
        find_frequent_pairs(basket_items_df, min_baskets, small_basket),
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= min_baskets
        ],
    )


def test_hot_item_pairs_are_distributed_across_partitions(
    spark, no_broadcast, many_tasks, set_conf, monkeypatch
):
    set_conf("spark.sql.adaptive.skewJoin.enabled", False)
    num_pairs, max_hot_counts = 12_000, []

    def attach_spy(*args, **kwargs):
        joined_df = attach(*args, **kwargs)
        if "item_a" in joined_df.columns:
            by_task = joined_df.withColumn("task", spark_partition_id()).groupBy("task")
            max_hot_counts.append(
                max(n for _, n in by_task.agg(expr("count_if(item_a = 0)")).collect())
            )
        return joined_df

    monkeypatch.setattr("tillhouse.operators.pairs.attach", attach_spy)
    small_baskets_df = spark.range(2 * num_pairs).selectExpr(
        "id AS basket", "explode(array(0, id div 2 + 1)) AS item"
    )
    large_basket_df = spark.range(300).selectExpr("-1 AS basket", "id AS item")
    pairs_df = find_frequent_pairs(
        small_baskets_df.union(large_basket_df), min_baskets=2
    )
    counts_by_support = to_dict_by_key(
        pairs_df.groupBy("baskets").count(), "baskets", "count"
    )
    assert counts_by_support == {3: 299, 2: num_pairs - 299}
    assert len(max_hot_counts) == 3 and max(max_hot_counts) < num_pairs / 3


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1_000, node) for node in range(1_001, 1_400)]
    cycle = [(2_000, 2_001), (2_001, 2_002), (2_002, 2_000), (2_001, 2_000)]
    isolated = [(3_000, 3_000), (3_001, None)]
    edges_df = create_literal_df(spark, chain + star + cycle + isolated, "a int, b int")
    nodes_by_component = {}
    for node, component in to_dict_by_key(
        connected_components(edges_df), "id", "component"
    ).items():
        nodes_by_component.setdefault(component, set()).add(node)
    expected = [set(range(301)), set(range(1_000, 1_400)), {2_000, 2_001, 2_002}]
    assert sorted(nodes_by_component.values(), key=min) == expected


def test_subtotals_match_cube_with_distinct_counts(skewed):
    df = skewed.selectExpr(
        "nullif(row_id % 4, 0) AS a", "row_id % 5 AS b", "row_id", "key"
    )
    agg_exprs = grouping_id().alias("level"), F.sum("row_id"), count_distinct("key")
    cube_df = df.cube("a", "b").agg(*agg_exprs)
    assert_same_rows(
        compute_subtotals(
            df, ["a", "b"], cube_levels(["a", "b"]), ["row_id"], {"keys": "key"}
        ),
        cube_df.select("level", *cube_df.drop("level").columns),
    )


def test_finds_frequent_values_in_high_cardinality_column(skewed):
    keys_df = skewed.selectExpr("string(if(row_id >= 59400, -1, key)) AS key")
    assert_same_rows(
        find_frequent_values(keys_df, 0.01), [("key", "0", 19_800), ("key", "-1", 600)]
    )


@pytest.mark.parametrize(
    ("right", "differing"),
    [
        ([("b", "b"), ("a", None), ("b", "b")], 0),
        ([(None, "a"), ("b", "b"), ("b", "b")], 2),
        ([("a", ""), ("b", "b"), ("b", "b")], 2),
        ([("a", None)], 2),
        ([], 3),
    ],
)
def test_compare_tables_detects_swapped_nulls_and_missing_duplicates(
    spark, right, differing
):
    left_df = create_literal_df(
        spark, [("a", None), ("b", "b"), ("b", "b")], "x string, y string"
    )
    comparison = compare_tables(
        left_df, create_literal_df(spark, right, left_df.schema)
    )
    assert comparison == (3, len(right), differing)


def test_diff_by_key_lists_changed_columns_in_schema_order(spark):
    schema = "id int, x string, y string"
    old_df = create_literal_df(
        spark, [(1, None, None), (2, None, "a"), (3, None, None)], schema
    )
    new_df = create_literal_df(
        spark, [(1, None, None), (2, "", "A"), (4, None, None)], schema
    )
    assert_same_rows(
        diff_by_key(old_df, new_df, "id"),
        [(2, "changed", "x,y"), (3, "removed", None), (4, "added", None)],
    )


def test_upsert_outcomes_classify_each_row(spark):
    schema = "id int, x string"
    base_df = create_literal_df(
        spark, [(1, "a"), (2, None), (3, "a"), (None, "a")], schema
    )
    delta_df = create_literal_df(spark, [(2, None), (4, None), (None, "A")], schema)
    result_df = add_upsert_outcomes(
        upsert(base_df, delta_df, ["id"]), base_df, delta_df, ["id"]
    )
    outcomes = to_dict_by_key(result_df, "id", "outcome")
    assert outcomes == {
        1: "kept",
        2: "unchanged",
        3: "kept",
        4: "inserted",
        None: "updated",
    }
