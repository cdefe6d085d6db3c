"""Test large-table code paths on small tables by lowering the size thresholds."""

from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    expr,
    input_file_name,
    lit,
    raise_error,
    spark_partition_id,
)
from pyspark.sql.classic.dataframe import DataFrame

from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    to_dict_by_key,
    get_query_plan,
)
from tillhouse.cli.commands import QUERIES
from tillhouse.models.live import load_live_models
from tillhouse.operators.diff import filter_to_differing_blocks
from tillhouse.operators.joins import estimate_hot_key_salts
from tillhouse.operators.keys import split_by_bloom_filter
from tillhouse.operators.merge import add_upsert_outcomes
from tillhouse.plans.refresh import compute_control_totals
from tillhouse.reports.restatements import reclassified_revenue
from tillhouse.sources.feed import split_into_batches
from tillhouse.sources.files import FileSource
from tillhouse.sqltext import statement
from tillhouse.storage.folder import Folder
from tillhouse.storage.ranges import RANGE_ROWS_SETTING
from tillhouse.storage.table import Table
from tillhouse.streaming.inbox import Inbox
from tillhouse.tasks import (
    OPEN_COST_SETTING,
    ADVISORY_PARTITION_SIZE_SETTING,
    INITIAL_PARTITIONS_SETTING,
    MAX_PARTITION_BYTES_SETTING,
    TASK_BYTES,
    limit_task_size,
    temporarily,
)


@pytest.fixture(autouse=True)
def low_limits(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", 1_000)
    set_conf(RANGE_ROWS_SETTING, 200)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(Folder(spark, tmp_path / "table"))


@pytest.fixture
def run(spark, small_dir, monkeypatch):
    """Return a function that checks a query against its reference SQL and captures write plans.

    The function returns two strings: all write plans, and those run with a task size limit.
    """
    plans = []
    size_limited_plans = []
    original_write = DataFrame.write.fget

    def write_spy(df: DataFrame):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        if (
            int(spark.conf.get(MAX_PARTITION_BYTES_SETTING, None) or TASK_BYTES + 1)
            <= TASK_BYTES
        ):
            size_limited_plans.append(plans[-1])
        return original_write(df)

    def run_and_verify(query_name: str) -> tuple[str, str]:
        assert_matches_sql(
            QUERIES[query_name](spark, small_dir), statement(query_name), small_dir
        )
        return "\n".join(plans), "\n".join(size_limited_plans)

    monkeypatch.setattr(DataFrame, "write", property(write_spy))
    return run_and_verify


@pytest.fixture
def unsized_plans(spark, monkeypatch) -> list[str]:
    """Capture write plans whose shuffle partition count does not scale with input size."""
    plans, original_write = [], DataFrame.write.fget

    def write_spy(df: DataFrame):
        if spark.conf.get(INITIAL_PARTITIONS_SETTING, None) is None:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(write_spy))
    return plans


def make_versioned_rows(ids_df, version: int):
    return ids_df.select(
        "id", (col("id") % 7).alias("day"), lit(version).alias("version")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS a", "string(nullif(id % 3, 0)) AS b"
    )
    keys_df = df.filter("a IS NULL OR a % 20 = 0")
    [(candidates_df, unmatched_df)] = split_by_bloom_filter(keys_df, df)
    assert keys_df.subtract(candidates_df).isEmpty()
    assert candidates_df.count() < 1_300
    assert_same_rows(candidates_df.union(unmatched_df), df)


def test_bloom_filter_is_skipped_when_key_types_differ(spark):
    [(candidates_df, _)] = split_by_bloom_filter(
        spark.range(9).selectExpr("int(id) AS id"), spark.range(5_000)
    )
    assert candidates_df.count() == 5_000


def test_block_diff_prunes_most_rows_when_differences_are_sparse(spark):
    df = make_versioned_rows(spark.range(20_000), 1)
    left_df, right_df = filter_to_differing_blocks(
        df, df.filter("id % 500 > 0"), "id", df.columns
    )
    assert left_df.count() < 2_000
    assert_same_rows(left_df.subtract(right_df), df.filter("id % 500 = 0"))
    assert right_df.subtract(left_df).isEmpty()


@pytest.mark.parametrize("version_order", [(), ("version",)])
def test_upsert_across_all_files_merges_only_affected_rows(spark, table, version_order):
    base_df = make_versioned_rows(spark.range(2_000), 1)
    delta_df = make_versioned_rows(spark.range(0, 2_100, 50), 2)
    deleted_keys_df = spark.range(1, 2_000, 400)
    table.upsert(base_df, ["id"], sorted_by=["day"])
    base_version = table.version()
    table.upsert(
        delta_df, ["id"], version_order, removed=deleted_keys_df, sorted_by=["day"]
    )
    expected_df = base_df.filter("id % 50 > 0 AND id % 400 <> 1").union(delta_df)
    assert_same_rows(table.read(), expected_df)

    removed_df, added_df = table.changes(base_version, table.version())
    assert removed_df.count() < 200
    assert_same_rows(base_df.exceptAll(removed_df).union(added_df), expected_df)
    assert not any(
        stale in path
        for stale in table.superseded()
        for path in removed_df.inputFiles()
    )
    file_days = table.read().select(input_file_name(), "day").collect()
    assert all(a <= b for a, b in zip(file_days, file_days[1:]) if a[0] == b[0])

    table.upsert(delta_df, ["id"], version_order)
    removed_df, added_df = table.changes(base_version, table.version())
    assert_same_rows(base_df.exceptAll(removed_df).union(added_df), expected_df)


def test_overlapping_config_overrides_restore_original_settings(spark):
    first = temporarily(spark, {OPEN_COST_SETTING: 1})
    second = temporarily(spark, {OPEN_COST_SETTING: 2})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(OPEN_COST_SETTING) == "2"
    assert spark.conf.get(OPEN_COST_SETTING, None) is None


def test_shuffle_partitions_scale_with_input_size(spark, table, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    table.replace(spark.range(2_000).selectExpr("xxhash64(id) AS id"))
    with limit_task_size(table.read(), task_bytes=2_000):
        assert table.read().distinct().rdd.getNumPartitions() > 8


@pytest.mark.parametrize("in_key_order", [True, False])
def test_initial_load_shuffles_only_unordered_keys(
    spark, table, written_plans, in_key_order
):
    ids_df = spark.range(2_000).selectExpr(
        "id" if in_key_order else "id * 761 % 2000 AS id"
    )
    table.upsert(make_versioned_rows(ids_df, 1), ["id"], sorted_by=["day"])
    assert ("Exchange" not in written_plans[0]) == in_key_order
    initial_files = table.version().files.keys()
    table.upsert(make_versioned_rows(spark.range(10, 60), 2), ["id"])
    assert len(initial_files - table.version().files.keys()) == 1


def test_incremental_customer_totals_prefilter_unaffected_customers(run):
    plans, _ = run("customer_summary_incremental")
    assert "xxhash64(customer_id" in plans


def test_daily_refresh_does_not_range_partition_lines(run):
    plans, _ = run("daily_refresh")
    assert "rangepartitioning(row_id" not in plans


def test_resumed_refresh_does_not_range_partition_lines(run):
    plans, _ = run("daily_refresh_resume")
    assert "rangepartitioning(row_id" not in plans


def test_upsert_outcomes_join_only_bloom_filter_candidates(spark, small_dir):
    result_df = QUERIES["merge_upsert"](spark, small_dir)
    assert "_digest" in get_query_plan(result_df)
    assert_matches_sql(result_df, statement("merge_upsert"), small_dir)


def test_full_rows_are_grouped_only_for_duplicate_keys(run):
    _, size_limited_plans = run("duplicate_keys")
    assert "LeftSemi" in size_limited_plans


def test_restarted_load_sorts_with_task_size_limit(run):
    plans, size_limited_plans = run("incremental_load_restart")
    assert size_limited_plans.count("Sort [") == plans.count("Sort [") > 0


def test_product_pairs_are_counted_with_task_size_limit(run):
    plans, size_limited_plans = run("products_bought_together")
    assert size_limited_plans == plans


def test_control_totals_do_not_shuffle_by_product(spark, small_dir):
    totals_df = compute_control_totals(load_live_models(spark, small_dir))
    shuffles = [
        node
        for node in get_query_plan(totals_df).splitlines()
        if "hashpartitioning" in node
    ]
    assert len(shuffles) == 1 and "category" in shuffles[0]
    assert_matches_sql(totals_df, statement("daily_refresh"), small_dir)


def get_dictionary_encoded_columns(df) -> set[str]:
    row_groups = [
        pq.read_metadata(urlparse(file).path).row_group(0) for file in df.inputFiles()
    ]
    chunks = [
        group.column(index)
        for group in row_groups
        for index in range(group.num_columns)
    ]
    return {chunk.path_in_schema for chunk in chunks if chunk.has_dictionary_page}


def test_table_dictionary_encodes_low_cardinality_columns_but_not_keys(
    spark, small_dir, table
):
    sales_df = FileSource(spark, small_dir)["ecom_sales"]
    table.replace(sales_df)
    assert get_dictionary_encoded_columns(table.read()) == {
        "order_date",
        "segment",
        "quantity",
    }
    assert_same_rows(table.read(), sales_df)


def test_upsert_outcomes_read_only_key_columns_of_delta(spark):
    base_df = make_versioned_rows(spark.range(2_000), 1)
    delta_df = make_versioned_rows(spark.range(0, 2_000, 100), 1).union(
        make_versioned_rows(spark.range(1, 2_300, 100), 2)
    )
    merged_df = base_df.filter("id % 100 > 1").union(delta_df)
    keys_only_df = delta_df.withColumn(
        "version", raise_error(lit("was read")).cast("int")
    )
    counts_df = (
        add_upsert_outcomes(merged_df, base_df, keys_only_df, ["id"])
        .groupBy("outcome")
        .count()
    )
    expected = {"kept": 1_960, "unchanged": 20, "updated": 20, "inserted": 3}
    assert to_dict_by_key(counts_df, "outcome", "count") == expected


def test_large_micro_batch_is_split_into_small_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillhouse.tasks.TASK_BYTES", 1 << 20)
    df = spark.range(0, 240, 1, 24)
    source = Inbox(str(tmp_path / "inbox"))
    partition_ids = []
    df.write.parquet(source.path)

    def process_batch(batch_df, _batch_id: int) -> None:
        partition_ids.extend(
            pid for (pid,) in batch_df.select(spark_partition_id()).collect()
        )

    source.drain(
        source.stream(spark, df.schema),
        process_batch,
        Folder(spark, tmp_path / "progress"),
    )
    assert len(partition_ids) == 240 and len(set(partition_ids)) == 24


def test_reclassified_revenue_excludes_category_from_row_id_shuffles(
    spark, written_plans
):
    before_df = spark.range(6).selectExpr(
        *(
            "id AS row_id",
            "DATE '2020-05-01' AS order_date",
            "id AS net_sales",
            "1 AS profit",
        ),
        *("string(NULL) AS market", "'Audio' AS category"),
    )
    after_df = before_df.withColumn("category", expr("if(row_id < 2, NULL, category)"))
    expected = [
        (2020, None, None, "Audio", None, 2, 1, 2, True),
        (2020, None, None, "Audio", "Audio", 4, 14, 4, False),
    ]
    assert_same_rows(reclassified_revenue(before_df, after_df), expected)
    nodes = written_plans[-1].splitlines()
    shuffle_inputs = [
        child for node, child in pairwise(nodes) if "hashpartitioning(row_id" in node
    ]
    assert len(shuffle_inputs) == 2 and not any(
        "category" in node for node in shuffle_inputs
    )


def test_affected_file_lookup_scales_shuffle_partitions(spark, table, monkeypatch):
    initial_partitions_set = []
    original_collect = DataFrame.collect

    def collect_spy(df: DataFrame) -> list:
        if df.columns == ["_file"]:
            initial_partitions_set.append(
                spark.conf.get(INITIAL_PARTITIONS_SETTING, None) is not None
            )
        return original_collect(df)

    table.upsert(make_versioned_rows(spark.range(2_000), 1), ["id"])
    monkeypatch.setattr(DataFrame, "collect", collect_spy)
    table.upsert(make_versioned_rows(spark.range(0, 2_000, 500), 2), ["id"])
    assert initial_partitions_set == [True]


def test_batches_do_not_dictionary_encode_keys_or_amounts(spark, small_dir):
    first_batch_df = split_into_batches(
        FileSource(spark, small_dir)["ecom_sales_feed"]
    )[1]
    assert get_dictionary_encoded_columns(first_batch_df) <= {
        "order_date",
        "segment",
        "quantity",
    }


def test_hot_key_is_salted_once_it_exceeds_partition_size(spark):
    items_df = spark.range(400_000).selectExpr("if(id % 50 = 0, -1, id) AS item")
    assert estimate_hot_key_salts(items_df, "item") == {}
    with temporarily(spark, {INITIAL_PARTITIONS_SETTING: 200}):
        assert estimate_hot_key_salts(items_df, "item").keys() == {-1}


def test_product_pair_joins_do_not_use_fixed_partition_count(
    spark, small_dir, no_broadcast
):
    pairs_df = QUERIES["products_bought_together"](spark, small_dir)
    assert "Exchange" not in get_query_plan(pairs_df)
    assert_matches_sql(pairs_df, statement("products_bought_together"), small_dir)


def test_upsert_key_joins_use_smaller_advisory_partition_size(
    spark, table, monkeypatch
):
    sizes = {}
    original_collect = DataFrame.collect
    original_write = DataFrame.write.fget

    def make_spy(action):
        def spy(df: DataFrame):
            if "_other_id" in get_query_plan(df):
                sizes[action] = int(spark.conf.get(ADVISORY_PARTITION_SIZE_SETTING))
            return action(df)

        return spy

    table.upsert(make_versioned_rows(spark.range(2_000), 1), ["id"])
    delta_df = make_versioned_rows(spark.range(0, 2_500, 500), 2)
    monkeypatch.setattr(DataFrame, "collect", make_spy(original_collect))
    monkeypatch.setattr(DataFrame, "write", property(make_spy(original_write)))
    table.upsert(delta_df, ["id"])
    assert sizes == {original_collect: TASK_BYTES // 8, original_write: TASK_BYTES // 8}
    assert_same_rows(
        table.read(),
        make_versioned_rows(spark.range(2_000), 1)
        .filter("id % 500 > 0")
        .union(delta_df),
    )


def test_batch_deduplication_sorts_by_batch_number_first(
    spark, small_dir, written_plans
):
    split_into_batches(FileSource(spark, small_dir)["ecom_sales_feed"])
    [plan] = written_plans
    assert plan.count("Sort [batch_no") == plan.count("Sort [") > 0
