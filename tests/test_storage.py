from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import current_timestamp, input_file_name, lit, xxhash64

from tests.compare import assert_same_rows, to_dict_by_key
from tests.faults import INJECTED_ERROR_MESSAGE, with_failing_column
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.merge import ColumnTypeError
from tillhouse.storage.folder import Folder, RecordExistsError, RecordLog
from tillhouse.storage.ranges import RANGE_ROWS_SETTING
from tillhouse.storage.scratch import materialize, create_scratch_folder
from tillhouse.storage.table import MAX_SMALL_FILES, MissingTableError, Table


@pytest.fixture
def table(spark, tmp_path, set_conf) -> Table:
    set_conf(RANGE_ROWS_SETTING, 100)
    return Table(Folder(spark, tmp_path / "table"))


def create_labelled_df(spark, start: int, stop: int, label: str | None):
    return spark.range(start, stop).withColumn("label", lit(label).cast("string"))


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()


def test_reads_have_snapshot_isolation(spark, table):
    table.replace(create_labelled_df(spark, 0, 2, "old"))
    snapshot_df = table.read()
    table.replace(create_labelled_df(spark, 1, 2, "new"))
    assert_same_rows(snapshot_df, [(0, "old"), (1, "old")])
    assert_same_rows(table.read(), [(1, "new")])


@pytest.mark.parametrize(
    "write", [Table.replace, Table.append, lambda table, df: table.upsert(df, ["id"])]
)
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.upsert(create_labelled_df(spark, 0, 2, "old"), ["id"])
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        write(
            table, with_failing_column(create_labelled_df(spark, 1, 3, "new"), "label")
        )
    assert_same_rows(table.read(), [(0, "old"), (1, "old")])


def test_only_first_concurrent_writer_to_finish_commits(spark, table):
    def commit_concurrent_write(_written_df) -> None:
        table.replace(create_labelled_df(spark, 0, 1, "faster"))

    with pytest.raises(RecordExistsError):
        table.replace(
            create_labelled_df(spark, 0, 1, "slower"), verify=commit_concurrent_write
        )
    assert_same_rows(table.read(), [(0, "faster")])


def count_rewritten_files(table, base_version) -> int:
    return len(base_version.files.keys() - table.version().files.keys())


def test_upsert_rewrites_only_affected_key_ranges(spark, table):
    table.upsert(create_labelled_df(spark, 0, 1000, "old"), ["id"])
    base_version = table.version()
    table.upsert(create_labelled_df(spark, 990, 1010, None), ["id"])
    removed_df, added_df = table.changes(base_version, table.version())
    assert removed_df.count() <= 200
    assert added_df.count() == removed_df.count() + 10
    label_counts = to_dict_by_key(
        table.read().groupBy("label").count(), "label", "count"
    )
    assert label_counts == {"old": 990, None: 20}


def test_replayed_upserts_and_table_growth_do_not_rewrite_other_ranges(spark, table):
    table.upsert(create_labelled_df(spark, 0, 300, "old"), ["id"])
    base_version = table.version()
    for stop in (600, 600, 600, 600, 1500):
        table.upsert(create_labelled_df(spark, 290, stop, "new"), ["id"])
    assert count_rewritten_files(table, base_version) == 1
    rows_per_file = table.read().groupBy(input_file_name()).count().collect()
    assert max(row_count for _, row_count in rows_per_file) <= 200
    label_counts = to_dict_by_key(
        table.read().groupBy("label").count(), "label", "count"
    )
    assert label_counts == {"old": 290, "new": 1210}


def test_outlier_keys_do_not_force_full_rewrite_on_upsert(spark, table):
    outliers_df = create_labelled_df(spark, 0, 10, "old").withColumn(
        "id", xxhash64("id")
    )
    table.replace(
        create_labelled_df(spark, 0, 500, "old").union(outliers_df).repartition(5)
    )
    base_version = table.version()
    table.upsert(create_labelled_df(spark, 250, 251, "new"), ["id"])
    assert count_rewritten_files(table, base_version) == 1


def test_single_upsert_can_delete_and_reinsert_keys(spark, table):
    table.upsert(create_labelled_df(spark, 0, 300, "old"), ["id"])
    base_version = table.version()
    table.upsert(create_labelled_df(spark, 1, 2, "new"), ["id"], removed=spark.range(3))
    assert_same_rows(table.read().filter("id < 4"), [(1, "new"), (3, "old")])
    assert count_rewritten_files(table, base_version) == 1


def test_append_compacts_small_files_without_rewriting_full_files(spark, table):
    table.append(create_labelled_df(spark, 0, 100, "old").coalesce(1))
    base_version = table.version()
    for start in range(100, 120):
        table.append(create_labelled_df(spark, start, start + 1, "new").coalesce(1))
        assert len(table.version().files) <= MAX_SMALL_FILES + 1
    assert count_rewritten_files(table, base_version) == 0
    assert_same_rows(table.read().select("id"), spark.range(120))


def test_upsert_supports_composite_keys_with_strings_and_nulls(spark, table):
    schema = "shop string, item int, stock int"
    table.replace(
        create_literal_df(spark, [("a", 1, 5), ("a", 2, 5), (None, None, 5)], schema)
    )
    updates_df = create_literal_df(
        spark, [("a", 2, None), ("A", 2, 7), (None, None, 8)], schema
    )
    for _ in range(2):
        table.upsert(updates_df, ["shop", "item"])
        assert_same_rows(table.read(), [("a", 1, 5), *updates_df.collect()])


def test_upsert_with_version_column_ignores_stale_rows(spark, table):
    schema = "id int, version int"
    table.upsert(
        create_literal_df(spark, [(1, 5), (1, 4), (2, None)], schema),
        ["id"],
        ["version"],
    )
    assert_same_rows(table.read(), [(1, 5), (2, None)])
    table.upsert(
        create_literal_df(spark, [(1, 3), (2, 1), (2, 1)], schema), ["id"], ["version"]
    )
    assert_same_rows(table.read(), [(1, 5), (2, 1)])


def test_added_column_reads_as_null_in_untouched_ranges(spark, table):
    table.upsert(create_labelled_df(spark, -50, 150, "old"), ["id"])
    table.upsert(spark.range(99, 100).withColumn("size", lit(3)), ["id"])
    assert_same_rows(
        table.read().filter("id IN (0, 99)"), [(0, "old", None), (99, None, 3)]
    )


def test_upsert_rejects_column_type_change(spark, table):
    table.upsert(create_labelled_df(spark, 0, 2, "old"), ["id"])
    with pytest.raises(ColumnTypeError, match="label"):
        table.upsert(spark.range(1).withColumn("label", lit(3)), ["id"])


def test_superseded_folders_are_listed_but_not_deleted(spark, table):
    for label in "abc":
        table.replace(create_labelled_df(spark, 0, 1, label))
    (oldest_path,) = table.superseded(keep_versions=2)
    assert_same_rows(spark.read.parquet(oldest_path), [(0, "a")])


def test_superseded_excludes_files_still_in_use(spark, table):
    table.upsert(create_labelled_df(spark, 0, 300, "old"), ["id"])
    table.upsert(create_labelled_df(spark, 0, 1, "new"), ["id"])
    (superseded_path,) = table.superseded(keep_versions=1)
    assert not any(superseded_path in path for path in table.read().inputFiles())


def test_record_log_finds_last_record_at_every_length(spark, tmp_path):
    log = RecordLog(Folder(spark, tmp_path))
    for number in range(1, 19):
        assert log.last_number() == number - 1
        log.write(number, {"text": f"é{number}"})
    assert log.read(17) == {"text": "é17"}


def test_materialized_df_is_not_recomputed(spark):
    materialized_df = materialize(
        spark.range(3).select(current_timestamp().alias("at")), "moments"
    )
    assert materialized_df.collect() == materialized_df.collect()


def test_scratch_folder_is_under_checkpoint_dir(spark, tmp_path):
    mock_spark = MagicMock(_jvm=spark._jvm, _jsc=spark._jsc)
    mock_spark.conf.get = {"spark.checkpoint.dir": str(tmp_path)}.get
    assert create_scratch_folder(mock_spark, "work").path.startswith(
        f"{tmp_path}/work-"
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "work")
