from tests.compare import assert_same_rows, get_query_plan
from tillhouse.quality.checks import flag_orphans


def test_flags_orphans_against_large_dimension_without_shuffle(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", 5_000)
    lines_df = spark.range(3_003).selectExpr(
        "id AS row_id", "string(nullif(id, 0)) AS key"
    )
    parent_df = (
        spark.range(3_000).union(spark.range(7, 8)).selectExpr("string(id) AS id")
    )
    flagged_df, orphan_flags = flag_orphans(lines_df, {"key": parent_df})
    assert "hashpartitioning" not in get_query_plan(flagged_df)
    expected = [(row_id, row_id >= 3_000) for row_id in (*range(3_003), 7)]
    assert_same_rows(flagged_df.select("row_id", orphan_flags["key"]), expected)
