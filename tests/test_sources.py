import uuid
from datetime import date

import pytest

from tests.compare import assert_same_rows, to_dict_by_key
from tests.samples import (
    generate_dirty_tables,
    make_feed_row,
    create_table_df,
    line,
    make_product,
    create_sales_df,
)
from tillhouse.sources.feed import split_into_batches, get_current_lines
from tillhouse.sources.files import FORMAT_OPTIONS, FileSource


@pytest.fixture
def database(spark):
    """Return a factory for single-table, in-memory Derby databases. No network port is opened."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )

    def create_database(table_name: str, df) -> str:
        url = f"jdbc:derby:memory:shop{uuid.uuid4().hex};create=true"
        string_columns = [
            name for name, data_type in df.dtypes if data_type == "string"
        ]
        column_types = ", ".join(f"{name} VARCHAR(100)" for name in string_columns)
        uppercase_df = df.toDF(*map(str.upper, df.columns))
        uppercase_df.write.option("createTableColumnTypes", column_types.upper()).jdbc(
            url, table_name
        )
        return url

    return create_database


def count_rows_per_partition(df) -> list[int]:
    counts_df = (
        df.selectExpr("spark_partition_id() AS reader").groupBy("reader").count()
    )
    return list(to_dict_by_key(counts_df, "reader", "count").values())


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_round_trip_preserves_nulls_whitespace_quotes_and_decimals(
    spark, tmp_path, file_format
):
    tables = generate_dirty_tables(seed=2, lines=60)
    tables["ecom_product"].append(make_product("P9", product='Pot, 12"\\\nblue '))
    for name in ("ecom_sales", "ecom_product"):
        df = create_table_df(spark, name, tables[name])
        path = str(tmp_path / f"{name}.{file_format}")
        df.write.options(**FORMAT_OPTIONS[file_format]).save(path, file_format)
        assert_same_rows(
            FileSource(spark, tmp_path, file_format, multiline=[name])[name], df
        )


def test_rejects_malformed_extract(spark, tmp_path):
    # Synthetic extract whose second record is truncated.
    (tmp_path / "ecom_product.json").write_text('{"product_code": "P1"}\n{"product_co')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        FileSource(spark, tmp_path, "json")["ecom_product"].collect()


def test_large_csv_file_is_split_into_multiple_partitions(spark, tmp_path, set_conf):
    sales_df = create_sales_df(spark, *map(line, range(500)))
    sales_df.coalesce(1).write.options(**FORMAT_OPTIONS["csv"]).csv(
        str(tmp_path / "ecom_sales.csv")
    )
    set_conf("spark.sql.files.maxPartitionBytes", 8000)
    loaded_df = FileSource(spark, tmp_path, "csv")["ecom_sales"]
    assert len(count_rows_per_partition(loaded_df)) >= 3
    assert_same_rows(loaded_df, sales_df)


def test_later_batch_takes_precedence_despite_earlier_timestamp(spark):
    rows = [
        make_feed_row(2, 1, hour=5_000, quantity=5),
        make_feed_row(2, 2, quantity=None),
    ] * 2
    current_df = get_current_lines(
        create_sales_df(spark, line(1), line(2)),
        create_table_df(spark, "ecom_sales_feed", rows),
    )
    assert to_dict_by_key(current_df, "row_id", "quantity") == {1: 1, 2: None}


def test_batches_are_sorted_numerically_and_deduplicated(spark):
    rows = [
        make_feed_row(1, 10, quantity=7),
        make_feed_row(1, 9, 2, quantity=3),
        make_feed_row(1, 9, 1),
    ]
    batches = split_into_batches(create_table_df(spark, "ecom_sales_feed", rows))
    quantities = [
        (batch_id, to_dict_by_key(batch_df, "row_id", "quantity"))
        for batch_id, batch_df in batches.items()
    ]
    assert quantities == [(9, {1: 3}), (10, {1: 7})]
