"""Comparing a DataFrame with expected rows, or with what DuckDB makes of an SQL statement."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """The answer is worked out in memory, as DuckDB would spill into the current folder."""
    with duckdb.connect(config={"temp_directory": ""}) as database:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            database.read_parquet(str(files)).create_view(path.stem)
        return database.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, source_dir: str) -> None:
    """Same column names, types and rows, in any order of rows."""
    actual = result.toArrow()
    expected = run_sql(sql, source_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_table_to_tuples(actual), _table_to_tuples(expected))


def assert_same_rows(actual, expected) -> None:
    """Doubles may differ in their last digits. Everything else, money included, has to be equal."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(actual, expected, strict=True):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def to_dict_by_key(rows: DataFrame, key: str, value: str) -> dict:
    """One column by another, whose values have to be unique."""
    pairs = rows.select(key, value).collect()
    assert len(dict(pairs)) == len(pairs), f"{key} is not unique"
    return dict(pairs)


def get_query_plan(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as printed:
        rows.explain("formatted")
    return printed.getvalue()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """The two engines label the time zone of a timestamp differently."""
    return [
        (column.name, str(column.type).partition("[us")[0]) for column in table.schema
    ]


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sorted_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
