"""Test approximate aggregations and sampling against exact results."""

import math

import numpy as np
import pytest

from tests.compare import assert_same_rows, run_sql
from tillhouse.models.live import LiveModels
from tillhouse.reports import products, queries
from tillhouse.sources.files import FileSource
from tillhouse.sqltext import expand_subqueries


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def source_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_exact_rows(sql: str, source_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(expand_subqueries(sql), source_dir).to_pylist()
    ]


def test_approx_distinct_counts_are_within_five_percent(spark, source_dir):
    sql = """
        SELECT year, quarter, month, count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM ecom_sales JOIN {dim_date} ON order_date = date_day
        GROUP BY ROLLUP (year, quarter, month) HAVING count(*) > 0
    """
    exact_counts = {row[:3]: row[3:] for row in get_exact_rows(sql, source_dir)}
    estimates = queries.approx_distinct_rollup(spark, source_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        period = row.year, row.quarter, row.month
        line_count, order_count, buyer_count = exact_counts[period]
        assert row.grain == ("month", "quarter", "year", "total")[period.count(None)]
        assert row.line_count == line_count
        assert abs(row.approx_orders - order_count) <= max(0.05 * order_count, 2)
        assert abs(row.approx_buyers - buyer_count) <= max(0.05 * buyer_count, 2)


def test_approx_quantiles_are_within_one_percent_rank_error(spark, source_dir):
    sql = """
        SELECT category, measure, list(value ORDER BY value)
        FROM (SELECT * REPLACE (unit_price::DOUBLE AS unit_price) FROM {int_sales_enriched})
        UNPIVOT (value FOR measure IN (unit_price, profit_margin))
        GROUP BY ALL
    """
    sorted_values_by_group = {
        row[:2]: row[2] for row in get_exact_rows(sql, source_dir)
    }
    estimates = queries.approx_price_quantiles(spark, source_dir).collect()
    assert len(estimates) == 5 * len(sorted_values_by_group)
    for category, measure, percentile, count, estimate in estimates:
        values = sorted_values_by_group[category, measure]
        min_rank = max(math.floor(count * (percentile - 1) / 100), 1)
        max_rank = min(math.ceil(count * (percentile + 1) / 100) + 1, count)
        assert count == len(values)
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_stratified_sample_has_expected_size_and_distribution(spark, source_dir):
    sql = """
        SELECT row_id, category, discount, profit_margin FROM {int_sales_enriched}
        WHERE discount IS NOT NULL AND profit_margin IS NOT NULL
    """
    eligible_rows = get_exact_rows(sql, source_dir)
    sampled_rows = queries.discount_margin_sample(spark, source_dir).collect()
    sampled_ids = {row.row_id for row in sampled_rows}
    assert_same_rows(
        sampled_rows, [row for row in eligible_rows if row[0] in sampled_ids]
    )
    for category in {row[1] for row in eligible_rows}:
        population, sample = (
            np.sort(
                [(row[0], *map(float, row[2:])) for row in rows if row[1] == category],
                axis=0,
            )
            for rows in (eligible_rows, sampled_rows)
        )
        assert len(sample) == min(len(population), 500)
        for population_col, sample_col in zip(population.T, sample.T, strict=True):
            population_cdf = np.searchsorted(
                population_col, population_col, "right"
            ) / len(population)
            sample_cdf = np.searchsorted(sample_col, population_col, "right") / len(
                sample
            )
            assert np.abs(population_cdf - sample_cdf).max() <= 0.12


def test_sample_depends_on_seed_but_not_on_partitioning(spark, small_dir):
    source = FileSource(spark, small_dir)

    def collect_sample(num_partitions: int, seed: int) -> set:
        tables = {
            name: source[name].repartition(num_partitions)
            for name in ("ecom_sales", "ecom_product")
        }
        return set(
            products.discount_margin_sample(LiveModels(tables), 20, seed).collect()
        )

    assert (
        collect_sample(1, seed=7)
        == collect_sample(5, seed=7)
        != collect_sample(1, seed=8)
    )
