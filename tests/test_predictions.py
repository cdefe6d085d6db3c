"""Evaluate the fitted models on a holdout year."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.compare import assert_matches_sql, to_dict_by_key
from tests.samples import line
from tillhouse.models.live import LiveModels
from tillhouse.predictions import forecast, margins, queries, repeat
from tillhouse.reports.queries import revenue_growth
from tillhouse.sources.files import FileSource
from tillhouse.sources.schemas import RAW_TABLES
from tillhouse.sqltext import expand_subqueries

CUTOFF = date(2023, 1, 1)

# Expected output rows for each model, excluding the last column, which holds the prediction.
GROUND_TRUTH_SQL = {
    queries.loss_line_classifier: """
        SELECT row_id, profit <= 0 AS is_loss FROM ecom_sales
        WHERE year(order_date) >= 2023 AND profit IS NOT NULL
    """,
    queries.repeat_purchase_model: """
        SELECT customer_id, bool_or(year(order_date) = 2023) AS bought_again FROM ecom_sales
        WHERE customer_id IS NOT NULL GROUP BY ALL HAVING year(min(order_date)) < 2023
    """,
    queries.revenue_forecast: """
        SELECT market, month_start,
               ifnull(sum(net_sales) FILTER (date_trunc('month', order_date) = month_start), 0)
                   ::DECIMAL(34, 4) AS actual_net_sales
        FROM (SELECT *, make_date(2023, unnest(range(1, 13)), 1) AS month_start
              FROM {int_sales_enriched})
        GROUP BY market, month_start HAVING year(min(order_date)) < 2023
    """,
}


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def test_loss_classifier_meets_auc_and_calibration_thresholds(spark, medium_dir):
    scored_pdf = queries.loss_line_classifier(spark, medium_dir).toPandas()
    assert compute_roc_auc(scored_pdf.is_loss, scored_pdf.loss_probability) >= 0.85
    assert scored_pdf.loss_probability.mean() == pytest.approx(
        scored_pdf.is_loss.mean(), abs=0.05
    )


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(spark, medium_dir):
    scored_pdf = queries.repeat_purchase_model(spark, medium_dir).toPandas()
    assert (
        compute_roc_auc(scored_pdf.bought_again, scored_pdf.return_probability) >= 0.75
    )
    assert scored_pdf.return_probability.mean() == pytest.approx(
        scored_pdf.bought_again.mean(), abs=0.1
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    monthly_sales = {
        row[:2]: row.net_sales for row in revenue_growth(spark, source_dir).collect()
    }
    forecast_error = naive_error = 0
    for market, month, actual, predicted in queries.revenue_forecast(
        spark, source_dir
    ).collect():
        forecast_error += abs(float(actual) - predicted)
        naive_error += abs(actual - monthly_sales[market, month.replace(year=2022)])
    assert forecast_error < naive_error


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", GROUND_TRUTH_SQL)
def test_every_row_has_correct_label_and_finite_prediction(
    spark, request, query, tables
):
    source_dir = request.getfixturevalue(tables)
    result_df = query(spark, source_dir)
    assert_matches_sql(
        result_df.drop(result_df.columns[-1]),
        expand_subqueries(GROUND_TRUTH_SQL[query]),
        source_dir,
    )
    assert all(math.isfinite(row[-1]) for row in result_df.collect())


@pytest.mark.parametrize(
    ("model", "column", "altered"),
    [
        (margins.loss_line_classifier, "profit", "-profit"),
        (repeat.repeat_purchase_model, "customer_id", "NULL"),
        (forecast.revenue_forecast, "sales", "-sales"),
    ],
)
def test_labels_after_cutoff_do_not_leak_into_predictions(
    spark, small_dir, model, column, altered
):
    tables = {name: FileSource(spark, small_dir)[name] for name in RAW_TABLES}
    altered_col = expr(f"if(order_date >= DATE '{CUTOFF}', {altered}, {column})")
    altered_tables = {
        **tables,
        "ecom_sales": tables["ecom_sales"].withColumn(column, altered_col),
    }
    original_predictions, altered_predictions = (
        sorted(row[-1] for row in model(LiveModels(source), CUTOFF).collect())
        for source in (tables, altered_tables)
    )
    np.testing.assert_allclose(altered_predictions, original_predictions, atol=1e-6)


@pytest.mark.parametrize("levels", [(4, 6, 9, 13.5), (10, 30, 90, 270), (64, 16, 4, 1)])
def test_forecast_is_exact_for_constant_seasonality_and_growth(source_of, levels):
    lines = [
        line(
            year * 12 + month, order_date=date(year, month, 1), sales=str(month * level)
        )
        for year, level in zip((2020, 2021, 2022), levels)
        for month in range(1, 13)
    ]
    result_df = forecast.revenue_forecast(
        LiveModels(source_of(ecom_sales=lines)), CUTOFF
    )
    expected = {date(2023, month, 1): month * levels[-1] for month in range(1, 13)}
    assert to_dict_by_key(
        result_df, "month_start", "forecast_net_sales"
    ) == pytest.approx(expected)


def test_forecast_dampens_growth_estimated_from_single_month(source_of):
    lines = [
        line(month, order_date=date(2022, month, 1), sales="4096")
        for month in range(1, 13)
    ]
    marts = LiveModels(
        source_of(ecom_sales=[*lines, line(0, order_date="2021-12-31", sales="1")])
    )
    forecasts = to_dict_by_key(
        forecast.revenue_forecast(marts, CUTOFF), "month_start", "forecast_net_sales"
    )
    assert list(forecasts.values()) == pytest.approx([2 * 4096] * 12)


def test_regression_finds_break_even_discount(source_of):
    lines = [line(1, profit="4.00"), line(2, discount="0.20", profit="2.00")]
    fit = margins.discount_margin_regression(
        LiveModels(source_of(ecom_sales=lines))
    ).first()
    assert fit[2:] == pytest.approx((-1.0, 0.4, -1.0, 0.4))


def test_constant_margin_gives_zero_slope_and_null_break_even(source_of):
    lines = [line(1, sales="0.30", profit="0.03"), line(2, discount="0.20")]
    fit = margins.discount_margin_regression(
        LiveModels(source_of(ecom_sales=lines))
    ).first()
    assert (fit.slope, fit.correlation, fit.break_even_discount) == (0.0, None, None)
