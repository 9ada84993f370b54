"""Tests for sketches, sampling, prediction intervals, segmentation and shock probabilities."""

import csv
import math
import os
from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from staplewatch.operators import (
    forecast_accuracy,
    forecasting,
    profiling,
    segmentation,
    shock_model,
)
from staplewatch.operators.sampling import stratified_sample
from staplewatch.plans import alerts, audits, inputs, inputs_sql, trends
from staplewatch.sources.tables import read_table
from staplewatch.sources.warehouse import Warehouse
from tests.brute_force import group_by_prefix, long_series
from tests.support import add_months, assert_same_rows, collect_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def large_dir() -> str:
    """Return the path to a dataset with enough held-out rows to evaluate accuracy."""
    return str(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01"))
    )


def test_approx_distinct_counts_are_accurate_and_ignore_duplicates_and_order(
    spark, large_dir
):
    sql = """
        SELECT commodity, year(date), count(*), count(DISTINCT market_id),
               count(DISTINCT (admin1, market, commodity, date, pricetype))
        FROM prices WHERE commodity NOTNULL AND date NOTNULL
        GROUP BY CUBE (commodity, year(date))"""
    exact_counts = {row[:3]: row[3:] for row in fetch_sql_rows(sql, large_dir)}
    estimates = collect_rows(audits.approx_coverage(spark, large_dir))
    assert {row[:3] for row in estimates} == set(exact_counts)
    for row in estimates:
        assert row[3:] == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=2)
    prices_df = read_table(spark, large_dir, "prices")
    coverage_df = profiling.approx_coverage(prices_df.union(prices_df).repartition(5))
    assert_same_rows(
        coverage_df.drop("n_quotes"), [row[:2] + row[3:] for row in estimates]
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = f"""
        SELECT commodity, month, price_per_kg FROM ({inputs_sql.USABLE_QUOTES})
        WHERE commodity NOTNULL AND month NOTNULL"""
    groups = group_by_prefix(fetch_sql_rows(sql, data_dir), 2)
    estimates = collect_rows(audits.approx_price_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(rows) for key, rows in groups.items()
    }
    for commodity, month, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            ranks = [
                n
                for n, (price,) in enumerate(groups[commodity, month], 1)
                if price == value
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )


def test_sample_contains_source_quotes_for_every_commodity(spark, data_dir, tmp_path):
    def count_quotes(rows) -> Counter:
        return Counter(repr(row[:16]) for row in rows)

    quotes = fetch_sql_rows("FROM prices", data_dir)
    stratum_sizes = Counter(row[8] for row in quotes)
    sample = collect_rows(
        audits.spot_check_sample(spark, data_dir, str(tmp_path / "sample"))
    )
    assert count_quotes(sample) <= count_quotes(quotes)
    expected_draws = [
        (name, n + 1, size)
        for name, size in stratum_sizes.items()
        for n in range(min(size, 30))
    ]
    assert_same_rows([(row[8], *row[16:]) for row in sample], expected_draws)
    csv_rows = [
        row
        for file in (tmp_path / "sample").glob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines(keepends=True))
    ]
    assert Counter(row["market"] for row in csv_rows) == Counter(
        row[3] or "" for row in sample
    )


def test_sample_depends_on_seed_but_not_row_order(spark, odd_dir):
    prices_df = read_table(spark, odd_dir, "prices")
    sample_df = stratified_sample(prices_df)
    assert_same_rows(
        stratified_sample(prices_df.orderBy("price").repartition(3)), sample_df
    )
    assert not stratified_sample(prices_df, seed=1).exceptAll(sample_df).isEmpty()


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(60_000).selectExpr(
        "id % 200 AS commodity", "if(id < 20000, -1, id) AS value"
    )
    sample = [row.value for row in stratified_sample(df).collect()]
    assert len(sample) == 6000
    assert sample.count(-1) / 6000 == pytest.approx(1 / 3, abs=0.03)
    assert sum(value >= 40_000 for value in sample) / 6000 == pytest.approx(
        1 / 3, abs=0.03
    )


def test_prediction_intervals_contain_forecast_and_never_narrow(spark, odd_dir):
    intervals_df = forecast_accuracy.forecast_with_intervals(
        inputs.series_features(spark, odd_dir)
    )
    for steps in group_by_prefix(collect_rows(intervals_df), 2).values():
        assert all(
            -math.inf < low <= forecast <= high < math.inf
            for *_, forecast, low, high in steps
        )
        widths = [high - low for *_, low, high in steps]
        assert widths == sorted(widths)


def test_prediction_intervals_cover_held_out_prices(spark, large_dir):
    actuals = {
        row[:3]: row[3] for row in fetch_sql_rows(inputs_sql.DATED_SERIES, large_dir)
    }
    cutoff = add_months(max(month for *_, month in actuals), -3)
    train_df = inputs.prices_monthly(spark, large_dir).filter(F.col("month") <= cutoff)
    intervals_df = forecast_accuracy.forecast_with_intervals(
        forecasting.forecast_features(train_df)
    )
    is_covered = [
        low <= actuals[region, commodity, month] <= high
        for region, commodity, _, month, _, low, high in collect_rows(intervals_df)
        if (region, commodity, month) in actuals
    ]
    assert len(is_covered) >= 500
    assert 0.7 <= np.mean(is_covered) <= 0.9


def test_segments_are_compact_converged_and_ordered_by_volatility(
    spark, data_dir, tmp_path
):
    rows = collect_rows(trends.series_segmentation(spark, data_dir, tmp_path))
    log_returns = {
        key: np.diff(np.log(series.prices))
        for key, series in long_series(data_dir).items()
        if len(series.prices) > 12 and min(series.prices) > 0
    }
    expected_features = [
        (*key, returns.mean(), returns.std(ddof=1))
        for key, returns in log_returns.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected_features)

    results = np.array([row[2:] for row in rows])
    features = results[:, :2]
    segments = results[:, 2].astype(int)
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled_features[segments == n].mean(axis=0) for n in range(1, 5)]
    )
    distances = np.linalg.norm(scaled_features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments - 1]
    assert results[:, 3] == pytest.approx(assigned_distances, abs=1e-9)
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.99
    assert (assigned_distances**2).sum() <= 0.6 * (scaled_features**2).sum()
    expected_profiles = [
        (n, int((segments == n).sum()), *features[segments == n].mean(axis=0))
        for n in range(1, 5)
    ]
    assert_same_rows(
        Warehouse(spark, tmp_path).read("segment_profiles"), expected_profiles
    )


def test_segments_do_not_depend_on_partitioning(spark, sample_dir):
    monthly_df = inputs.prices_monthly(spark, sample_dir)
    assert_same_rows(
        segmentation.segment_series(monthly_df.repartition(3, "region")),
        segmentation.segment_series(monthly_df.repartition(7, "commodity")),
    )


def test_shock_model_scores_exactly_the_held_out_months(spark, odd_dir):
    sql = f"""
        SELECT region, commodity, month, round(mom_pct_change, 6) >= 20
        FROM ({inputs_sql.CALENDAR_CHANGES}) ORDER BY month"""
    examples = fetch_sql_rows(sql, odd_dir)
    cutoff = examples[len(examples) * 4 // 5 - 1][2]
    base_rate = np.mean(
        [is_shock for *_, month, is_shock in examples if month <= cutoff]
    )
    predictions = collect_rows(alerts.price_shock_classifier(spark, odd_dir))
    assert_same_rows(
        [row[:5] for row in predictions],
        [(*row, base_rate) for row in examples if row[2] > cutoff],
    )
    assert all(0 < row[5] < 1 for row in predictions)


def test_shock_model_meets_auc_threshold_and_beats_baseline(spark, large_dir, tmp_path):
    predictions = alerts.price_shock_classifier(spark, large_dir, tmp_path).collect()
    positive_scores = np.array(
        [row.shock_probability for row in predictions if row.is_shock]
    )
    negative_scores = np.array(
        [row.shock_probability for row in predictions if not row.is_shock]
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert roc_auc >= 0.72
    metrics = {
        row.predictor: row
        for row in Warehouse(spark, tmp_path).read("shock_model_quality").collect()
    }
    assert metrics["model"].roc_area == pytest.approx(roc_auc, abs=1e-3)
    assert metrics["base_rate"].roc_area == 0.5
    assert metrics["model"].brier_score < metrics["base_rate"].brier_score


def test_shock_features_do_not_leak_current_or_future_months(spark, odd_dir):
    cutoff = date(2021, 3, 1)
    tables = [
        (inputs.prices_monthly(spark, odd_dir), "avg_price"),
        (inputs.weather_monthly(spark, odd_dir), "rainfall_mm"),
        (inputs.region_weather_monthly(spark, odd_dir), "rainfall_mm"),
    ]

    def build_features(factor: float):
        scale = F.when(F.col("month") >= cutoff, factor).otherwise(1.0)
        scaled_dfs = [
            df.withColumn(col_name, F.col(col_name) * scale) for df, col_name in tables
        ]
        return (
            shock_model.build_shock_features(*scaled_dfs)
            .filter(F.col("month") <= cutoff)
            .drop("is_shock")
        )

    assert_same_rows(build_features(3.0), build_features(1.0))
