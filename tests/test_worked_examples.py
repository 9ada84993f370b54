"""Small test cases with expected results that can be verified by hand."""

from datetime import date

import pytest

from staplewatch.operators import alerts, forecasting, markets, series, volatility
from tests.support import add_months, make_monthly_prices_df, collect_rows

RISING_PRICES = [10, 12, 11, 13, 15, 14, 18, 17, 16, 20, 23, 21, 22, 26, 25]


def collect_column(df, column: str, *order_by: str) -> list:
    return [row[0] for row in df.orderBy(*order_by).select(column).collect()]


def test_row_based_windows_handle_missing_months_and_zero_price(spark):
    prices_df = make_monthly_prices_df(spark, {"A": [10, 20, None, None, None, 0, 40]})
    trend_df = series.rolling_mean(series.mom_change(prices_df)).orderBy("month")
    assert [row[4:] for row in collect_rows(trend_df)] == [
        (None, None, 10),
        (10, 100, 15),
        (20, -100, 10),
        (0, None, 20),
    ]


def test_row_ranks_count_months_and_series_ranks_count_series(spark):
    prices_df = make_monthly_prices_df(
        spark, {"A": [10, 20, 30], "B": [1, 2, 3], "C": [4.1, 5.1, 6.1], "D": [7]}
    )
    row_ranks_df = (
        volatility.volatility_rank_rows(prices_df)
        .select("region", "volatility_rank")
        .distinct()
    )
    assert collect_column(row_ranks_df, "volatility_rank", "region") == [1, 4, 4, 10]
    series_ranks_df = volatility.volatility_rank_series(prices_df)
    assert collect_column(series_ranks_df, "volatility_rank", "region") == [1, 2, 2, 4]


def test_forecasts_require_12_rows_and_volatility_list_requires_13(spark):
    prices_df = make_monthly_prices_df(
        spark, {str(length): RISING_PRICES[:length] for length in (11, 12, 13)}
    )
    scorecards_df = forecasting.series_outlook(forecasting.forecast_features(prices_df))
    assert sorted(
        collect_rows(scorecards_df.select("region", "n_train", "n_test"))
    ) == [("12", 8, 3), ("13", 9, 3)]
    assert collect_column(
        volatility.volatility_min_support(prices_df), "region", "region"
    ) == ["13"]


def test_top_volatile_breaks_ties_by_region_ascending(spark):
    doubled_prices = [2 * price for price in RISING_PRICES]
    prices_df = make_monthly_prices_df(
        spark,
        {"WEST": RISING_PRICES, "NORTH-EAST": RISING_PRICES, "SOUTH": doubled_prices},
    )
    labels = [
        row.label for row in volatility.top_volatile(prices_df, count=2).collect()
    ]
    assert labels == ["South · Maize", "North-East · Maize"]


@pytest.mark.parametrize(
    ("include_current", "model_mae", "model", "path"),
    [
        (
            True,
            1.76269,
            [-0.203186, -0.571566, 1.625665, 0.059868],
            [25.304986, 26.981467, 26.614961],
        ),
        (
            False,
            29.350953,
            [0.579475, -0.275675, 1.345353, 0.115511],
            [26.886562, 28.673378, 29.495188],
        ),
    ],
)
def test_scorecard_for_rising_series(spark, include_current, model_mae, model, path):
    prices_df = make_monthly_prices_df(spark, {"A": RISING_PRICES})
    features_df = forecasting.forecast_features(
        prices_df, include_current=include_current
    )
    (row,) = forecasting.series_outlook(features_df).collect()
    assert (row.n_train, row.n_test, row.beats_baseline) == (11, 3, include_current)
    assert (row.baseline_mae, row.model_mae) == pytest.approx((2, model_mae), abs=1e-6)
    assert [
        row[name] for name in forecasting.SERIES_MODEL.coefficients
    ] == pytest.approx(model, abs=1e-6)
    assert [row.forecast_1, row.forecast_2, row.forecast_3] == pytest.approx(
        path, abs=1e-6
    )


def test_forecast_supports_extra_key_columns_and_longer_horizon(spark):
    prices_df = make_monthly_prices_df(spark, {"QAX": [0.1] * 12, "QBX": [5] * 12})
    prices_df = prices_df.selectExpr(
        "region AS country", "'NORTH' AS region", "commodity", "month", "avg_price"
    )
    keys = ["country", "region", "commodity"]
    forecast_df = forecasting.recursive_forecast(
        forecasting.forecast_features(prices_df, keys), keys, horizon=5
    )
    assert collect_column(forecast_df, "forecast", "country") == pytest.approx(
        [0.1] * 5 + [5] * 5, abs=1e-12
    )


def test_price_shocks_include_exact_20_percent_rise_and_require_consecutive_months(
    spark,
):
    prices_df = make_monthly_prices_df(
        spark, {"A": [0.1, 0.12, 0.1439, None, 0.9, 0, 5]}
    )
    assert collect_column(alerts.price_shock_months(prices_df), "month", "month") == [
        date(2020, 2, 1)
    ]


def test_new_high_priced_market_does_not_inflate_adjusted_indices(spark):
    start_month = date(2020, 1, 1)
    observations = [(1, 0, 2.0), (1, 1, 2.0), (2, 1, 50.0), (2, 3, 100.0), (3, 4, 7.0)]
    rows = [
        ("Maize", market, add_months(start_month, offset), price)
        for market, offset, price in observations
    ]
    prices_df = spark.createDataFrame(
        rows, "commodity string, market_id long, month date, avg_price double"
    )
    trend_rows = sorted(collect_rows(markets.coverage_adjusted_trend(prices_df)))
    assert [row[3] for row in trend_rows] == pytest.approx([20, 100, 1000, 70])
    assert [row[4] for row in trend_rows] == pytest.approx([100, 100, 200, None])
    assert (
        collect_column(
            markets.matched_market_index(prices_df), "chained_index", "month"
        )
        == [100] * 4
    )
