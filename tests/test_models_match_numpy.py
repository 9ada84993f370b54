"""Compare regressions and forecasts with NumPy reference models fitted per series or commodity."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np

from staplewatch.distributed import joins
from staplewatch.plans import (
    alerts,
    causes,
    forecasts,
    inputs_sql,
    serving,
    steps,
    trends,
    trends_sql,
)
from staplewatch.streaming import jobs as streams
from tests.brute_force import (
    Backtest,
    forecast_errors,
    group_by_prefix,
    fit_least_squares,
    long_series,
    pooled_backtests,
)
from tests.support import (
    add_months,
    assert_same_rows,
    append_source_file,
    make_quote,
    fetch_sql_rows,
)

TOLERANCE = 1e-7


def run_backtests(data_dir: str):
    return [
        (key, series, Backtest(series.x, series.y))
        for key, series in long_series(data_dir).items()
    ]


def test_fit_per_series(spark, data_dir):
    expected = [
        (*key, backtest.n_train, *backtest.model)
        for key, _, backtest in run_backtests(data_dir)
    ]
    assert_same_rows(forecasts.fit_per_series(spark, data_dir), expected, TOLERANCE)


def test_refit_full_history(spark, data_dir):
    expected = [
        (*key, len(series.y), *fit_least_squares(series.x, series.y))
        for key, series in long_series(data_dir).items()
    ]
    assert_same_rows(forecasts.refit_full_history(spark, data_dir), expected, TOLERANCE)


def test_series_backtest(spark, data_dir):
    expected = [
        (*key, month, *scored)
        for key, series, backtest in run_backtests(data_dir)
        for month, scored in zip(series.months[-backtest.n_test :], backtest.scored)
    ]
    assert_same_rows(forecasts.series_backtest(spark, data_dir), expected, TOLERANCE)


def test_recursive_forecast(spark, data_dir):
    expected = [
        (*key, *row)
        for key, series in long_series(data_dir).items()
        for row in series.forecast()
    ]
    assert_same_rows(forecasts.recursive_forecast(spark, data_dir), expected, TOLERANCE)
    intervals_df = forecasts.forecast_band(spark, data_dir)
    assert_same_rows(intervals_df.drop("band_low", "band_high"), expected, TOLERANCE)


def test_forecast_summary(spark, data_dir):
    expected = [
        (
            *key,
            backtest.n_train,
            backtest.n_test,
            *backtest.scorecard,
            series.forecast()[0][2],
        )
        for key, series, backtest in run_backtests(data_dir)
    ]
    assert_same_rows(forecasts.forecast_summary(spark, data_dir), expected, TOLERANCE)
    scorecards = [row[:-1] for row in expected]
    assert_same_rows(steps.model_vs_baseline(spark, data_dir), scorecards, TOLERANCE)


def test_leak_free_backtest(spark, data_dir):
    expected = []
    for key, series, leaky_backtest in run_backtests(data_dir):
        backtest = Backtest(series.features(include_current=False), series.y)
        expected.append(
            (
                *key,
                backtest.n_test,
                backtest.baseline_mae,
                backtest.model_mae,
                leaky_backtest.model_mae,
                backtest.wins,
            )
        )
    assert_same_rows(forecasts.leak_free_backtest(spark, data_dir), expected, TOLERANCE)


def compute_rolling_origin_errors(data_dir: str) -> list[tuple]:
    errors = defaultdict(list)
    for key, series in long_series(data_dir).items():
        observed = dict(zip(series.months, series.prices))
        for history_length in range(12, len(series.prices)):
            for step, month, forecast in series.forecast(history_length):
                if month in observed:
                    predictions = np.array(
                        [forecast, series.prices[history_length - 1]]
                    )
                    errors[(*key, step)].append(abs(observed[month] - predictions))
    return [
        (*key, len(abs_errors), *np.mean(abs_errors, axis=0))
        for key, abs_errors in errors.items()
    ]


def test_rolling_origin_backtest(spark, data_dir):
    expected = compute_rolling_origin_errors(data_dir)
    assert_same_rows(
        forecasts.rolling_origin_backtest(spark, data_dir), expected, TOLERANCE
    )


def test_rounded_constant_inflation_is_not_treated_as_collinear(spark, tmp_path):
    def make_inflating_prices(growth_factor: float, n_months: int) -> list[float]:
        return [round(growth_factor**month, 2) for month in range(n_months)]

    prices_by_commodity = {
        "5 percent": make_inflating_prices(1.05, 213),
        "20 percent": make_inflating_prices(1.2, 72),
        "15 percent": make_inflating_prices(1.15, 120),
        "until a reform": [*make_inflating_prices(1.1, 130), *[9e4, 7e4, 8e4] * 5],
        "exactly": [1.25**month for month in range(30)],
    }
    dates = [add_months(date(2006, 1, 15), n) for n in range(213)]
    data_dir = str(tmp_path)
    quotes = [
        make_quote(commodity=name, date=day, price=price)
        for name, prices in prices_by_commodity.items()
        for day, price in zip(dates, prices)
    ]
    append_source_file(data_dir, "prices", quotes)
    weather_rows = [
        dict(time=day, precipitation_sum=n * 37 % 101) for n, day in enumerate(dates)
    ]
    append_source_file(data_dir, "weather_daily", weather_rows)
    backtests = run_backtests(data_dir)
    pooled_results = pooled_backtests(data_dir).items()
    expected = {
        forecasts.fit_per_series: [
            (*key, backtest.n_train, *backtest.model) for key, _, backtest in backtests
        ],
        forecasts.recursive_forecast: [
            (*key, *row) for key, series, _ in backtests for row in series.forecast()
        ],
        forecasts.fit_pooled: [
            (name, backtest.n_train, *backtest.model)
            for name, (_, backtest) in pooled_results
        ],
        forecasts.rolling_origin_backtest: compute_rolling_origin_errors(data_dir),
    }
    for job, rows in expected.items():
        assert_same_rows(job(spark, data_dir), rows, 1e-6)


def test_stock_watch_list(spark, data_dir):
    latest_months, candidates = {}, defaultdict(list)
    for (_, commodity), series in long_series(data_dir).items():
        latest_months[commodity] = max(
            series.months[-1], latest_months.get(commodity, series.months[0])
        )
    for (region, commodity), series, backtest in run_backtests(data_dir):
        price = series.prices[-1]
        forecast = series.forecast()[2][2]
        if (
            series.months[-1] == latest_months[commodity]
            and backtest.wins
            and price > 0
        ):
            pct_change = 100 * (forecast / price - 1)
            if round(pct_change, 6) > 0:
                candidates[commodity].append(
                    (-round(pct_change, 6), region, price, forecast, pct_change)
                )
    expected = [
        (commodity, priority, *row[1:])
        for commodity, rows in candidates.items()
        for priority, row in enumerate(sorted(rows)[:10], 1)
    ]
    assert_same_rows(alerts.stock_watch_list(spark, data_dir), expected, TOLERANCE)


def test_chart_series_combine_history_and_forecast(spark, data_dir):
    forecast_points = {
        (*key, month): forecast
        for key, series in long_series(data_dir).items()
        for _, month, forecast in [
            (0, series.months[-1], series.prices[-1]),
            *series.forecast(),
        ]
    }
    sql = f"""
        SELECT region, commodity, month, avg_price, real_price, rainfall_mm
        FROM ({inputs_sql.MART})"""
    history = {
        row[:3]: row[3:] for row in fetch_sql_rows(sql, data_dir) if None not in row[:3]
    }
    expected = [
        (*key, *history.get(key, [None] * 3), forecast_points.get(key))
        for key in {*history, *forecast_points}
    ]
    assert_same_rows(serving.dashboard_refresh(spark, data_dir), expected, TOLERANCE)
    assert_same_rows(steps.stitch_forecast(spark, data_dir), expected, TOLERANCE)
    forecast_rows = [(*key, forecast) for key, forecast in forecast_points.items()]
    assert_same_rows(steps.bridge_forecast(spark, data_dir), forecast_rows, TOLERANCE)


def test_streamed_forecast_errors(spark, data_dir):
    errors_df = streams.stream_forecast_errors(spark, data_dir)
    assert_same_rows(errors_df, forecast_errors(data_dir), TOLERANCE)


def test_fit_pooled(spark, data_dir):
    expected = [
        (commodity, backtest.n_train, *backtest.model)
        for commodity, (_, backtest) in pooled_backtests(data_dir).items()
    ]
    assert_same_rows(forecasts.fit_pooled(spark, data_dir), expected, TOLERANCE)


def test_pooled_models_are_unchanged_above_small_table_threshold(
    spark, odd_dir, monkeypatch
):
    expected = forecasts.pooled_model_vs_baseline(spark, odd_dir)
    monkeypatch.setattr(joins, "FEW_ROWS", 1)
    assert_same_rows(
        forecasts.pooled_model_vs_baseline(spark, odd_dir), expected, TOLERANCE
    )


def test_pooled_predictions(spark, data_dir):
    expected = [
        (region, commodity, month, *scored)
        for commodity, (holdout_keys, backtest) in pooled_backtests(data_dir).items()
        for (month, region), scored in zip(holdout_keys, backtest.scored)
    ]
    assert_same_rows(steps.pooled_predictions(spark, data_dir), expected, TOLERANCE)


def test_pooled_model_vs_baseline(spark, data_dir):
    expected = [
        (commodity, backtest.n_test, *backtest.scorecard)
        for commodity, (_, backtest) in pooled_backtests(data_dir).items()
    ]
    assert_same_rows(
        forecasts.pooled_model_vs_baseline(spark, data_dir), expected, TOLERANCE
    )


def test_staple_study(spark, data_dir):
    holdout_keys, backtest = pooled_backtests(data_dir)["Maize"]
    expected = [
        (
            region,
            month,
            *scored,
            backtest.baseline_mae,
            backtest.model_mae,
            backtest.wins,
        )
        for (month, region), scored in zip(holdout_keys, backtest.scored)
    ]
    assert_same_rows(serving.staple_study(spark, data_dir), expected, TOLERANCE)


def one_hot_encode(labels) -> np.ndarray:
    """Return a one-hot matrix with one column per distinct label, in sorted order."""
    levels, indices = np.unique(labels, return_inverse=True)
    return np.eye(len(levels))[indices]


def test_price_attribution(spark, data_dir):
    sql = f"""
        WITH rain AS (FROM ({inputs_sql.WEATHER_MONTHLY}) WHERE rainfall_mm NOTNULL)
        SELECT commodity, region, month(p.month), ln(avg_price), ln(cpi),
               a.rainfall_mm, b.rainfall_mm
        FROM ({inputs_sql.DATED_SERIES}) p
        JOIN ({inputs_sql.YEARLY_CPI}) ON year = year(p.month)
        JOIN rain a ON p.month = a.month + INTERVAL 1 MONTH
        JOIN rain b ON p.month = b.month + INTERVAL 2 MONTH
        WHERE avg_price > 0 AND cpi > 0"""

    def compute_variance_shares(rows: list[tuple]) -> list[float | None]:
        regions, months, y, inflation, *weather = map(np.array, zip(*rows))
        feature_groups = [np.column_stack(weather), inflation, one_hot_encode(months)]

        def compute_rss(terms: list[np.ndarray]) -> float:
            x = np.column_stack([one_hot_encode(regions), *terms])
            return ((y - x @ np.linalg.lstsq(x, y, rcond=1e-11)[0]) ** 2).sum()

        baseline_rss = compute_rss([])
        full_rss = compute_rss(feature_groups)
        reduced_rss = [
            baseline_rss,
            *(
                compute_rss(feature_groups[:n] + feature_groups[n + 1 :])
                for n in range(3)
            ),
        ]
        return [
            (rss - full_rss) / baseline_rss if baseline_rss >= 1e-9 else None
            for rss in reduced_rss
        ]

    rows_by_commodity = group_by_prefix(fetch_sql_rows(sql, data_dir), 1)
    expected = [
        (*key, len(rows), *compute_variance_shares(rows))
        for key, rows in rows_by_commodity.items()
        if len(rows) >= 60
    ]
    assert_same_rows(causes.price_attribution(spark, data_dir), expected, TOLERANCE)


def test_coverage_adjusted_trend(spark, data_dir):
    expected = []
    for key, rows in group_by_prefix(
        fetch_sql_rows(trends_sql.MARKET_MONTHLY, data_dir), 1
    ).items():
        markets, months, prices = map(np.array, zip(*rows))
        market_counts, log_prices = Counter(months), np.log(prices)
        base_month = max(market_counts, key=lambda month: (market_counts[month], month))
        connected_months, prev_connected = {base_month}, None
        while connected_months != prev_connected:
            connected_markets = {
                market for market, month, _ in rows if month in connected_months
            }
            prev_connected, connected_months = connected_months, {
                month for market, month, _ in rows if market in connected_markets
            }
        x = np.column_stack([one_hot_encode(months), one_hot_encode(markets)])
        effects = dict(
            zip(
                sorted(market_counts),
                np.linalg.lstsq(x.T @ x, x.T @ log_prices, rcond=1e-11)[0],
            )
        )
        for month in market_counts:
            raw_index = 100 * np.exp(
                log_prices[months == month].mean()
                - log_prices[months == base_month].mean()
            )
            adjusted_index = (
                100 * np.exp(effects[month] - effects[base_month])
                if month in connected_months
                else None
            )
            expected.append(
                (*key, month, market_counts[month], raw_index, adjusted_index)
            )
    assert_same_rows(
        trends.coverage_adjusted_trend(spark, data_dir), expected, TOLERANCE
    )
