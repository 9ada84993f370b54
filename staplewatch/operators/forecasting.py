"""Per-series linear price models: features, backtesting, refitting and recursive forecasting.

Every step is keyed by series, so a whole job needs one shuffle after the monthly aggregation.

By default the rolling mean includes the target price, and this leakage makes backtest errors
optimistic. ``include_current=False`` uses the three preceding rows instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staplewatch.distributed.least_squares import LinearModel
from staplewatch.functions.calendar import month_number
from staplewatch.functions.numbers import EPSILON
from staplewatch.operators.series import (
    drop_null_series_keys,
    drop_incomplete,
    ordered_series_window,
    lag_price,
    filter_min_history,
    rolling_mean,
    full_series_window,
)
from staplewatch.schemas import SERIES_KEY

MIN_HISTORY = 12
TRAIN_FRACTION = 0.8
HORIZON = 3

SERIES_MODEL = LinearModel(
    "avg_price",
    {
        "prev_month_price": "coef_prev",
        "rolling_3mo_avg": "coef_rolling",
        "month_num": "coef_month",
    },
)

# Maps each forecast origin column to its source feature column.
ORIGIN_COLUMNS = {
    "last_month": "month",
    "last_price": "avg_price",
    "second_last_price": "prev_month_price",
    "third_last_price": "price_two_back",
}


def add_features(
    series: DataFrame, keys: Sequence[str] = SERIES_KEY, include_current: bool = True
) -> DataFrame:
    """Add two lagged prices, the rolling mean and the month number to every row."""
    lagged = rolling_mean(
        lag_price(series, keys), keys, include_current=include_current
    )
    return lagged.withColumns(
        {
            "price_two_back": F.lag("avg_price", 2).over(ordered_series_window(keys)),
            "month_num": month_number("month"),
        }
    )


def forecast_features(
    monthly: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    include_current: bool = True,
    min_rows: int = MIN_HISTORY,
) -> DataFrame:
    """Build features for series with enough history, dropping each first row as it has no lag."""
    features = filter_min_history(
        add_features(drop_null_series_keys(monthly, keys), keys, include_current),
        min_rows,
        keys,
    )
    return drop_incomplete(features, ["prev_month_price"])


def chronological_split(
    features: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add ``is_train``, true for the earliest ``floor(train_fraction * n)`` of n feature rows."""
    return features.withColumn(
        "is_train", F.expr(f"place - 1 <= (n_months - 1) * {train_fraction}D")
    )


def fit_per_series(split: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Fit one model per series on its training rows."""
    models = SERIES_MODEL.fit(split.filter("is_train"), keys, full_series_window(keys))
    return models.withColumnRenamed("n_rows", "n_train")


def refit_full_history(
    features: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Fit one model per series on all its rows."""
    return SERIES_MODEL.fit(features, keys, full_series_window(keys))


def naive_baseline(features: DataFrame) -> DataFrame:
    """Add ``baseline``, a naive forecast equal to the previous price."""
    return features.withColumn("baseline", F.col("prev_month_price"))


def backtest_predictions(
    split: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add ``predicted`` and ``baseline`` to all rows, fitting the model on training rows only."""
    fitted = SERIES_MODEL.fit_over(split, full_series_window(keys), where="is_train")
    scored = fitted.withColumn("predicted", SERIES_MODEL.prediction())
    return naive_baseline(scored.drop(*SERIES_MODEL.coefficients))


def mean_absolute_error(prediction_col: str) -> Column:
    """Return an aggregate expression for the MAE of a prediction column over the test rows."""
    return F.expr(f"avg(if(is_train, NULL, abs(avg_price - {prediction_col})))")


def model_vs_baseline(
    scored: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compare model and baseline MAE per group, adding ``extra_aggs``. Ties favour the baseline."""
    return (
        scored.groupBy(*by)
        .agg(
            F.expr("count_if(is_train) AS n_train"),
            F.expr("count_if(NOT is_train) AS n_test"),
            mean_absolute_error("baseline").alias("baseline_mae"),
            mean_absolute_error("predicted").alias("model_mae"),
            *extra_aggs,
        )
        .selectExpr("*", "model_mae - baseline_mae AS mae_delta")
        .withColumn("beats_baseline", F.col("mae_delta") < -EPSILON)
    )


def series_tail(monthly: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return the length, latest month and last three prices of each series."""
    return (
        add_features(drop_null_series_keys(monthly, keys), keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_months"),
            (F.count("*") >= MIN_HISTORY).alias("can_forecast"),
            *_latest_origin_aggregates(),
        )
    )


def add_recursive_forecasts(origins: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Add ``forecast_<step>`` columns to rows that have model coefficients and ``ORIGIN_COLUMNS``.

    Each step treats earlier forecasts as observed prices. Negative forecasts are not clipped.
    """
    price_cols = ["third_last_price", "second_last_price", "last_price"]
    for step in range(1, horizon + 1):
        forecast = SERIES_MODEL.prediction(
            prev_month_price=price_cols[-1],
            rolling_3mo_avg=f"({' + '.join(price_cols[-3:])}) / 3",
            month_num=f"(month(last_month) + {step - 1}) % 12 + 1",
        )
        price_cols.append(f"forecast_{step}")
        origins = origins.withColumn(price_cols[-1], forecast)
    return origins


def explode_steps(steps: range, **columns: str) -> Column:
    """Generate one row per ``step``, substituting its number for ``{step}`` in each SQL template."""

    def build_struct(step: int) -> str:
        fields = (f"{sql.format(step=step)} AS {name}" for name, sql in columns.items())
        return f"struct({step}L AS step, {', '.join(fields)})"

    return F.expr(f"inline(array({', '.join(map(build_struct, steps))}))")


def explode_forecast_steps(steps: range, **columns: str) -> Column:
    """Unpivot :func:`add_recursive_forecasts` output into ``step``, ``month`` and ``forecast``."""
    month = "add_months(last_month, {step})"
    return explode_steps(steps, month=month, forecast="forecast_{step}", **columns)


def forecast_paths(
    features: DataFrame, keys: Sequence[str] = SERIES_KEY, horizon: int = HORIZON
) -> DataFrame:
    """Refit each series on all its rows and forecast from the latest, returning one row each."""
    with_estimates = SERIES_MODEL.guess_over(features, full_series_window(keys))
    moments = with_estimates.groupBy(*keys).agg(
        *SERIES_MODEL.moments(), *_latest_origin_aggregates()
    )
    return add_recursive_forecasts(SERIES_MODEL.solve(moments), horizon)


def recursive_forecast(
    features: DataFrame, keys: Sequence[str] = SERIES_KEY, horizon: int = HORIZON
) -> DataFrame:
    """Forecast from each series' latest month, returning one row per step with ``last_price``."""
    paths = forecast_paths(features, keys, horizon)
    return paths.select(
        *keys, explode_forecast_steps(range(1, horizon + 1)), "last_price"
    )


def series_outlook(
    features: DataFrame, keys: Sequence[str] = SERIES_KEY, horizon: int = HORIZON
) -> DataFrame:
    """Return one row per series with its backtest metrics, refitted model and forecasts."""
    scored = backtest_predictions(chronological_split(features), keys)
    scored = SERIES_MODEL.guess_over(scored, full_series_window(keys))
    metrics = model_vs_baseline(
        scored, keys, *SERIES_MODEL.moments(), *_latest_origin_aggregates()
    )
    return add_recursive_forecasts(SERIES_MODEL.solve(metrics), horizon)


def forecast_summary(outlook: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Select each series' metrics and next-month forecast, even where the baseline is better."""
    return outlook.selectExpr(
        *keys,
        "n_train",
        "n_test",
        "baseline_mae",
        "model_mae",
        "mae_delta",
        "beats_baseline",
        "forecast_1 AS next_month_forecast",
    )


def _latest_origin_aggregates() -> list[Column]:
    return [
        F.expr(f"max_by({column}, month) AS {name}")
        for name, column in ORIGIN_COLUMNS.items()
    ]
