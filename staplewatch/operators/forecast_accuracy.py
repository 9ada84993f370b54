"""Backtests and prediction intervals for the per-series forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staplewatch.functions.calendar import month_index
from staplewatch.functions.numbers import EPSILON
from staplewatch.operators.forecasting import (
    HORIZON,
    MIN_HISTORY,
    ORIGIN_COLUMNS,
    SERIES_MODEL,
    backtest_predictions,
    chronological_split,
    forecast_features,
    explode_forecast_steps,
    mean_absolute_error,
    model_vs_baseline,
    add_recursive_forecasts,
    explode_steps,
)
from staplewatch.operators.series import (
    drop_null_series_keys,
    ordered_series_window,
    rolling_mean,
    full_series_window,
)
from staplewatch.schemas import SERIES_KEY


def leak_free_backtest(
    monthly: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compare backtest errors with and without target leakage in the rolling mean."""
    series = rolling_mean(
        drop_null_series_keys(monthly, keys),
        keys,
        include_current=False,
        name="_earlier",
    )
    split = chronological_split(forecast_features(series, keys))
    leaky = backtest_predictions(split, keys).withColumnRenamed("predicted", "_leaky")
    scored = backtest_predictions(
        leaky.withColumn("rolling_3mo_avg", F.col("_earlier")), keys
    )
    leaky_mae = mean_absolute_error("_leaky").alias("leaky_mae")
    return model_vs_baseline(scored, keys, leaky_mae).selectExpr(
        *keys,
        "n_test",
        "baseline_mae",
        "model_mae AS leak_free_mae",
        "leaky_mae",
        "beats_baseline",
    )


def rolling_origin_backtest(
    features: DataFrame, keys: Sequence[str] = SERIES_KEY, horizon: int = HORIZON
) -> DataFrame:
    """Compute the MAE per series and forecast step, using each past month as a forecast origin.

    Cumulative moments allow the model to be refitted at every origin in a single pass.
    """
    steps = range(1, horizon + 1)
    month_window = Window.partitionBy(*keys).orderBy("_month_index")
    expanding_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    actuals = {
        f"actual_{s}": F.first("avg_price").over(month_window.rangeBetween(s, s))
        for s in steps
    }
    with_actuals = features.withColumn(
        "_month_index", month_index("month")
    ).withColumns(actuals)
    fitted = SERIES_MODEL.fit_running(
        with_actuals, expanding_window, full_window, f"place >= {MIN_HISTORY}"
    )
    forecasts = _forecast_from_each_row(fitted, horizon)
    step_rows = explode_steps(steps, forecast="forecast_{step}", actual="actual_{step}")
    return (
        forecasts.select(*keys, "last_price", step_rows)
        .filter("actual IS NOT NULL")
        .groupBy(*keys, "step")
        .agg(
            F.count("*").alias("n_scored"),
            F.expr("avg(abs(actual - forecast)) AS model_mae"),
            F.expr("avg(abs(actual - last_price)) AS baseline_mae"),
        )
    )


def forecast_with_intervals(
    features: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    horizon: int = HORIZON,
    coverage: float = 0.8,
) -> DataFrame:
    """Return the recursive forecast with prediction intervals at the nominal ``coverage``.

    Each series' model forecasts from every historical row, using only prices up to that row as
    inputs. The interval uses the ``coverage`` quantile of the absolute errors, normalised by price
    level so that old and recent months are comparable. It never narrows from one step to the next.
    """
    steps = range(1, horizon + 1)
    with_actuals = features.withColumns(
        {
            f"actual_{s}": F.lead("avg_price", s).over(ordered_series_window(keys))
            for s in steps
        }
    )
    forecasts = _forecast_from_each_row(
        SERIES_MODEL.fit_over(with_actuals, full_series_window(keys)), horizon
    )
    price_level = (
        "(abs(last_price) + abs(second_last_price) + abs(third_last_price)) / 3"
    )
    error_quantiles = [
        f"percentile(try_divide(abs(actual_{s} - forecast_{s}), _level), {coverage}D)"
        for s in steps
    ]
    # Apply Akaike's correction, since in-sample errors underestimate out-of-sample errors.
    k = len(SERIES_MODEL.coefficients)
    scale = (
        f"max_by(_level, month) * sqrt((count(*) + {k}) / greatest(count(*) - {k}, 1))"
    )
    # Pad each step slightly so rounding error cannot make an equally wide interval look narrower.
    padding = f"{EPSILON} * max_by({' + '.join(f'abs(forecast_{s})' for s in steps)} + _level, month)"
    half_widths = [
        f"{scale} * greatest(0D, {', '.join(error_quantiles[:s])}) + {s} * {padding} AS width_{s}"
        for s in steps
    ]
    latest_forecasts = [f"max_by(forecast_{s}, month) AS forecast_{s}" for s in steps]
    interval_rows = explode_forecast_steps(
        steps,
        band_low="forecast_{step} - width_{step}",
        band_high="forecast_{step} + width_{step}",
    )
    return (
        forecasts.withColumn("_level", F.expr(price_level))
        .groupBy(*keys)
        .agg(
            F.max("month").alias("last_month"),
            *map(F.expr, latest_forecasts + half_widths),
        )
        .select(*keys, interval_rows)
    )


def _forecast_from_each_row(fitted: DataFrame, horizon: int) -> DataFrame:
    origins = fitted.selectExpr(
        "*", *(f"{column} AS {name}" for name, column in ORIGIN_COLUMNS.items())
    )
    return add_recursive_forecasts(origins, horizon)
