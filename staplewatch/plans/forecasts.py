"""Jobs that fit, backtest and run the price forecasting models.

If ``target`` is set, each job reads the mart published there instead of the raw quotes.
"""

from pyspark.sql import DataFrame, SparkSession

from staplewatch.operators import forecast_accuracy, forecasting, marts, pooled
from staplewatch.plans import inputs
from staplewatch.schemas import SERIES_MONTH_KEY


def forecast_features(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build lag, rolling and seasonal features for series with enough history, split by time."""
    split = forecasting.chronological_split(
        inputs.series_features(spark, data_dir, target)
    )
    return split.select(
        *SERIES_MONTH_KEY, "avg_price", *forecasting.SERIES_MODEL.slopes, "is_train"
    )


def fit_per_series(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fit one linear model per series on its training months."""
    return forecasting.fit_per_series(forecast_features(spark, data_dir, target))


def series_backtest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return model and naive baseline predictions for each series' holdout months."""
    scored = forecasting.backtest_predictions(
        forecast_features(spark, data_dir, target)
    )
    return scored.filter("NOT is_train").select(
        *SERIES_MONTH_KEY, "avg_price", "predicted", "baseline"
    )


def refit_full_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fit one linear model per series on its full history."""
    return forecasting.refit_full_history(
        inputs.series_features(spark, data_dir, target)
    )


def series_tail(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each series' latest month and prices, and whether it is long enough to forecast."""
    return forecasting.series_tail(inputs.prices_monthly(spark, data_dir, target))


def recursive_forecast(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Recursively forecast three months ahead for each series with enough history."""
    features = inputs.series_features(spark, data_dir, target)
    return forecasting.recursive_forecast(features).drop("last_price")


def forecast_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return a scorecard per series with backtest errors, verdict and next month's forecast."""
    return forecasting.forecast_summary(inputs.series_outlook(spark, data_dir, target))


def forecast_band(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return three-month forecasts with 80% prediction intervals."""
    return forecast_accuracy.forecast_with_intervals(
        inputs.series_features(spark, data_dir, target)
    )


def leak_free_backtest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute backtest errors without target leakage from the rolling mean."""
    return forecast_accuracy.leak_free_backtest(
        inputs.prices_monthly(spark, data_dir, target)
    )


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute errors at one- to three-month horizons, using each past month as a forecast origin."""
    features = inputs.series_features(spark, data_dir, target)
    return forecast_accuracy.rolling_origin_backtest(features)


def pooled_split(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build pooled features, including rainfall, with an exact chronological split per commodity."""
    if target:
        return pooled.pooled_split(inputs.mart(spark, data_dir, target))
    weather = inputs.weather_monthly(spark, data_dir)
    return pooled.pooled_split(
        marts.join_weather(inputs.prices_monthly(spark, data_dir), weather)
    )


def fit_pooled(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fit one linear model per commodity across all regions."""
    return pooled.fit_pooled(pooled_split(spark, data_dir, target))


def pooled_model_vs_baseline(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compare each commodity's pooled model with the naive previous-price baseline."""
    split = pooled_split(spark, data_dir, target)
    return pooled.pooled_scorecards(pooled.pooled_predictions(split))
