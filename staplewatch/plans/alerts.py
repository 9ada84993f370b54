"""Alerting jobs that detect or predict sharp price increases.

If ``target`` is set, the alerts read the mart published there instead of the raw quotes.
"""

from pyspark.sql import DataFrame, SparkSession

from staplewatch.operators import alerts, shock_model
from staplewatch.plans import inputs
from staplewatch.sources.warehouse import Warehouse


def price_shock_months(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the months in which a series' price rose by at least 20%."""
    return alerts.price_shock_months(inputs.prices_monthly(spark, data_dir, target))


def early_warning_episodes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the periods of sustained increase in each series' rolling mean."""
    return alerts.early_warning_episodes(inputs.prices_monthly(spark, data_dir, target))


def stock_watch_list(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the top ten regions per commodity by forecast price increase."""
    return alerts.stock_watch_list(inputs.series_outlook(spark, data_dir, target))


def price_shock_classifier(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return shock probabilities for the holdout months and publish model and baseline metrics."""
    examples = shock_model.build_shock_features(
        inputs.prices_monthly(spark, data_dir),
        inputs.weather_monthly(spark, data_dir),
        inputs.region_weather_monthly(spark, data_dir),
    )
    scored = shock_model.train_and_score_holdout(examples)
    Warehouse(spark, target).publish(
        "shock_model_quality", shock_model.evaluate_predictions(scored)
    )
    return scored
