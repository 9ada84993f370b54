"""Shared job inputs, computed lazily from the source tables.

If ``target`` is set, inputs are read from the mart published there instead, so they include any
merged or streamed updates. The mart is built first if it does not exist.
"""

from pyspark.sql import DataFrame, SparkSession

from staplewatch.operators import cleaning, forecasting, marts
from staplewatch.plans.builds import MartSources, get_or_build_mart
from staplewatch.schemas import SERIES_MONTH_KEY
from staplewatch.sources.tables import read_table
from staplewatch.sources.warehouse import Warehouse

DEFAULT_STAPLE = "Maize"
DEFAULT_REGION = "GREATER VELMORAN"


def clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wholesale quotes with their prices per kilogram."""
    return cleaning.clean_prices(read_table(spark, data_dir, "prices"))


def prices_monthly(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the mean wholesale price per kilogram by region, commodity and month."""
    if target:
        return mart(spark, data_dir, target).select(*SERIES_MONTH_KEY, "avg_price")
    return marts.prices_monthly(clean_quotes(spark, data_dir))


def weather_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate national rainfall and temperature by month."""
    return marts.weather_monthly(read_table(spark, data_dir, "weather_daily"))


def region_weather_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rainfall and temperature by region and month."""
    return marts.region_weather_monthly(read_table(spark, data_dir, "region_weather"))


def mart(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Return the mart.

    Without a target it is not materialized, and filters are pushed down to the quote scan.
    """
    if target:
        return get_or_build_mart(Warehouse(spark, target), data_dir)
    return MartSources.read(spark, data_dir).mart()


def series_features(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build features for every series with enough history to forecast."""
    return forecasting.forecast_features(prices_monthly(spark, data_dir, target))


def series_outlook(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the scorecard, model and forecasts, one row per series with enough history."""
    return forecasting.series_outlook(series_features(spark, data_dir, target))
