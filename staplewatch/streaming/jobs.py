"""Incremental jobs that process all available source files and return the updated table.

Rerunning a job with the same ``target`` processes only the files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from staplewatch.plans.builds import MART, MartSources
from staplewatch.sources.tables import read_table, read_tables, stream_table
from staplewatch.sources.warehouse import Warehouse
from staplewatch.streaming import quotes, rollups


def stream_clean_quotes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean and deduplicate incoming quotes, then enrich them with rainfall and real prices."""
    warehouse = Warehouse(spark, target)
    updates = stream_table(spark, data_dir, "price_updates")
    weather, cpi = read_tables(spark, data_dir, "weather_daily", "cpi")
    quotes.start_clean_quotes(updates, weather, cpi, warehouse).awaitTermination()
    return warehouse.read(quotes.CLEAN_QUOTES)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute data quality metrics for incoming quotes by received date."""
    warehouse = Warehouse(spark, target)
    updates = stream_table(spark, data_dir, "price_updates")
    quotes.start_quality_monitor(updates, warehouse).awaitTermination()
    return warehouse.read(quotes.DAILY_QUALITY)


def stream_mart_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge new, late and corrected quotes into the published mart."""
    warehouse = Warehouse(spark, target)
    updates = stream_table(spark, data_dir, "price_updates")
    sources = MartSources.read(spark, data_dir)
    quotes.start_mart_upsert(updates, sources, warehouse).awaitTermination()
    return warehouse.read(MART)


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Score stored forecasts against incoming actual prices."""
    warehouse = Warehouse(spark, target)
    updates = stream_table(spark, data_dir, "price_updates")
    prices = read_table(spark, data_dir, "prices")
    quotes.start_forecast_errors(updates, prices, warehouse).awaitTermination()
    return warehouse.read(quotes.FORECAST_ERRORS)


def stream_weather_monthly(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Aggregate incoming daily weather readings by region and month."""
    warehouse = Warehouse(spark, target)
    readings = stream_table(spark, data_dir, "region_weather")
    rollups.start_weather_monthly(readings, warehouse).awaitTermination()
    return warehouse.read(rollups.REGION_WEATHER)


def stream_price_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest new price export files and update each country's monthly prices."""
    warehouse = Warehouse(spark, target)
    files = stream_table(spark, data_dir, "price_files")
    rollups.start_price_files(files, warehouse).awaitTermination()
    return warehouse.read(rollups.COUNTRY_PRICES).drop("price_sum")


def stream_latest_trend(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update each series' latest price, percent change and rolling mean from incoming quotes."""
    warehouse = Warehouse(spark, target)
    prices = stream_table(spark, data_dir, "prices")
    rollups.start_latest_trend(prices, warehouse).awaitTermination()
    return warehouse.read(rollups.LATEST_TREND).drop("recent")
