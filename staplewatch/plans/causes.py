"""Jobs that analyse price drivers: weather, inflation, exchange rates and seasonality."""

from pyspark.sql import DataFrame, SparkSession

from staplewatch.operators import causes, rainfall
from staplewatch.plans import inputs
from staplewatch.sources.tables import read_table


def price_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute shares of each commodity's price variation to weather, inflation and seasonality."""
    return causes.price_attribution(
        inputs.prices_monthly(spark, data_dir),
        inputs.weather_monthly(spark, data_dir),
        read_table(spark, data_dir, "cpi"),
    )


def inflation_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series' nominal price change into inflation and real change."""
    cpi = read_table(spark, data_dir, "cpi")
    return causes.inflation_decomposition(inputs.prices_monthly(spark, data_dir), cpi)


def implied_exchange_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly USD exchange rate implied by the quotes."""
    return causes.implied_exchange_rate(read_table(spark, data_dir, "prices"))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commodity's seasonal price index by month of the year."""
    return causes.seasonal_profile(inputs.prices_monthly(spark, data_dir))


def rainfall_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's monthly rainfall with its seasonal average."""
    return rainfall.rainfall_anomaly(inputs.region_weather_monthly(spark, data_dir))


def rainfall_lead_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each series' price changes with national and regional rainfall 1-2 months earlier."""
    return rainfall.rainfall_lead_correlation(
        inputs.prices_monthly(spark, data_dir),
        inputs.weather_monthly(spark, data_dir),
        inputs.region_weather_monthly(spark, data_dir),
    )
