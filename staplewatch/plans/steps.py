"""Individual steps of the larger jobs, for inspecting intermediate tables."""

from pyspark.sql import DataFrame, SparkSession

from staplewatch.distributed.workspace import checkpoint_rows
from staplewatch.operators import (
    browsing,
    cleaning,
    forecasting,
    marts,
    pooled,
    quality,
    series,
    volatility,
)
from staplewatch.plans import audits, forecasts, inputs
from staplewatch.plans.inputs import DEFAULT_STAPLE
from staplewatch.schemas import SERIES_KEY, SERIES_MONTH_KEY
from staplewatch.sources import payloads
from staplewatch.sources.tables import read_table


def scan_weather_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse daily records from all valid weather payloads without writing any output."""
    decoded = payloads.decode_weather(read_table(spark, data_dir, "weather_payloads"))
    return payloads.accepted_records(decoded).drop("fetched_at")


def project_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all quotes to the seven columns used in analysis."""
    return cleaning.project_prices(read_table(spark, data_dir, "prices"))


def filter_pricetype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wholesale quotes before unit conversion."""
    return cleaning.filter_pricetype(project_prices(spark, data_dir))


def filter_convertible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's input quotes: wholesale quotes convertible to a price per kilogram."""
    return cleaning.filter_convertible(inputs.clean_quotes(spark, data_dir))


def filter_commodity(
    spark: SparkSession, data_dir: str, commodity: str = DEFAULT_STAPLE
) -> DataFrame:
    """Filter the mart to one staple."""
    return cleaning.filter_commodity(inputs.mart(spark, data_dir), commodity)


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join monthly prices to national weather on month."""
    weather = inputs.weather_monthly(spark, data_dir)
    return marts.join_weather(inputs.prices_monthly(spark, data_dir), weather)


def join_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join monthly prices to CPI on year."""
    cpi = read_table(spark, data_dir, "cpi")
    return marts.join_cpi(inputs.prices_monthly(spark, data_dir), cpi)


def deflate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly prices in nominal and real terms."""
    return marts.deflate_prices(join_cpi(spark, data_dir))


def sorted_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the mart by region, commodity and month."""
    return browsing.sort_rows(inputs.mart(spark, data_dir), *SERIES_MONTH_KEY)


def mart_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the sorted mart."""
    return browsing.preview(inputs.mart(spark, data_dir), SERIES_MONTH_KEY)


def distinct_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct commodities in the mart, sorted."""
    return browsing.distinct_values(filter_convertible(spark, data_dir), "commodity")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw quotes."""
    return quality.row_count(read_table(spark, data_dir, "prices"))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the quote columns used in joins and aggregations."""
    return quality.null_audit(read_table(spark, data_dir, "prices"))


def quality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate quote keys and unconvertible wholesale quotes."""
    duplicates = audits.duplicate_keys(spark, data_dir)
    return quality.quality_totals(duplicates, audits.excluded_units(spark, data_dir))


def lag_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly prices with the price lagged by one row within each series."""
    return series.lag_price(inputs.prices_monthly(spark, data_dir))


def mom_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly prices with the percent change from the previous row."""
    return series.mom_change(inputs.prices_monthly(spark, data_dir))


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly prices with a three-row rolling mean."""
    return series.rolling_mean(inputs.prices_monthly(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop monthly rows that are missing the lagged price or the rolling mean."""
    features = series.rolling_mean(lag_price(spark, data_dir))
    return series.drop_incomplete(features, ["prev_month_price", "rolling_3mo_avg"])


def min_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly prices for series with enough history to forecast."""
    prices = series.drop_null_series_keys(inputs.prices_monthly(spark, data_dir))
    return series.filter_min_history(prices, forecasting.MIN_HISTORY).select(
        *prices.columns
    )


def series_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price standard deviation and month count for each series."""
    return volatility.series_volatility(inputs.prices_monthly(spark, data_dir))


def volatility_min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price standard deviation for series with more than twelve months of data."""
    return volatility.volatility_min_support(inputs.prices_monthly(spark, data_dir))


def region_volatility(
    spark: SparkSession, data_dir: str, commodity: str = DEFAULT_STAPLE
) -> DataFrame:
    """Compute one staple's price standard deviation by region."""
    stddevs = volatility.series_volatility(_staple_prices(spark, data_dir, commodity))
    return stddevs.selectExpr("region", "price_stddev AS region_price_stddev")


def partition_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly prices with the standard deviation over each full series."""
    return volatility.partition_stddev(inputs.prices_monthly(spark, data_dir))


def attach_volatility(
    spark: SparkSession, data_dir: str, commodity: str = DEFAULT_STAPLE
) -> DataFrame:
    """Add the regional standard deviation to one staple's monthly prices, dropping null regions."""
    prices = checkpoint_rows(_staple_prices(spark, data_dir, commodity))
    return volatility.attach_volatility(prices, volatility.series_volatility(prices))


def volatility_rank_rows(
    spark: SparkSession, data_dir: str, commodity: str = DEFAULT_STAPLE
) -> DataFrame:
    """Rank one staple's monthly rows by their region's price standard deviation."""
    return volatility.volatility_rank_rows(_staple_prices(spark, data_dir, commodity))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chronological train/test split for each series."""
    return forecasts.forecast_features(spark, data_dir).select(
        *SERIES_MONTH_KEY, "is_train"
    )


def naive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test months with the previous price as the baseline prediction."""
    scored = forecasting.naive_baseline(forecasts.forecast_features(spark, data_dir))
    return scored.filter("NOT is_train").select(
        *SERIES_MONTH_KEY, "avg_price", "baseline"
    )


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the naive baseline's mean absolute error per series, as a benchmark for models."""
    scored = forecasting.naive_baseline(forecasts.forecast_features(spark, data_dir))
    return scored.groupBy(*SERIES_KEY).agg(
        forecasting.mean_absolute_error("baseline").alias("mae")
    )


def pooled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pooled model and baseline predictions for each commodity's test months."""
    scored = pooled.pooled_predictions(forecasts.pooled_split(spark, data_dir))
    return scored.select(*SERIES_MONTH_KEY, "avg_price", "predicted", "baseline")


def model_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each series' model against the baseline, without refitting or forecasting."""
    scored = forecasting.backtest_predictions(
        forecasts.forecast_features(spark, data_dir)
    )
    return forecasting.model_vs_baseline(scored, SERIES_KEY)


def bridge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' forecast line: its last observed price and a three-month forecast."""
    forecast_paths = forecasting.forecast_paths(inputs.series_features(spark, data_dir))
    return browsing.bridge_forecast(forecast_paths)


def stitch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine history and forecast lines on one time axis, without publishing them."""
    mart = checkpoint_rows(inputs.mart(spark, data_dir))
    forecast_paths = forecasting.forecast_paths(forecasting.forecast_features(mart))
    return browsing.stitch_forecast(mart, forecast_paths)


def _staple_prices(spark: SparkSession, data_dir: str, commodity: str) -> DataFrame:
    return cleaning.filter_commodity(inputs.prices_monthly(spark, data_dir), commodity)
