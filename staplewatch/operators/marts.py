"""Monthly aggregations and the mart that joins prices, weather and CPI.

``by`` lists additional key columns, such as ``country`` for multi-country feeds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplewatch.distributed.joins import broadcast_if_small
from staplewatch.functions.calendar import calendar_year, month_start
from staplewatch.functions.numbers import nan_to_null
from staplewatch.schemas import SERIES_KEY, SERIES_MONTH_KEY

MART_COLUMNS = (
    *SERIES_MONTH_KEY,
    "avg_price",
    "rainfall_mm",
    "avg_temp_c",
    "cpi",
    "real_price",
)


def monthly_totals(cleaned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_quotes`` and ``price_sum`` over the non-null prices per series and month.

    Totals are additive across batches. Months with only null prices have a count of zero.
    """
    return cleaned.groupBy(*by, *SERIES_KEY, month_start("date").alias("month")).agg(
        F.count("price_per_kg").alias("n_quotes"),
        F.sum("price_per_kg").alias("price_sum"),
    )


def prices_monthly(cleaned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the unweighted mean price per kg by region, commodity and month, keeping null keys."""
    # Filtering after the aggregation evaluates the unit conversion once rather than twice.
    totals = monthly_totals(cleaned, by).filter("n_quotes > 0")
    return totals.selectExpr(
        *by, *SERIES_MONTH_KEY, "price_sum / n_quotes AS avg_price"
    )


def weather_monthly(weather_daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute monthly rainfall and mean daily maximum temperature; partial months are unscaled."""
    return weather_daily.groupBy(*by, month_start("time").alias("month")).agg(
        F.sum(nan_to_null("precipitation_sum")).alias("rainfall_mm"),
        F.avg(nan_to_null("temperature_2m_max")).alias("avg_temp_c"),
    )


def region_weather_monthly(region_weather: DataFrame) -> DataFrame:
    """Deduplicate daily weather readings and aggregate them by region and month.

    Duplicates are exact copies, so a month has at most 31 distinct readings. ``collect_set``
    deduplicates them before the only shuffle, and also works on streaming DataFrames.
    """
    reading = F.struct(
        F.dayofmonth("time").alias("day"),
        nan_to_null("precipitation_sum").alias("rain"),
        nan_to_null("temperature_2m_max").alias("heat"),
    )

    def sum_array(array_col: str) -> str:
        return f"aggregate({array_col}, double(NULL), (sum, value) -> coalesce(sum, 0D) + value)"

    return (
        region_weather.groupBy(
            F.col("admin1").alias("region"), month_start("time").alias("month")
        )
        .agg(F.collect_set(reading).alias("days"))
        .selectExpr(
            "*", "array_compact(days.rain) AS rain", "array_compact(days.heat) AS heat"
        )
        .selectExpr(
            "region",
            "month",
            "bigint(size(days)) AS n_days",
            "bigint(size(rain)) AS n_rain_readings",
            f"{sum_array('rain')} AS rainfall_mm",
            f"try_divide({sum_array('heat')}, size(heat)) AS avg_temp_c",
        )
    )


def join_weather(
    monthly: DataFrame, weather: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join monthly ``weather``; unmatched months get nulls."""
    joined = monthly.join(_calendar_lookup(weather, by), [*by, "month"], "left")
    return joined.select(*dict.fromkeys(monthly.columns + weather.columns))


def join_cpi(monthly: DataFrame, cpi: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Left join annual ``cpi`` on calendar year, without interpolating or rebasing it."""
    annual_cpi = cpi.select(
        *by, F.col("year").alias("_year"), nan_to_null("fp_cpi_totl").alias("cpi")
    )
    return (
        monthly.withColumn("_year", calendar_year("month"))
        .join(_calendar_lookup(annual_cpi, by), [*by, "_year"], "left")
        .drop("_year")
    )


def deflate_prices(
    df: DataFrame, price_col: str = "avg_price", name: str = "real_price"
) -> DataFrame:
    """Add the price deflated to the CPI base year; null when ``cpi`` is missing or zero."""
    return df.withColumn(name, F.try_divide(price_col, F.col("cpi") / 100))


def region_month_mart(
    monthly: DataFrame, weather: DataFrame, cpi: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Enrich monthly prices with national weather, CPI and the real price."""
    joined = join_cpi(join_weather(monthly, weather, by), cpi, by)
    return deflate_prices(joined).select(*by, *MART_COLUMNS)


def regional_weather_mart(
    monthly: DataFrame, weather: DataFrame, cpi: DataFrame
) -> DataFrame:
    """Build the mart with regional monthly weather, whose size grows with the number of regions."""
    joined = join_cpi(monthly.join(weather, ["region", "month"], "left"), cpi)
    return deflate_prices(joined).select(*MART_COLUMNS)


def _calendar_lookup(lookup: DataFrame, by: Sequence[str]) -> DataFrame:
    """Broadcast a monthly or yearly lookup, checking its size if extra keys could make it large."""
    return broadcast_if_small(lookup) if by else F.broadcast(lookup)
