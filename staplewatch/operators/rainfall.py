"""Rainfall anomalies and the correlation of lagged rainfall with price changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staplewatch.functions.numbers import EPSILON
from staplewatch.operators.marts import join_weather
from staplewatch.operators.series import calendar_change, drop_null_series_keys
from staplewatch.schemas import SERIES_KEY

LEADS = (1, 2)


def rainfall_anomaly(regional_weather: DataFrame) -> DataFrame:
    """Compute each region's rainfall anomaly from its calendar-month mean, and its YTD total."""
    seasonal_window = Window.partitionBy("region", F.month("month"))
    ytd_window = Window.partitionBy("region", F.year("month")).orderBy("month")
    return (
        regional_weather.selectExpr(
            "region", "month", "n_rain_readings AS n_days", "rainfall_mm"
        )
        .filter("n_days > 0")
        .repartition("region")
        .withColumn("normal_mm", F.avg("rainfall_mm").over(seasonal_window))
        .withColumn("anomaly_mm", F.expr("rainfall_mm - normal_mm"))
        .withColumn("year_to_date_mm", F.sum("rainfall_mm").over(ytd_window))
    )


def lagged_rainfall(
    weather: DataFrame,
    prefix: str,
    by: Sequence[str] = (),
    leads: Sequence[int] = LEADS,
    measure: str = "rainfall_mm",
) -> DataFrame:
    """Return one row per month with ``<prefix>_<k>``, the rainfall lagged by k calendar months."""
    return (
        weather.withColumn("_lead", F.explode(F.lit(list(leads))))
        .groupBy(*by, F.add_months("month", "_lead").alias("month"))
        .agg(
            *(
                F.expr(f"max(if(_lead = {k}, {measure}, NULL)) AS {prefix}_{k}")
                for k in leads
            )
        )
    )


def rainfall_lead_correlation(
    monthly: DataFrame,
    national_weather: DataFrame,
    regional_weather: DataFrame | None = None,
    leads: Sequence[int] = LEADS,
    min_pairs: int = 3,
) -> DataFrame:
    """Correlate each series' monthly price changes with lagged national or regional rainfall."""
    prices = drop_null_series_keys(monthly)
    sources = ["national"]
    if regional_weather is not None:
        regional_rain = lagged_rainfall(regional_weather, "regional", ["region"], leads)
        prices = prices.join(regional_rain, ["region", "month"], "left")
        sources.append("regional")
    national_rain = lagged_rainfall(national_weather, "national", leads=leads)
    changes = join_weather(calendar_change(prices), national_rain)
    stack_rows = [
        f"'{source}', {k}L, {source}_{k}" for source in sources for k in leads
    ]
    unpivot_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (weather_source, lead_months, rain)"
    correlation = f"""
        CASE WHEN least(stddev(change), stddev(rain)) >= {EPSILON}
             THEN try_divide(covar_samp(change, rain), stddev(change) * stddev(rain))
        END AS correlation"""
    return (
        changes.selectExpr(*SERIES_KEY, "mom_pct_change AS change", unpivot_expr)
        .filter("change IS NOT NULL AND rain IS NOT NULL")
        .groupBy(*SERIES_KEY, "weather_source", "lead_months")
        .agg(F.count("*").alias("n_pairs"), F.expr(correlation))
        .filter(F.col("n_pairs") >= min_pairs)
    )
