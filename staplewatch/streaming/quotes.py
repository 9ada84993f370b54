"""Streaming queries over incoming quote updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staplewatch.functions.calendar import month_start
from staplewatch.functions.units import price_per_kilogram
from staplewatch.operators import cleaning, forecasting, marts
from staplewatch.operators.quality import AUDITED_COLUMNS
from staplewatch.operators.updates import wholesale_updates
from staplewatch.plans.builds import MART, MartSources, ensure_mart
from staplewatch.plans.upserts import refresh_mart, merge_and_recompute_months
from staplewatch.schemas import SERIES_MONTH_KEY
from staplewatch.sources.warehouse import Draft, Warehouse
from staplewatch.streaming.runner import (
    deduplicate_updates,
    start_append_stream,
    start_stream,
    start_upsert_stream,
)

CLEAN_QUOTES = "clean_quotes"
DAILY_QUALITY = "daily_quality"
FORECASTS = "forecasts"
FORECAST_ERRORS = "forecast_errors"
FORECAST_OUTCOMES = "forecast_outcomes"

LATE_AFTER_DAYS = 60


def start_clean_quotes(
    updates: DataFrame,
    weather_daily: DataFrame,
    cpi: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append deduplicated wholesale updates with price per kilogram, rainfall and real price."""
    cleaned = cleaning.clean_prices(updates, "update_id", "market").select(
        "update_id", "region", "market", "commodity", "date", "price_per_kg"
    )
    deduped = deduplicate_updates(cleaned).withColumn("month", month_start("date"))
    joined = marts.join_cpi(
        marts.join_weather(deduped, marts.weather_monthly(weather_daily)), cpi
    )
    enriched = marts.deflate_prices(joined, "price_per_kg", "real_price_per_kg").select(
        *cleaned.columns, "rainfall_mm", "real_price_per_kg"
    )
    return start_append_stream(enriched, warehouse, CLEAN_QUOTES, every)


def start_quality_monitor(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count deliveries, distinct updates and their quality check failures by received date."""
    is_unconvertible = (
        F.col("pricetype") == cleaning.WHOLESALE
    ) & price_per_kilogram().isNull()
    checks = {
        **{name: F.isnull(column) for name, column in AUDITED_COLUMNS.items()},
        "excluded_rows": is_unconvertible,
        "late_updates": F.datediff("received_day", "date") > LATE_AFTER_DAYS,
    }
    deliveries = updates.withColumn("received_day", F.to_date("received_at"))
    flagged = deliveries.withColumns(checks).select(
        "received_day", "update_id", *checks
    )
    # The union has one row per delivery (null update_id) and one per distinct update (with flags).
    daily_metrics = (
        deduplicate_updates(flagged)
        .unionByName(deliveries.select("received_day"), allowMissingColumns=True)
        .groupBy("received_day")
        .agg(
            F.expr("count_if(update_id IS NULL) AS n_deliveries"),
            F.count("update_id").alias("n_updates"),
            *(F.count_if(name).alias(name) for name in checks),
        )
    )
    return start_upsert_stream(
        daily_metrics, warehouse, DAILY_QUALITY, ["received_day"], every
    )


def start_mart_upsert(
    updates: DataFrame,
    sources: MartSources,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Seed the mart from ``sources``, then insert, update and delete rows as updates arrive."""

    def refresh(draft: Draft, batch_df: DataFrame) -> None:
        refresh_mart(draft, sources, batch_df)

    mart = ensure_mart(warehouse, sources)
    return start_stream(
        wholesale_updates(updates), warehouse, MART, mart.schema, refresh, every
    )


def start_forecast_errors(
    updates: DataFrame,
    prices: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Publish forecasts from ``prices`` once, then score them against the latest quote updates."""

    def compute_errors(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
        return actuals.join(forecasts, list(SERIES_MONTH_KEY)).selectExpr(
            *SERIES_MONTH_KEY,
            "step",
            "forecast",
            "avg_price AS actual_price",
            "abs(avg_price - forecast) AS model_error",
            "abs(avg_price - last_price) AS baseline_error",
        )

    def score_batch(draft: Draft, batch_df: DataFrame) -> None:
        # Actuals come only from the updates, not from the historical quotes used to forecast.
        actuals = merge_and_recompute_months(draft, FORECAST_OUTCOMES, batch_df)
        errors = compute_errors(draft.read(FORECASTS), actuals)
        draft.upsert(
            FORECAST_ERRORS, errors, SERIES_MONTH_KEY, deleted=F.isnull("actual_price")
        )

    monthly_prices = marts.prices_monthly(cleaning.clean_prices(prices))
    if FORECASTS not in warehouse.current().tables:
        features = forecasting.forecast_features(monthly_prices)
        warehouse.publish(FORECASTS, forecasting.recursive_forecast(features))
    schema = compute_errors(warehouse.read(FORECASTS), monthly_prices).schema
    return start_stream(
        wholesale_updates(updates),
        warehouse,
        FORECAST_ERRORS,
        schema,
        score_batch,
        every,
    )
