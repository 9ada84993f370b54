"""Resolve new, late and corrected rows to their latest version and compute the mart changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplewatch.distributed.joins import (
    null_safe_join,
    get_latest_per_key,
    prefilter_by_keys,
    anti_join_on_key,
)
from staplewatch.functions.calendar import month_start
from staplewatch.functions.numbers import EPSILON
from staplewatch.operators.cleaning import clean_prices, filter_pricetype
from staplewatch.operators.marts import monthly_totals
from staplewatch.operators.series import drop_incomplete
from staplewatch.schemas import QUOTE_KEY, SERIES_MONTH_KEY, UPDATE_VERSION

_PRICING_COLUMNS = (*QUOTE_KEY, "priceflag", "unit", "price")


def wholesale_updates(updates: DataFrame) -> DataFrame:
    """Select the wholesale updates and the columns that affect monthly prices."""
    return filter_pricetype(updates).select(*_PRICING_COLUMNS, *UPDATE_VERSION)


def with_null_version(prices: DataFrame) -> DataFrame:
    """Add null version columns to quotes from a full load, so that any update supersedes them."""
    return prices.selectExpr(
        "*",
        "CAST(NULL AS timestamp_ntz) AS received_at",
        "CAST(NULL AS bigint) AS update_id",
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each quote key, deduplicating redelivered records."""
    return get_latest_per_key(updates, QUOTE_KEY, UPDATE_VERSION)


def filter_newer_than_stored(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest incoming row per key, unless the stored version is the same or newer.

    Upserting only these rows makes a merge idempotent and independent of batch order.
    """
    latest = get_latest_per_key(incoming, key, version)
    versioned = drop_incomplete(stored, version)
    if versioned.isEmpty():
        return latest
    stored_versions = prefilter_by_keys(versioned, incoming, key).select(
        *key, F.struct(*version).alias("_held")
    )
    return (
        null_safe_join(latest, stored_versions, key, "left")
        .filter(F.isnull("_held") | (F.struct(*version) > F.col("_held")))
        .drop("_held")
    )


def apply_quote_updates(prices: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert deduplicated updates, replacing all existing quotes with the same key."""
    return anti_join_on_key(prices, updates, QUOTE_KEY).union(
        updates.select(*prices.columns)
    )


def affected_series_months(quotes: DataFrame) -> DataFrame:
    """Return the distinct series-month keys of the wholesale quotes."""
    series_months = filter_pricetype(quotes).select(
        "admin1", "commodity", month_start("date")
    )
    return series_months.toDF(*SERIES_MONTH_KEY).distinct()


def recompute_affected_months(quotes: DataFrame, incoming: DataFrame) -> DataFrame:
    """Recompute ``avg_price`` from the current ``quotes`` for each series-month in ``incoming``.

    The price is null where no usable quote remains. The mean is fully recomputed because
    subtracting a replaced outlier from a running sum would leave floating-point error.
    """
    month = month_start("date")
    key = ["admin1", "commodity", "_month"]
    incoming_wholesale = filter_pricetype(incoming).withColumn("_month", month)
    quotes = prefilter_by_keys(
        quotes.withColumn("_month", month), incoming_wholesale, key
    )
    # Aggregate to one row per series-month first, so that hot quote keys cannot skew the join.
    totals = monthly_totals(clean_prices(quotes))
    return null_safe_join(
        totals, affected_series_months(incoming), SERIES_MONTH_KEY, "left_semi"
    ).selectExpr(*SERIES_MONTH_KEY, "try_divide(price_sum, n_quotes) AS avg_price")


def mart_changes(old_mart: DataFrame, revised: DataFrame) -> DataFrame:
    """Diff revised rows against the old mart, labelling changes as inserted, updated or deleted."""
    affected = prefilter_by_keys(old_mart, revised, SERIES_MONTH_KEY)
    old_prices = affected.selectExpr(*SERIES_MONTH_KEY, "avg_price AS old_avg_price")
    change_type_sql = f"""
        CASE WHEN old_avg_price IS NULL AND avg_price IS NOT NULL THEN 'inserted'
             WHEN old_avg_price IS NOT NULL AND avg_price IS NULL THEN 'deleted'
             WHEN abs(avg_price - old_avg_price) > {EPSILON} THEN 'updated'
        END AS change"""
    return (
        null_safe_join(revised, old_prices, SERIES_MONTH_KEY, "left")
        .selectExpr(
            *SERIES_MONTH_KEY,
            change_type_sql,
            "old_avg_price",
            "avg_price AS new_avg_price",
            "real_price AS new_real_price",
        )
        .filter("change IS NOT NULL")
    )
