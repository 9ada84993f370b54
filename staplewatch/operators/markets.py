"""Market-level comparisons: like-for-like price indexes and the retail-wholesale spread."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplewatch.distributed.fixed_effects import fit_period_effects
from staplewatch.functions.calendar import month_start
from staplewatch.functions.numbers import positive_or_null
from staplewatch.functions.units import price_per_kilogram
from staplewatch.operators.cleaning import (
    RETAIL,
    WHOLESALE,
    clean_prices,
    project_prices,
)
from staplewatch.operators.series import (
    calendar_change,
    drop_incomplete,
    expanding_series_window,
)
from staplewatch.schemas import SERIES_KEY, SERIES_MONTH_KEY

MARKET_SERIES_KEY = ("commodity", "market_id")


def market_monthly(prices: DataFrame) -> DataFrame:
    """Average the positive wholesale prices per kilogram by commodity, market and month."""
    return (
        drop_incomplete(clean_prices(prices, "market_id"), [*MARKET_SERIES_KEY, "date"])
        .groupBy(*MARKET_SERIES_KEY, month_start("date").alias("month"))
        .agg(F.avg(positive_or_null("price_per_kg")).alias("avg_price"))
        .filter("avg_price IS NOT NULL")
    )


def matched_market_index(market_prices: DataFrame) -> DataFrame:
    """Compute a chained index per commodity from markets priced in two consecutive months."""
    links = (
        calendar_change(market_prices, MARKET_SERIES_KEY)
        .groupBy("commodity", "month")
        .agg(
            F.count("*").alias("n_markets"),
            F.count("prev_month_price").alias("n_matched"),
            F.expr("coalesce(avg(ln(avg_price / prev_month_price)), 0D) AS _log_link"),
        )
    )
    chained_index = 100 * F.exp(
        F.sum("_log_link").over(expanding_series_window(["commodity"]))
    )
    indexed = links.withColumns(
        {"link": F.exp("_log_link"), "chained_index": chained_index}
    )
    return indexed.drop("_log_link")


def coverage_adjusted_trend(market_prices: DataFrame) -> DataFrame:
    """Compute each commodity's price index before and after adjusting for market coverage.

    Log prices are fitted with market and month fixed effects. Both indexes are 100 in the base
    month, the latest with the most markets. The adjusted index is null for months that are not
    connected to the base month through shared markets.
    """
    log_prices = market_prices.withColumn("log_price", F.log("avg_price"))
    return fit_period_effects(
        log_prices, "commodity", "market_id", "month", "log_price"
    ).selectExpr(
        "commodity",
        "month",
        "n_units AS n_markets",
        "100 * exp(raw_effect) AS raw_index",
        "100 * exp(effect) AS adjusted_index",
    )


def retail_wholesale_spread(prices: DataFrame) -> DataFrame:
    """Compute the retail markup over wholesale across markets that quote both in a month."""
    quotes = (
        drop_incomplete(
            project_prices(prices, "market"), [*SERIES_KEY, "market", "date"]
        )
        .filter(F.col("pricetype").isin(WHOLESALE, RETAIL))
        .withColumn("per_kg", positive_or_null(price_per_kilogram()))
    )
    paired_prices = (
        quotes.groupBy(*SERIES_KEY, "market", month_start("date").alias("month"))
        .agg(
            F.avg(F.when(F.col("pricetype") == WHOLESALE, F.col("per_kg"))).alias(
                "wholesale"
            ),
            F.avg(F.when(F.col("pricetype") == RETAIL, F.col("per_kg"))).alias(
                "retail"
            ),
        )
        .filter("wholesale IS NOT NULL AND retail IS NOT NULL")
    )
    return paired_prices.groupBy(*SERIES_MONTH_KEY).agg(
        F.count("*").alias("n_markets"),
        F.avg("wholesale").alias("wholesale_per_kg"),
        F.avg("retail").alias("retail_per_kg"),
        F.expr("100 * (avg(retail) / avg(wholesale) - 1) AS spread_pct"),
    )
