"""Price trend, volatility and market analysis jobs.

If ``target`` is set, the trend and volatility reports read the mart published there.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staplewatch.operators import (
    browsing,
    cleaning,
    markets,
    segmentation,
    series,
    volatility,
)
from staplewatch.plans import inputs
from staplewatch.schemas import SERIES_MONTH_KEY
from staplewatch.sources.tables import read_table
from staplewatch.sources.warehouse import Warehouse

_TREND_COLUMNS = ("prev_month_price", "mom_pct_change", "rolling_3mo_avg")


def staple_trends(mart: DataFrame, commodity: str, by: Sequence[str] = ()) -> DataFrame:
    """Build the unsorted trend report for one commodity in a mart."""
    return volatility.series_trends(
        cleaning.filter_commodity(mart, commodity), by
    ).select(
        *by,
        "region",
        "month",
        *browsing.HISTORY_MEASURES,
        *_TREND_COLUMNS,
        "volatility_rank"
    )


def staple_analysis(
    spark: SparkSession,
    data_dir: str,
    commodity: str = inputs.DEFAULT_STAPLE,
    target: str | None = None,
) -> DataFrame:
    """Return one staple's lagged price, change, rolling mean and volatility rank by region."""
    report = staple_trends(inputs.mart(spark, data_dir, target), commodity)
    return browsing.sort_rows(report, "region", "month")


def series_trends(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the trend report for all commodities."""
    report = volatility.series_trends(inputs.prices_monthly(spark, data_dir, target))
    return report.select(
        *SERIES_MONTH_KEY,
        "avg_price",
        *_TREND_COLUMNS,
        "region_price_stddev",
        "volatility_rank"
    )


def calendar_aligned_trends(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute MoM and YoY changes on a monthly date spine, so gaps do not misalign the lags."""
    return series.calendar_aligned_trends(
        inputs.prices_monthly(spark, data_dir, target)
    )


def volatility_rank_series(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rank every region-commodity series by the standard deviation of its monthly price."""
    return volatility.volatility_rank_series(
        inputs.prices_monthly(spark, data_dir, target)
    )


def top_volatile(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the ten most volatile series among those with more than twelve months of data."""
    return volatility.top_volatile(inputs.prices_monthly(spark, data_dir, target))


def volatility_quartiles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign each commodity's regions to volatility quartiles."""
    return volatility.volatility_quartiles(
        inputs.prices_monthly(spark, data_dir, target)
    )


def series_segmentation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Segment the series by drift and volatility, and publish a profile of each segment."""
    segmented = segmentation.segment_series(inputs.prices_monthly(spark, data_dir))
    Warehouse(spark, target).publish(
        "segment_profiles", segmentation.segment_profiles(segmented)
    )
    return segmented


def matched_market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained national index per commodity from markets present in consecutive months."""
    prices = read_table(spark, data_dir, "prices")
    return markets.matched_market_index(markets.market_monthly(prices))


def coverage_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each commodity's trend adjusted for market coverage, including markets with gaps."""
    prices = read_table(spark, data_dir, "prices")
    return markets.coverage_adjusted_trend(markets.market_monthly(prices))


def retail_wholesale_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread of retail over wholesale prices in the same markets."""
    return markets.retail_wholesale_spread(read_table(spark, data_dir, "prices"))


def native_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly prices in the original units for commodities not sold by weight."""
    return cleaning.native_unit_prices(inputs.clean_quotes(spark, data_dir))
