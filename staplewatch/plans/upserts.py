"""Incremental upserts into stored tables, rewriting only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplewatch.operators import marts, updates
from staplewatch.plans.builds import MART, MART_QUOTES, MartSources, get_or_build_mart
from staplewatch.schemas import (
    QUOTE_COLUMNS,
    QUOTE_KEY,
    SERIES_MONTH_KEY,
    UPDATE_VERSION,
)
from staplewatch.sources.partitioning import Partitioning
from staplewatch.sources.tables import read_table, read_tables
from staplewatch.sources.warehouse import Draft, Warehouse

CURRENT_PRICES = "current_prices"

# All quotes that contribute to a monthly price are in the same partition.
BY_MONTH_AND_SERIES = Partitioning(["admin1", "commodity"], "date")


def upsert_newer_rows(
    draft: Draft,
    name: str,
    incoming: DataFrame,
    key: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Upsert and return the incoming rows that are newer than their stored versions."""
    draft.declare(name, incoming.schema)
    newer = updates.filter_newer_than_stored(
        incoming, draft.read(name, incoming), key, version_columns
    )
    return draft.upsert(name, newer, key)


def init_current_prices(draft: Draft, prices: DataFrame) -> DataFrame:
    """Initialize the current prices table from a full load, which any update supersedes."""
    stored = draft.write(
        CURRENT_PRICES, updates.with_null_version(prices.select(*QUOTE_COLUMNS))
    )
    draft.partition_on_merge(CURRENT_PRICES, BY_MONTH_AND_SERIES)
    return stored


def merge_price_updates(draft: Draft, price_updates: DataFrame) -> DataFrame:
    """Upsert the latest update for each quote key, and return the full table."""
    price_updates = price_updates.select(*QUOTE_COLUMNS, *UPDATE_VERSION)
    upsert_newer_rows(draft, CURRENT_PRICES, price_updates, QUOTE_KEY, UPDATE_VERSION)
    return draft.read(CURRENT_PRICES)


def merge_and_recompute_months(
    draft: Draft, name: str, price_updates: DataFrame
) -> DataFrame:
    """Merge updates into a table of wholesale quotes, and recompute the affected monthly prices."""
    price_updates = updates.wholesale_updates(price_updates)
    draft.declare(name, price_updates.schema, BY_MONTH_AND_SERIES)
    upserted = upsert_newer_rows(draft, name, price_updates, QUOTE_KEY, UPDATE_VERSION)
    return updates.recompute_affected_months(draft.read(name, upserted), upserted)


def refresh_mart(
    draft: Draft, sources: MartSources, price_updates: DataFrame
) -> DataFrame:
    """Apply quote updates to the mart built from ``sources``, and return the changed rows.

    The first refresh stores the wholesale quotes alongside the mart. Later refreshes read and
    write only the affected partitions.
    """
    if MART_QUOTES not in draft.tables:
        quotes = updates.wholesale_updates(updates.with_null_version(sources.prices))
        draft.write(MART_QUOTES, quotes)
        draft.partition_on_merge(MART_QUOTES, BY_MONTH_AND_SERIES)
    weather = marts.weather_monthly(sources.weather_daily)
    monthly_prices = merge_and_recompute_months(draft, MART_QUOTES, price_updates)
    old_mart = draft.read(MART, updates.affected_series_months(price_updates))
    mart_updates = marts.region_month_mart(monthly_prices, weather, sources.cpi)
    mart_updates = draft.upsert(
        MART, mart_updates, SERIES_MONTH_KEY, deleted=F.isnull("avg_price")
    )
    return updates.mart_changes(old_mart, mart_updates)


def upsert_price_updates(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected quotes, creating the table on the first run."""
    prices, price_updates = read_tables(spark, data_dir, "prices", "price_updates")
    warehouse = Warehouse(spark, target)
    if CURRENT_PRICES not in warehouse.current().tables:
        with warehouse.release() as draft:
            init_current_prices(draft, prices)
    with warehouse.release() as draft:
        return merge_price_updates(draft, price_updates).drop("received_at")


def incremental_mart_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored mart from the quote updates, and return the changed rows."""
    warehouse = Warehouse(spark, target)
    sources = MartSources.read(spark, data_dir)
    price_updates = read_table(spark, data_dir, "price_updates")
    get_or_build_mart(
        warehouse, data_dir, updates.affected_series_months(price_updates), merging=True
    )
    with warehouse.release() as draft:
        return refresh_mart(draft, sources, price_updates)
