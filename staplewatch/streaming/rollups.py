"""Streaming queries that incrementally maintain monthly rollups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from staplewatch.distributed.joins import null_safe_join, prefilter_by_keys
from staplewatch.distributed.workspace import run_concurrently
from staplewatch.functions.numbers import pct_change
from staplewatch.operators import cleaning, marts
from staplewatch.operators.series import ROLLING_ROWS, drop_null_series_keys
from staplewatch.schemas import SERIES_KEY, SERIES_MONTH_KEY
from staplewatch.sources import price_files
from staplewatch.sources.warehouse import Draft, Warehouse
from staplewatch.streaming.runner import start_stream, start_upsert_stream

REGION_WEATHER = "region_weather_monthly"
COUNTRY_PRICES = "country_prices_monthly"
COUNTRY_PRICE_REJECTS = "country_price_rejects"
INGESTED_FILES = "ingested_files"
LATEST_TREND = "latest_trend"


def start_weather_monthly(
    readings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert monthly weather aggregates per region, counting duplicate days once."""
    monthly = marts.region_weather_monthly(readings).drop("n_rain_readings")
    return start_upsert_stream(
        monthly, warehouse, REGION_WEATHER, ["region", "month"], every
    )


def start_price_files(
    files: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge the quotes from each incoming file into its country's monthly prices.

    The totals, quarantined rows and ingested file IDs are committed in one release, so ingestion
    is idempotent when a file is redelivered.
    """
    key = ["country", *SERIES_MONTH_KEY]

    def upsert_monthly_prices(draft: Draft, quotes: DataFrame) -> None:
        cleaned = cleaning.clean_prices(quotes, "country")
        incoming = marts.monthly_totals(cleaned, ["country"]).filter("n_quotes > 0")
        existing = prefilter_by_keys(draft.read(COUNTRY_PRICES), incoming, key)
        existing = existing.selectExpr(
            *key, "n_quotes AS held_quotes", "price_sum AS held_sum"
        )
        totals = null_safe_join(incoming, existing, key, "left").selectExpr(
            *key,
            "n_quotes + coalesce(held_quotes, 0) AS n_quotes",
            "price_sum + coalesce(held_sum, 0) AS price_sum",
        )
        draft.upsert(
            COUNTRY_PRICES,
            totals.selectExpr("*", "price_sum / n_quotes AS avg_price"),
            key,
        )

    def ingest(draft: Draft, batch_df: DataFrame) -> None:
        draft.declare(INGESTED_FILES, batch_df.select("file_id").schema)
        ingested_ids = prefilter_by_keys(
            draft.read(INGESTED_FILES), batch_df, ["file_id"]
        )
        new_files = batch_df.dropDuplicates(["file_id"]).join(
            ingested_ids, "file_id", "left_anti"
        )
        columns = [
            "country",
            *price_files.REQUIRED_COLUMNS,
            *price_files.REJECT_COLUMNS,
        ]
        parsed = draft.hold(price_files.parse_price_files(new_files).select(*columns))
        run_concurrently(
            draft.spark,
            lambda: upsert_monthly_prices(draft, price_files.accepted_quotes(parsed)),
            lambda: draft.append(
                COUNTRY_PRICE_REJECTS, price_files.rejected_lines(parsed)
            ),
            lambda: draft.append(INGESTED_FILES, new_files.select("file_id")),
        )

    schema = (
        "country string, region string, commodity string, month date,"
        " n_quotes bigint, price_sum double, avg_price double"
    )
    return start_stream(
        files, warehouse, COUNTRY_PRICES, StructType.fromDDL(schema), ingest, every
    )


def start_latest_trend(
    quotes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each series' latest price, percent change and rolling mean, in any arrival order.

    The ``recent`` column stores the totals for each series' latest three months. No other state is
    needed: quotes are append-only, so a month evicted from the window cannot re-enter it.
    """

    def refresh(draft: Draft, batch_df: DataFrame) -> None:
        incoming = drop_null_series_keys(marts.monthly_totals(batch_df))
        incoming = _collect_recent_months(incoming.filter("n_quotes > 0"))
        state = prefilter_by_keys(draft.read(LATEST_TREND), incoming, SERIES_KEY)
        totals = (
            incoming.join(
                state.selectExpr(*SERIES_KEY, "recent AS held"),
                list(SERIES_KEY),
                "left",
            )
            .selectExpr(*SERIES_KEY, "inline(concat(recent, coalesce(held, array())))")
            .groupBy(*SERIES_MONTH_KEY)
            .agg(
                F.sum("n_quotes").alias("n_quotes"),
                F.sum("price_sum").alias("price_sum"),
            )
        )
        draft.upsert(
            LATEST_TREND,
            _compute_latest_trend(_collect_recent_months(totals)),
            SERIES_KEY,
        )

    schema = (
        "region string, commodity string, last_month date, avg_price double,"
        " prev_month_price double, mom_pct_change double, rolling_3mo_avg double,"
        " recent array<struct<month: date, n_quotes: bigint, price_sum: double>>"
    )
    # Select on the stream for column pruning; a select inside a micro-batch is not pushed down.
    prices = cleaning.clean_prices(quotes).select(*SERIES_KEY, "date", "price_per_kg")
    return start_stream(
        prices, warehouse, LATEST_TREND, StructType.fromDDL(schema), refresh, every
    )


def _collect_recent_months(totals: DataFrame) -> DataFrame:
    """Return one row per series with an array of its latest monthly totals, newest first."""
    recency_window = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("month"))
    months = F.collect_list(F.struct("month", "n_quotes", "price_sum"))
    return (
        totals.withColumn("age", F.row_number().over(recency_window))
        .filter(F.col("age") <= ROLLING_ROWS)
        .groupBy(*SERIES_KEY)
        .agg(F.sort_array(months, asc=False).alias("recent"))
    )


def _compute_latest_trend(series: DataFrame) -> DataFrame:
    prices = series.selectExpr(
        "*", "transform(recent, m -> m.price_sum / m.n_quotes) AS prices"
    )
    latest_price = F.get("prices", 0)
    previous_price = F.get("prices", 1)
    return prices.select(
        *SERIES_KEY,
        F.expr("recent[0].month AS last_month"),
        latest_price.alias("avg_price"),
        previous_price.alias("prev_month_price"),
        pct_change(latest_price, previous_price).alias("mom_pct_change"),
        F.expr(
            "aggregate(prices, 0D, (sum, p) -> sum + p) / size(prices) AS rolling_3mo_avg"
        ),
        "recent",
    )
