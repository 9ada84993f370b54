"""Jobs that build and publish the mart and its intermediate tables."""

import logging
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplewatch.distributed.workspace import default_settings, run_concurrently
from staplewatch.errors import BuildError, PublishConflict
from staplewatch.operators import browsing, cleaning, marts
from staplewatch.schemas import SERIES_KEY
from staplewatch.sources.partitioning import Partitioning
from staplewatch.sources.tables import read_table, read_tables
from staplewatch.sources.warehouse import Draft, Warehouse

MART = "region_month_mart"
MONTHLY_STAGES = ("weather_monthly", "prices_monthly", MART)
DERIVED_STAGES = ("prices_clean", *MONTHLY_STAGES)
ALL_STAGES = ("prices", *DERIVED_STAGES)

# The mart's source wholesale quotes, including updates applied since it was built.
MART_QUOTES = "mart_quotes"

PREVIEW_ROWS = 10

# Keep input partitions small: a task's per-series-month totals take many times its input file size.
ROLL_UP_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}


class MartSources(NamedTuple):
    """The mart's three source tables."""

    prices: DataFrame
    weather_daily: DataFrame
    cpi: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "MartSources":
        return cls(*read_tables(spark, data_dir, *cls._fields))

    def mart(self) -> DataFrame:
        """Return the mart lazily, so that filters and projections push down to the quote scan."""
        monthly = marts.prices_monthly(cleaning.clean_prices(self.prices))
        return marts.region_month_mart(
            monthly, marts.weather_monthly(self.weather_daily), self.cpi
        )


def write_stages(
    draft: Draft,
    sources: MartSources,
    stages_to_write: Collection[str],
    by: Sequence[str] = (),
    prefix: str = "",
    merging: bool = False,
) -> DataFrame:
    """Run the load, clean and mart stages in order, then validate and return the mart.

    Intermediate stages outside ``stages_to_write`` are written only if already published, so that
    all stages in a release derive from the same sources. Table names start with ``prefix``.
    With ``merging``, partitioning of a large mart is deferred to the subsequent merge.
    """
    mart_name = prefix + MART

    def write_if_needed(name: str, rows: DataFrame) -> DataFrame:
        should_write = name in stages_to_write or prefix + name in draft.tables
        return draft.write(prefix + name, rows) if should_write else rows

    def build_monthly_prices() -> DataFrame:
        clean = write_if_needed(
            "prices_clean",
            cleaning.clean_prices(write_if_needed("prices", sources.prices), *by),
        )
        return write_if_needed("prices_monthly", marts.prices_monthly(clean, by))

    def build_monthly_weather() -> DataFrame:
        return write_if_needed(
            "weather_monthly", marts.weather_monthly(sources.weather_daily, by)
        )

    def write_mart() -> DataFrame:
        monthly, weather = run_concurrently(
            draft.spark, build_monthly_prices, build_monthly_weather
        )
        rows = marts.region_month_mart(monthly, weather, sources.cpi, by)
        # Sort by region so that lookups can skip the data pages of other regions.
        rows = rows.sortWithinPartitions("region")
        partitioning = Partitioning([*by, *SERIES_KEY], "month", "year")
        if not merging:
            return draft.write(mart_name, rows, partitioning)
        rows = draft.write(mart_name, rows)
        draft.partition_on_merge(mart_name, partitioning)
        return rows

    # Reset merge and streaming state: the rebuilt mart contains none of the old mart's updates.
    draft.withdraw(prefix + MART_QUOTES)
    draft.streams.pop(mart_name, None)
    with default_settings(draft.spark, ROLL_UP_SETTINGS):
        mart, _, _ = run_concurrently(
            draft.spark,
            write_mart,
            lambda: _require_unique(
                sources.weather_daily, "weather_daily", [*by, "time"]
            ),
            lambda: _require_unique(sources.cpi, "cpi", [*by, "year"]),
        )
    if not draft.is_usable(mart_name):
        raise BuildError(
            f"The new {mart_name} cannot be queried, so nothing was published."
        )
    return mart


def build_tables(
    warehouse: Warehouse,
    sources: MartSources,
    stages_to_write: Collection[str] = ALL_STAGES,
) -> DataFrame:
    """Fully refresh the stage tables and return the mart. Previous versions remain readable."""
    with warehouse.release() as draft:
        return write_stages(draft, sources, stages_to_write)


def ensure_table(
    warehouse: Warehouse,
    name: str,
    columns: Sequence[str],
    build: Callable[[Draft], DataFrame],
    keys: DataFrame | None = None,
) -> DataFrame:
    """Return a published table, building it if it is missing, corrupt or has different columns.

    Freshness is not checked. With ``keys``, only matching partitions are checked and need reading.
    If builds run concurrently, the first to publish wins and the others reuse its table.
    """
    while True:
        current = warehouse.current()
        if current.is_usable(name, keys):
            rows = current.read(name, keys)
            if rows.columns == list(columns):
                return rows
        if name in current.tables:
            logging.getLogger(__name__).warning(
                "%s is unusable and is built anew; merge its updates again.", name
            )
        try:
            with warehouse.release(current) as draft:
                return build(draft)
        except PublishConflict:
            continue


def ensure_mart(
    warehouse: Warehouse,
    sources: MartSources,
    stages_to_write: Collection[str] = (MART,),
) -> DataFrame:
    """Return the published mart, building it from the sources only if no usable one exists."""
    return ensure_table(
        warehouse,
        MART,
        marts.MART_COLUMNS,
        lambda draft: write_stages(draft, sources, stages_to_write),
    )


def get_or_build_mart(
    warehouse: Warehouse,
    data_dir: str,
    keys: DataFrame | None = None,
    merging: bool = False,
) -> DataFrame:
    """Like :func:`ensure_mart`, but access ``data_dir`` only if a build is needed."""

    def build(draft: Draft) -> DataFrame:
        return write_stages(
            draft, MartSources.read(draft.spark, data_dir), [MART], merging=merging
        )

    return ensure_table(warehouse, MART, marts.MART_COLUMNS, build, keys)


def rebuild_tables(warehouse: Warehouse, sources: MartSources) -> DataFrame:
    """Force a rebuild of all stages and report each table's row count before and after."""
    before = warehouse.current()
    with warehouse.release(before) as after:
        write_stages(after, sources, ALL_STAGES)
    counts = [
        release.read(name).selectExpr(
            f"'{name}' AS table_name", f"{is_new} AS new", "count(*) AS n"
        )
        for release, is_new in ((before, False), (after, True))
        for name in ALL_STAGES
        if release.is_complete(name)
    ]
    agg_exprs = [
        "sum(if(new, 0, n)) AS rows_before",
        "sum(if(new, n, 0)) AS rows_after",
    ]
    return (
        reduce(DataFrame.union, counts)
        .groupBy("table_name")
        .agg(*map(F.expr, agg_exprs))
    )


def clean_prices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the wholesale quotes with their prices per kilogram."""
    clean = cleaning.clean_prices(read_table(spark, data_dir, "prices"))
    return Warehouse(spark, target).publish("prices_clean", clean)


def region_month_mart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish monthly prices, monthly weather and the mart of nominal and real prices."""
    return build_tables(
        Warehouse(spark, target), MartSources.read(spark, data_dir), MONTHLY_STAGES
    )


def ensure_all_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish every stage from raw quotes to the mart, unless a usable mart already exists."""
    return ensure_mart(
        Warehouse(spark, target), MartSources.read(spark, data_dir), ALL_STAGES
    )


def rebuild_all_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild every stage from the current sources and report the row counts."""
    return rebuild_tables(Warehouse(spark, target), MartSources.read(spark, data_dir))


def regional_weather_mart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a mart that uses regional instead of national weather."""
    prices, weather, cpi = read_tables(
        spark, data_dir, "prices", "region_weather", "cpi"
    )
    monthly = marts.prices_monthly(cleaning.clean_prices(prices))
    mart = marts.regional_weather_mart(
        monthly, marts.region_weather_monthly(weather), cpi
    )
    return Warehouse(spark, target).publish("regional_weather_mart", mart)


def mart_sorted_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a globally sorted, row-numbered export of the mart and a short preview."""
    with Warehouse(spark, target).release() as draft:
        numbered = browsing.numbered_mart(MartSources.read(spark, data_dir).mart())
        export = draft.write("mart_export", numbered, order=["row_no"])
        first_rows = export.filter(F.col("row_no") <= PREVIEW_ROWS)
        preview = browsing.preview(first_rows, ["row_no"], PREVIEW_ROWS)
        draft.write("mart_preview", preview, order=["row_no"])
        return export


def _require_unique(rows: DataFrame, name: str, key: Sequence[str]) -> None:
    """Raise on duplicate keys, which would double-count rainfall or fan out the CPI join."""
    duplicate = rows.groupBy(*key).count().filter("count > 1").select(*key).first()
    if duplicate:
        raise BuildError(f"{name} has more than one row for {duplicate.asDict()}.")
