"""Serving jobs for the mart: lookups, dashboard data, the staple study and ad hoc SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplewatch.distributed.workspace import checkpoint_rows, run_concurrently
from staplewatch.operators import browsing, cleaning, forecasting, pooled, volatility
from staplewatch.plans import inputs
from staplewatch.plans.audits import write_quality_report
from staplewatch.plans.builds import (
    DERIVED_STAGES,
    MART,
    MartSources,
    ensure_mart,
    get_or_build_mart,
    write_stages,
)
from staplewatch.plans.trends import staple_trends
from staplewatch.schemas import SERIES_KEY
from staplewatch.sources.catalog import register_source, run_statement
from staplewatch.sources.warehouse import Draft, Warehouse

# Both broadcast tables have one row per calendar year.
YEARLY_SUMMARY_STATEMENT = """
    WITH yearly_prices AS (
        SELECT commodity, bigint(year(month)) AS year, count(*) AS n_rows,
               avg(avg_price) AS avg_price, avg(real_price) AS real_price
        FROM region_month_mart
        WHERE commodity IS NOT NULL AND month IS NOT NULL
        GROUP BY ALL
    ),
    yearly_rain AS (
        SELECT year(time) AS year, sum(nanvl(precipitation_sum, NULL)) AS rainfall_mm
        FROM weather_daily
        GROUP BY ALL
    )
    SELECT /*+ BROADCAST(yearly_rain, cpi) */
           commodity, year, n_rows, avg_price, real_price, rainfall_mm,
           nanvl(fp_cpi_totl, NULL) AS cpi
    FROM yearly_prices LEFT JOIN yearly_rain USING (year) LEFT JOIN cpi USING (year)
"""


def write_dashboard(draft: Draft) -> DataFrame:
    """Write the dashboard tables for all regions and commodities, and return the chart lines."""
    mart = draft.read(MART)

    def write_forecasts() -> None:
        outlook = checkpoint_rows(
            forecasting.series_outlook(forecasting.forecast_features(mart))
        )
        chart = browsing.stitch_forecast(mart, outlook)
        draft.write_all(
            {
                "chart_lines": chart,
                "scorecards": browsing.scorecard_texts(mart, outlook),
            }
        )

    run_concurrently(
        draft.spark,
        write_forecasts,
        lambda: draft.write(
            "selection_lists",
            browsing.selection_lists(mart),
            order=["list_name", "place"],
        ),
        lambda: draft.write(
            "top_volatile",
            volatility.top_volatile(mart),
            order=["price_stddev DESC", *SERIES_KEY],
        ),
    )
    return draft.read("chart_lines")


def register_sql_views(warehouse: Warehouse, sources: MartSources) -> None:
    """Register the source and published tables as SQL views, building the mart if it is missing."""
    ensure_mart(warehouse, sources)
    release = warehouse.current()
    published = {
        name: release.read(name) for name in release.tables if release.is_complete(name)
    }
    for name, df in {**sources._asdict(), **published}.items():
        register_source(name, df)


def selection_lists(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the region and commodity filter options, numbered in name order."""
    if target:
        return browsing.selection_lists(inputs.mart(spark, data_dir, target))
    return browsing.selection_lists(
        cleaning.filter_convertible(inputs.clean_quotes(spark, data_dir))
    )


def series_lookup(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    region: str = inputs.DEFAULT_REGION,
    commodity: str = inputs.DEFAULT_STAPLE,
) -> DataFrame:
    """Look up the nominal price, real price and rainfall for one series in the stored mart."""
    lookup_key = (
        spark.range(1).select(F.lit(region), F.lit(commodity)).toDF(*SERIES_KEY)
    )
    mart = get_or_build_mart(Warehouse(spark, target), data_dir, lookup_key)
    return browsing.series_lookup(mart, region, commodity)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the dashboard's chart lines, scorecards, filter options and most volatile series."""
    warehouse = Warehouse(spark, target)
    ensure_mart(warehouse, MartSources.read(spark, data_dir))
    with warehouse.release() as draft:
        return write_dashboard(draft)


def yearly_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Summarize prices, rainfall and CPI by commodity and year using SQL over registered views."""
    register_sql_views(Warehouse(spark, target), MartSources.read(spark, data_dir))
    return run_statement(
        spark, YEARLY_SUMMARY_STATEMENT, required=[MART, "weather_daily", "cpi"]
    )


def staple_study(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    commodity: str = inputs.DEFAULT_STAPLE,
) -> DataFrame:
    """Run one staple's full study: quality checks, mart, trends, volatility and pooled backtest."""
    sources = MartSources.read(spark, data_dir)
    eval_columns = [
        "predicted",
        "baseline",
        "baseline_mae",
        "model_mae",
        "beats_baseline",
    ]
    with Warehouse(spark, target).release() as draft:

        def write_backtest(mart: DataFrame) -> None:
            backtest = pooled.pooled_backtest(
                cleaning.filter_commodity(mart, commodity)
            )
            draft.write(
                "staple_backtest",
                backtest.select("region", "month", "avg_price", *eval_columns),
            )

        def write_mart_and_reports() -> None:
            mart = write_stages(draft, sources, DERIVED_STAGES)
            run_concurrently(
                spark,
                lambda: write_backtest(mart),
                lambda: draft.write(
                    "staple_trends",
                    staple_trends(mart, commodity),
                    order=["region", "month"],
                ),
                lambda: draft.write(
                    "volatility_ranking", volatility.volatility_rank_series(mart)
                ),
            )

        run_concurrently(
            spark,
            write_mart_and_reports,
            lambda: write_quality_report(draft, sources.prices),
        )
        return draft.read("staple_backtest")
