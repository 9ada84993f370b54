"""Jobs that run several analyses on a published mart and combine the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplewatch.distributed.joins import null_safe_join
from staplewatch.distributed.workspace import checkpoint_rows, run_concurrently
from staplewatch.operators import (
    brief,
    browsing,
    causes,
    forecasting,
    marts,
    pooled,
    rainfall,
    series,
    volatility,
)
from staplewatch.plans.builds import MART, MartSources, ensure_mart
from staplewatch.plans.feeds import FEED_MART, FEED_PREFIX, ensure_feed_mart
from staplewatch.plans.inputs import DEFAULT_STAPLE
from staplewatch.plans.trends import staple_trends
from staplewatch.plans.upserts import incremental_mart_refresh
from staplewatch.schemas import SERIES_KEY, SERIES_MONTH_KEY
from staplewatch.sources.warehouse import Draft, Warehouse

COUNTRY_KEY = ("country",)
COUNTRY_SERIES_KEY = (*COUNTRY_KEY, *SERIES_KEY)

_SCORECARD_COLUMNS = ("baseline_mae", "model_mae", "beats_baseline")


def write_risk_reports(
    draft: Draft,
    mart: DataFrame,
    commodity: str,
    by: Sequence[str] = (),
    prefix: str = "",
    monthly: DataFrame | None = None,
) -> DataFrame:
    """Write a staple's trends and the most volatile series; return the full volatility ranking.

    Pass ``monthly`` to reuse the mart's prices if they are already partitioned by series.
    """
    monthly = mart if monthly is None else monthly
    join_keys = [*by, *SERIES_KEY]
    sort_order = [*by, "price_stddev DESC", *SERIES_KEY]
    ranking, top_volatile, _ = run_concurrently(
        draft.spark,
        lambda: volatility.volatility_rank_series(monthly, by).drop("label"),
        lambda: draft.write(
            f"{prefix}top_volatile",
            volatility.top_volatile(monthly, by=by),
            order=sort_order,
        ),
        lambda: draft.write(
            f"{prefix}staple_trends",
            staple_trends(mart, commodity, by),
            order=[*by, "region", "month"],
        ),
    )
    top_ten_flags = top_volatile.select(*join_keys, F.lit(True).alias("in_top_ten"))
    return null_safe_join(ranking, top_ten_flags, join_keys, "left").fillna(
        {"in_top_ten": False}
    )


def write_mart_analysis(draft: Draft, commodity: str = DEFAULT_STAPLE) -> DataFrame:
    """Write reports and an overview with one row per series, reading only the published mart."""
    mart = draft.read(MART)
    monthly = series.repartition_by_series(mart.select(*SERIES_MONTH_KEY, "avg_price"))

    def write_forecasts() -> DataFrame:
        outlook = checkpoint_rows(
            forecasting.series_outlook(forecasting.forecast_features(monthly))
        )
        steps = forecasting.explode_forecast_steps(range(1, forecasting.HORIZON + 1))
        draft.write("series_forecasts", outlook.select(*SERIES_KEY, steps))
        summary = forecasting.forecast_summary(outlook)
        return summary.select(*SERIES_KEY, *_SCORECARD_COLUMNS, "next_month_forecast")

    ranking, scorecards, _ = run_concurrently(
        draft.spark,
        lambda: write_risk_reports(draft, mart, commodity, monthly=monthly),
        write_forecasts,
        lambda: draft.write(
            "selection_lists",
            browsing.selection_lists(monthly),
            order=["list_name", "place"],
        ),
    )
    overview = ranking.join(series.latest_trend(monthly), list(SERIES_KEY), "left")
    return draft.write(
        "series_overview", overview.join(scorecards, list(SERIES_KEY), "left")
    )


def analysis_from_stored_mart(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    commodity: str = DEFAULT_STAPLE,
) -> DataFrame:
    """Merge the updates into the stored mart, then report its trends, volatility and forecasts."""
    warehouse = Warehouse(spark, target)
    incremental_mart_refresh(spark, data_dir, warehouse.root.path)
    with warehouse.release() as draft:
        return write_mart_analysis(draft, commodity)


def forecast_summary_by_country(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return one forecast scorecard per country and series in the landed feeds."""
    mart = ensure_feed_mart(Warehouse(spark, target), data_dir)
    features = forecasting.forecast_features(mart, COUNTRY_SERIES_KEY)
    outlook = forecasting.series_outlook(features, COUNTRY_SERIES_KEY)
    return forecasting.forecast_summary(outlook, COUNTRY_SERIES_KEY)


def country_study(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    commodity: str = DEFAULT_STAPLE,
) -> DataFrame:
    """Rank series by volatility and compare pooled models to the baseline for each feed country."""
    warehouse = Warehouse(spark, target)
    ensure_feed_mart(warehouse, data_dir)
    with warehouse.release() as draft:
        mart = draft.read(FEED_MART)

        def write_backtest() -> DataFrame:
            scored = pooled.pooled_predictions(
                pooled.pooled_split(mart, by=COUNTRY_KEY), COUNTRY_KEY
            )
            scored = scored.select(
                *COUNTRY_SERIES_KEY, "month", "avg_price", "predicted", "baseline"
            )
            scored = draft.write(f"{FEED_PREFIX}pooled_backtest", scored)
            test_set = scored.withColumn("is_train", F.lit(False))
            return forecasting.model_vs_baseline(test_set, COUNTRY_SERIES_KEY)

        ranking, scorecards = run_concurrently(
            spark,
            lambda: write_risk_reports(
                draft, mart, commodity, COUNTRY_KEY, FEED_PREFIX
            ),
            write_backtest,
        )
        study = ranking.join(scorecards, list(COUNTRY_SERIES_KEY), "left").fillna(
            {"n_test": 0}
        )
        return draft.write(
            "country_study",
            study.select(*ranking.columns, "n_test", *_SCORECARD_COLUMNS),
        )


def recommendation_brief(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish per-commodity ``findings`` and text ``recommendations``, and return the findings."""
    warehouse = Warehouse(spark, target)
    sources = MartSources.read(spark, data_dir)
    mart = ensure_mart(warehouse, sources)
    weather = marts.weather_monthly(sources.weather_daily)
    monthly = series.drop_null_series_keys(mart).select(
        *SERIES_KEY, "month", "avg_price"
    )
    findings = brief.build_findings(
        volatility.volatility_min_support(monthly),
        causes.inflation_decomposition(monthly, sources.cpi),
        rainfall.rainfall_lead_correlation(monthly, weather),
        pooled.pooled_scorecards(pooled.pooled_predictions(pooled.pooled_split(mart))),
        brief.wettest_month(weather),
    )
    with warehouse.release() as draft:
        findings = draft.write("findings", findings)
        draft.write(
            "recommendations", brief.add_recommendations(findings), order=["commodity"]
        )
    return findings
