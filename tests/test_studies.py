"""Compare the combined studies with SQL and NumPy references for their component analyses."""

import re
from datetime import date, datetime

from staplewatch.plans import (
    causes_sql,
    forecasts,
    inputs_sql,
    studies,
    trends,
    trends_sql,
)
from staplewatch.plans.builds import MART, region_month_mart
from staplewatch.plans.serving_sql import SELECTION_LISTS
from staplewatch.plans.upserts_sql import MERGED_PRICES
from staplewatch.schemas import QUOTE_COLUMNS
from staplewatch.sources.warehouse import Warehouse
from staplewatch.streaming.jobs_sql import LATEST_TREND
from tests.brute_force import (
    Backtest,
    build_country_tables,
    group_by_prefix,
    long_series,
    run_sql_per_country,
    pooled_backtests,
)
from tests.support import (
    add_months,
    assert_matches_sql,
    assert_same_rows,
    append_source_file,
    fetch_sql_rows,
    read_table_rows,
)


def compute_expected_rankings(data_dir) -> list[tuple]:
    top_keys = {row[:2] for row in fetch_sql_rows(trends_sql.TOP_VOLATILE, data_dir)}
    ranking = fetch_sql_rows(trends_sql.VOLATILITY_RANK_SERIES, data_dir)
    return [(*row[:4], row[:2] in top_keys) for row in ranking]


def compute_expected_scorecards(data_dir) -> dict[tuple, tuple]:
    return {
        key: (
            backtest.n_train,
            backtest.n_test,
            *backtest.scorecard,
            series.forecast()[0][2],
        )
        for key, series in long_series(str(data_dir)).items()
        for backtest in [Backtest(series.x, series.y)]
    }


def write_country_data_dirs(data_dir: str, output_dir) -> dict[str, str]:
    """Write each country's data in the home-country layout and return the paths by country."""
    for country, tables in build_country_tables(data_dir).items():
        for table in tables.items():
            append_source_file(output_dir / country, *table)
    return {
        country: str(output_dir / country) for country in build_country_tables(data_dir)
    }


def test_stored_mart_analyses_reflect_updates(spark, data_dir, tmp_path):
    merged_dir = tmp_path / "merged"
    target_dir = tmp_path / "target"
    quotes = [
        dict(zip(QUOTE_COLUMNS, row)) for row in fetch_sql_rows(MERGED_PRICES, data_dir)
    ]
    append_source_file(merged_dir, "prices", quotes)
    for name in ("weather_daily", "cpi"):
        append_source_file(merged_dir, name, read_table_rows(data_dir, name))
    latest_trends = {
        row[:2]: (*row[2:4], *row[5:])
        for row in fetch_sql_rows(LATEST_TREND, merged_dir)
    }
    scorecards = compute_expected_scorecards(merged_dir)
    forecast_metrics = {
        key: (*scorecard[2:4], *scorecard[5:]) for key, scorecard in scorecards.items()
    }
    expected = [
        (
            *row,
            *latest_trends.get(row[:2], [None] * 4),
            *forecast_metrics.get(row[:2], [None] * 4),
        )
        for row in compute_expected_rankings(merged_dir)
    ]
    assert_same_rows(
        studies.analysis_from_stored_mart(spark, data_dir, target_dir), expected, 1e-7
    )

    read_table = Warehouse(spark, target_dir).read
    assert_matches_sql(read_table("selection_lists"), SELECTION_LISTS, merged_dir)
    assert_matches_sql(
        read_table("staple_trends"), trends_sql.STAPLE_ANALYSIS, merged_dir
    )
    assert read_table("series_forecasts").count() == 3 * len(scorecards)
    top_volatile_df = trends.top_volatile(spark, "nowhere", target_dir)
    assert_matches_sql(top_volatile_df, trends_sql.TOP_VOLATILE, merged_dir)
    summary_df = forecasts.forecast_summary(spark, "nowhere", target_dir)
    assert_same_rows(
        summary_df, [(*key, *scorecard) for key, scorecard in scorecards.items()], 1e-7
    )


def test_country_study_runs_per_country_and_preserves_home_mart(
    spark, data_dir, tmp_path
):
    expected_study = []
    expected_summary = []
    target_dir = tmp_path / "target"
    for country, country_dir in write_country_data_dirs(data_dir, tmp_path).items():
        expected_summary += [
            (country, *key, *scorecard)
            for key, scorecard in compute_expected_scorecards(country_dir).items()
        ]
        errors_by_series = group_by_prefix(
            (
                (region, commodity, abs(actual - baseline), abs(actual - predicted))
                for commodity, (holdout_keys, backtest) in pooled_backtests(
                    country_dir
                ).items()
                for (_, region), (actual, predicted, baseline) in zip(
                    holdout_keys, backtest.scored
                )
            ),
            2,
        )
        for row in compute_expected_rankings(country_dir):
            metrics = [0, None, None, None]
            if series_errors := errors_by_series.get(row[:2]):
                baseline_mae, model_mae = (
                    sum(errors) / len(series_errors) for errors in zip(*series_errors)
                )
                metrics = [
                    len(series_errors),
                    baseline_mae,
                    model_mae,
                    bool(model_mae < baseline_mae - 1e-9),
                ]
            expected_study.append((country, *row, *metrics))

    region_month_mart(spark, data_dir, target_dir)
    home_mart = Warehouse(spark, target_dir).current().tables[MART]
    assert_same_rows(
        studies.country_study(spark, data_dir, target_dir), expected_study, 1e-7
    )
    assert_same_rows(
        studies.forecast_summary_by_country(spark, "nowhere", target_dir),
        expected_summary,
        1e-7,
    )
    release = Warehouse(spark, target_dir).current()
    assert release.tables[MART] == home_mart
    reports = {
        "staple_trends": trends_sql.STAPLE_ANALYSIS,
        "top_volatile": trends_sql.TOP_VOLATILE,
    }
    for name, sql in reports.items():
        assert_same_rows(
            release.read(f"feed_{name}"), run_sql_per_country(sql, data_dir)
        )


def test_regions_with_same_name_are_not_merged_across_countries(spark, tmp_path):
    for file_id, (country, price) in enumerate({"AAA": 2, "BBB": 500}.items()):
        dates = (add_months(date(2020, 1, 15), n) for n in range(12))
        lines = (f"{day},NORTH,Maize,KG,actual,Wholesale,{price}" for day in dates)
        content = "\n".join(
            ["date,admin1,commodity,unit,priceflag,pricetype,price", *lines]
        )
        file_metadata = dict(
            file_id=file_id, country=country, landed_at=datetime(2024, 1, 1)
        )
        append_source_file(
            tmp_path, "price_files", [dict(file_metadata, content=content)]
        )
    for name in ("weather_payloads", "cpi_payloads"):
        append_source_file(tmp_path, name, [])
    summary_df = studies.forecast_summary_by_country(spark, tmp_path)
    next_month_df = summary_df.select("country", "next_month_forecast")
    assert_same_rows(next_month_df, [("AAA", 2.0), ("BBB", 500.0)])


def test_recommendation_brief_selects_top_result_of_each_analysis(
    spark, data_dir, tmp_path
):
    sql = f"""
        WITH riskiest AS (
            SELECT DISTINCT ON (commodity) commodity, region
            FROM ({trends_sql.VOLATILITY_QUARTILES})
            ORDER BY round(price_stddev, 9) DESC, region
        ),
        watched AS (
            SELECT DISTINCT ON (commodity) commodity, region AS watch, lead_months, correlation
            FROM ({causes_sql.RAINFALL_LEAD_CORRELATION})
            WHERE weather_source = 'national' AND correlation NOTNULL AND n_pairs >= 12
            ORDER BY round(abs(correlation), 9) DESC, region, lead_months
        ),
        wettest AS (
            SELECT month(month) AS n FROM ({inputs_sql.WEATHER_MONTHLY}) WHERE rainfall_mm NOTNULL
            GROUP BY n ORDER BY round(avg(rainfall_mm), 9) DESC, n LIMIT 1
        )
        SELECT commodity, region, real_pct, watch, lead_months, correlation, (FROM wettest)
        FROM riskiest LEFT JOIN ({causes_sql.INFLATION_DECOMPOSITION}) USING (region, commodity)
        LEFT JOIN watched USING (commodity)"""
    mae_improvements = {
        name: 100 * (1 - backtest.model_mae / backtest.baseline_mae)
        for name, (_, backtest) in pooled_backtests(data_dir).items()
        if backtest.baseline_mae >= 1e-9
    }
    expected = [
        (*row[:-1], mae_improvements.get(row[0]), row[-1])
        for row in fetch_sql_rows(sql, data_dir)
    ]
    assert_same_rows(
        studies.recommendation_brief(spark, data_dir, tmp_path), expected, 1e-6
    )

    recommendations = dict(Warehouse(spark, tmp_path).read("recommendations").collect())
    for commodity, region, *_, improvement_pct, _ in expected:
        text = recommendations[commodity]
        assert region in text and len(re.findall(r"\.( |$)", text)) == 4
        assert ("beat the baseline" in text) == (
            improvement_pct is None or improvement_pct < 1e-7
        )
