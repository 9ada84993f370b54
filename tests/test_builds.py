"""Tests for building, reusing and rebuilding the mart, and for the tables published with it."""

import json
import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from staplewatch.distributed.workspace import run_concurrently
from staplewatch.errors import BuildError
from staplewatch.plans import (
    audits,
    audits_sql,
    builds,
    builds_sql,
    inputs_sql,
    serving,
    serving_sql,
    steps,
    trends,
    trends_sql,
)
from staplewatch.plans.builds import (
    MART,
    MartSources,
    build_tables,
    ensure_mart,
    rebuild_tables,
)
from staplewatch.schemas import QUOTE_COLUMNS
from staplewatch.sources import catalog
from staplewatch.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_quote,
    collect_rows,
    source,
    fetch_sql_rows,
    get_input_files,
)

MART_ROW = ("NORTH", "Maize", date(2020, 1, 1), 3.0, 4.5, 30.0, 150.0, 2.0)

# Synthetic test data.
CSV_HEADER = ",".join(QUOTE_COLUMNS)
CSV_LINE = '2020-01-15,NORTH,,"Ford, ""Old""",1,0.5,0.5,,Maize,2,50 KG,actual,Wholesale,QVD,150,9'


@pytest.fixture
def sources(spark):
    weather_row = dict(
        time=date(2020, 1, 2), precipitation_sum=4.5, temperature_2m_max=30.0
    )
    return MartSources(
        source(
            spark,
            "prices",
            [make_quote(price=2.0), make_quote(price=2.0), make_quote(price=5.0)],
        ),
        source(spark, "weather_daily", [weather_row]),
        source(spark, "cpi", [dict(year=2020, fp_cpi_totl=150.0)]),
    )


def test_ensure_mart_reuses_valid_mart_and_rebuilds_corrupt_mart(
    spark, sources, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    new_prices_df = source(spark, "prices", [make_quote(price=9.0)])
    initial_df = ensure_mart(warehouse, sources)
    assert collect_rows(initial_df) == [MART_ROW]
    reused_df = ensure_mart(warehouse, sources._replace(prices=new_prices_df))
    assert get_input_files(reused_df) == get_input_files(initial_df)
    get_input_files(initial_df)[-1].unlink()
    assert (
        ensure_mart(warehouse, sources._replace(prices=new_prices_df)).first().avg_price
        == 9
    )


def test_concurrent_builds_produce_single_mart(spark, sources, tmp_path):
    def build_mart():
        return get_input_files(ensure_mart(Warehouse(spark, tmp_path), sources))

    first, second, third = run_concurrently(spark, build_mart, build_mart, build_mart)
    assert first == second == third
    assert len(list((tmp_path / "data").iterdir())) == 1


@pytest.mark.parametrize("name", ["weather_daily", "cpi"])
def test_build_fails_on_duplicate_day_or_year(spark, sources, tmp_path, name):
    warehouse = Warehouse(spark, tmp_path)
    df = getattr(sources, name)
    build_tables(warehouse, sources, [MART])
    with pytest.raises(BuildError, match=f"{name} has more than one row"):
        build_tables(warehouse, sources._replace(**{name: df.union(df)}), [MART])
    assert collect_rows(warehouse.read(MART)) == [MART_ROW]


def test_rebuild_overwrites_all_tables(spark, sources, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    build_tables(warehouse, sources)
    new_sources = sources._replace(
        prices=source(spark, "prices", [make_quote(pricetype="Retail")])
    )
    row_counts = [(3, 1), (3, 0), (1, 1), (1, 0), (1, 0)]
    expected = [
        (table_name, *counts)
        for table_name, counts in zip(builds.ALL_STAGES, row_counts)
    ]
    assert_same_rows(rebuild_tables(warehouse, new_sources), expected)


def test_initial_rebuild_reports_zero_previous_rows(spark, odd_dir):
    row_counts = {
        row[0]: row[1:]
        for row in collect_rows(builds.rebuild_all_tables(spark, odd_dir))
    }
    assert row_counts[MART] == (0, len(fetch_sql_rows(inputs_sql.MART, odd_dir)))


@pytest.mark.usefixtures("many_partitions")
def test_export_preserves_row_order_across_files(spark, odd_dir, tmp_path):
    files = get_input_files(builds.mart_sorted_export(spark, odd_dir, tmp_path))
    row_numbers = [
        n for file in files for n in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert len(files) > 1
    assert row_numbers == list(range(1, len(row_numbers) + 1))
    preview_df = Warehouse(spark, tmp_path).read("mart_preview")
    assert [row.row_no for row in preview_df.collect()] == row_numbers[:10]


def test_staple_study_publishes_all_stage_outputs(spark, odd_dir, tmp_path):
    serving.staple_study(spark, odd_dir, tmp_path)
    expected_sql_by_table = {
        "quality_report": audits_sql.QUALITY_REPORT,
        "duplicate_keys": audits_sql.DUPLICATE_KEYS,
        "excluded_units": audits_sql.EXCLUDED_UNITS,
        "prices_clean": builds_sql.CLEAN_PRICES,
        "weather_monthly": inputs_sql.WEATHER_MONTHLY,
        "prices_monthly": inputs_sql.PRICES_MONTHLY,
        MART: inputs_sql.MART,
        "staple_trends": trends_sql.STAPLE_ANALYSIS,
        "volatility_ranking": trends_sql.VOLATILITY_RANK_SERIES,
    }
    release = Warehouse(spark, tmp_path).current()
    for table_name, sql in expected_sql_by_table.items():
        assert_matches_sql(release.read(table_name), sql, odd_dir)
    for table_name in ("duplicate_keys", "excluded_units"):
        files = get_input_files(release.read(table_name))
        counts = [n for file in files for n in pq.read_table(file)["n"].to_pylist()]
        assert counts == sorted(counts, reverse=True)


def test_dashboard_publishes_selection_lists_scorecards_and_top_volatile(
    spark, odd_dir, tmp_path
):
    serving.dashboard_refresh(spark, odd_dir, tmp_path)
    release = Warehouse(spark, tmp_path).current()
    assert_matches_sql(
        release.read("selection_lists"), serving_sql.SELECTION_LISTS, odd_dir
    )
    assert_matches_sql(release.read("top_volatile"), trends_sql.TOP_VOLATILE, odd_dir)
    scorecards = {
        row[0]: row[2:]
        for row in collect_rows(release.read("scorecards"))
        if row[1] == "Salt"
    }
    assert scorecards["SHORT"] == ("too_little_history", None, None, None, None)
    assert scorecards["CONSTANT"] == (
        "loses_to_baseline",
        "0.000",
        "0.000",
        "+0.000",
        "5.00",
    )
    assert scorecards["ZIGZAG"] == (
        "beats_baseline",
        "4.000",
        "0.000",
        "-4.000",
        "3.00",
    )


def test_ensure_mart_rebuilds_on_schema_mismatch(spark, sources, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.publish(MART, spark.range(1))
    assert collect_rows(ensure_mart(warehouse, sources)) == [MART_ROW]


def test_job_without_target_logs_output_path(spark, odd_dir, caplog):
    audits.quality_report(spark, odd_dir)
    output_dir = caplog.messages[0].split()[-1]
    assert "duplicate_keys" in Warehouse(spark, output_dir).current().tables


@pytest.mark.usefixtures("many_partitions")
def test_sorted_outputs_preserve_order_on_collect(spark, odd_dir, tmp_path):
    serving.staple_study(spark, odd_dir, tmp_path)
    read_table = Warehouse(spark, tmp_path).read
    cases = [
        (trends.staple_analysis(spark, odd_dir), "region", "month"),
        (read_table("staple_trends"), "region", "month"),
        (steps.distinct_commodities(spark, odd_dir), "commodity"),
        (steps.sorted_mart(spark, odd_dir), "region", "commodity", "month"),
        (serving.series_lookup(spark, odd_dir, tmp_path), "month"),
        (trends.top_volatile(spark, odd_dir), "-round(price_stddev, 9)"),
        (audits.duplicate_keys(spark, odd_dir), "-n"),
        (audits.excluded_units(spark, odd_dir), "-n"),
        (read_table("duplicate_keys"), "-n"),
        (read_table("excluded_units"), "-n"),
    ]
    for df, *sort_exprs in cases:
        rows = df.selectExpr(*sort_exprs).collect()
        sort_keys = [[(value is None, value) for value in row] for row in rows]
        assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys), sort_exprs


def test_run_statement_requires_registered_tables(spark):
    catalog.register_source("nothing_yet", spark.range(0))
    statement = "SELECT count(*), :name FROM nothing_yet"
    with pytest.raises(BuildError, match=r": no_such_table\."):
        catalog.run_statement(spark, statement, ["nothing_yet", "no_such_table"])
    result_df = catalog.run_statement(
        spark, statement, ["nothing_yet"], {"name": "N'Éko"}
    )
    assert collect_rows(result_df) == [(0, "N'Éko")]
