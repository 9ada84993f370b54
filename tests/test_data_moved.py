"""Tests that jobs affecting a few rows of a large table avoid a full-table shuffle."""

import random
from datetime import date, datetime

import pytest

from staplewatch.distributed import bloom, duplicates, joins
from staplewatch.operators import series
from staplewatch.operators.marts import MART_COLUMNS
from staplewatch.operators.updates import latest_updates, apply_quote_updates
from staplewatch.plans import (
    audits,
    audits_sql,
    serving,
    steps,
    studies,
    upserts,
    upserts_sql,
)
from staplewatch.plans.builds import MART
from staplewatch.sources import partitioning
from staplewatch.sources.tables import read_tables
from staplewatch.sources.warehouse import Warehouse
from staplewatch.streaming import jobs
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_source_file,
    make_quote,
    rows_moved,
)

QUOTES = 24_000
NAME_BYTES = 200


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory) -> str:
    """Write synthetic quotes (one per series and month, plus a few duplicates) and updates."""
    source_dir = tmp_path_factory.mktemp("markets")
    prices = [
        make_quote(
            admin1=f"R{n // 6}",
            date=date(2018 + n % 3 * 2, 1 + n % 2, 15),
            price=1 + n / 7,
        )
        for n in range(QUOTES)
    ]
    prices += [*prices[:5], *[make_quote(admin1=None, date=None)] * 3]
    updates = [
        dict(row, price=2.5, update_id=n, received_at=datetime(2024, 1, 1))
        for n, row in enumerate([*prices[::241], prices[-1], make_quote(admin1="New")])
    ]
    for table in dict(
        prices=prices, price_updates=updates, weather_daily=[], cpi=[]
    ).items():
        append_source_file(source_dir, *table)
    return str(source_dir)


@pytest.fixture(scope="module")
def long_names_dir(tmp_path_factory) -> str:
    """Write synthetic quotes with long random market names, a few duplicates and one hot key."""
    source_dir = tmp_path_factory.mktemp("names")
    rng = random.Random(1)
    prices = [make_quote(market=rng.randbytes(NAME_BYTES).hex()) for _ in range(QUOTES)]
    append_source_file(
        source_dir, "prices", [*prices, make_quote(admin1=None, market="A")]
    )
    append_source_file(
        source_dir,
        "prices",
        [*prices[:5], *[make_quote(admin1="A", market=None)] * 3000],
    )
    for table_name in ("weather_daily", "cpi"):
        append_source_file(source_dir, table_name, [])
    return str(source_dir)


@pytest.fixture(autouse=True)
def as_if_large(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(partitioning, "PARTITION_BYTES", 100_000)
    monkeypatch.setattr(joins, "FEW_KEYS", 10)
    monkeypatch.setattr(duplicates, "KEYS_PER_TASK", 2000)


def test_anti_join_is_exact_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_ROWS", 1)
    target_df = spark.range(60_000).selectExpr("nullif(id, 0) AS id")
    batch_df = spark.range(0, 60_000, 2).selectExpr("int(nullif(id, 0)) AS id")
    assert_same_rows(
        joins.anti_join_on_key(target_df, batch_df, ["id"]), spark.range(1, 60_000, 2)
    )


def test_upsert_shuffles_few_rows_and_rewrites_table_once(spark, market_dir, tmp_path):
    with rows_moved(spark) as metrics:
        merged_df = upserts.upsert_price_updates(spark, market_dir, tmp_path)
    assert 0 < metrics["shuffled"] < QUOTES / 4
    assert metrics["written"] < 2.1 * QUOTES
    assert (
        len(Warehouse(spark, tmp_path).current().tables[upserts.CURRENT_PRICES].rows)
        > 1
    )
    assert_matches_sql(merged_df, upserts_sql.MERGED_PRICES, market_dir)


def test_partitioning_switches_from_yearly_to_monthly_as_table_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioning, "OPEN_FOLDERS", 8)
    day_expr = "make_date(2020, int(1 + id % 8), 1) AS day"
    df = spark.range(0, 60_000, 1, 1)
    warehouse = Warehouse(spark, tmp_path)
    df = df.selectExpr("id", day_expr, "xxhash64(id) AS value")
    for predicate, is_yearly in (
        ("id < 12000", True),
        ("id > 11000", False),
        ("id = 7", False),
    ):
        with warehouse.release() as draft:
            draft.upsert("a", df.filter(predicate), ["id", "day"])
        assert draft.tables["a"].partitioning.yearly == is_yearly
    assert_same_rows(warehouse.read("a"), df)


def test_incremental_refresh_limits_full_shuffle_to_initial_build(spark, market_dir):
    with rows_moved(spark) as metrics:
        changes_df = upserts.incremental_mart_refresh(spark, market_dir)
        assert_matches_sql(changes_df, upserts_sql.MART_CHANGES, market_dir)
    assert QUOTES <= metrics["shuffled"] < 1.6 * QUOTES


def test_streaming_upsert_limits_full_shuffle_to_initial_build(spark, market_dir):
    with rows_moved(spark) as metrics:
        mart_df = jobs.stream_mart_upsert(spark, market_dir)
    assert QUOTES <= metrics["shuffled"] < 1.6 * QUOTES
    assert_matches_sql(mart_df, upserts_sql.REFRESHED_MART, market_dir)


def test_analysis_builds_mart_with_one_full_shuffle(spark, market_dir, monkeypatch):
    monkeypatch.setattr(
        studies, "write_mart_analysis", lambda draft, _: draft.read(MART)
    )
    with rows_moved(spark) as metrics:
        mart_df = studies.analysis_from_stored_mart(spark, market_dir)
    assert QUOTES <= metrics["shuffled"] < 1.6 * QUOTES
    assert_matches_sql(mart_df, upserts_sql.REFRESHED_MART, market_dir)


def test_initial_refresh_writes_quotes_and_mart_at_most_twice(
    spark, market_dir, tmp_path
):
    with rows_moved(spark) as metrics:
        upserts.incremental_mart_refresh(spark, market_dir, tmp_path)
    assert metrics["written"] < 4.2 * QUOTES
    assert len(Warehouse(spark, tmp_path).current().tables[MART].rows) > 1


def test_analyses_share_single_mart_shuffle(spark, tmp_path, monkeypatch):
    mart_df = spark.range(QUOTES).selectExpr(
        "nullif('R' || id % 10, 'R0') AS region",
        "nullif('C' || id div 10 % 20, 'C0') AS commodity",
        "add_months(date'2010-01-01', nullif(int(id div 200), 0)) AS month",
        *(f"pmod(hash(id), 99) / 7 AS {col_name}" for col_name in MART_COLUMNS[3:]),
    )
    with Warehouse(spark, tmp_path).release() as draft:
        draft.write(MART, mart_df)
        expected_df = studies.write_mart_analysis(draft, "C1")
        monkeypatch.setattr(series, "ROWS_PER_BUCKET", 5000)
        with rows_moved(spark) as metrics:
            overview_df = studies.write_mart_analysis(draft, "C1")
    assert QUOTES <= metrics["shuffled"] < 1.3 * QUOTES
    assert_same_rows(overview_df, expected_df)


def test_quotes_without_updates_are_not_shuffled(spark, market_dir):
    prices_df, updates_df = read_tables(spark, market_dir, "prices", "price_updates")
    expected_sql = f"SELECT * EXCLUDE (update_id) FROM ({upserts_sql.MERGED_PRICES})"
    with rows_moved(spark) as metrics:
        assert_matches_sql(
            apply_quote_updates(prices_df, latest_updates(updates_df)),
            expected_sql,
            market_dir,
        )
    assert 0 < metrics["shuffled"] < QUOTES / 4


def test_duplicate_keys_shuffles_only_candidate_duplicates(spark, long_names_dir):
    with rows_moved(spark) as metrics:
        duplicates_df = audits.duplicate_keys(spark, long_names_dir)
        assert_matches_sql(duplicates_df, audits_sql.DUPLICATE_KEYS, long_names_dir)
    assert 0 < metrics["shuffled_bytes"] < QUOTES * NAME_BYTES / 4


def test_quality_report_does_not_shuffle_all_keys(spark, long_names_dir):
    with rows_moved(spark) as metrics:
        report_df = audits.quality_report(spark, long_names_dir)
        assert_matches_sql(report_df, audits_sql.QUALITY_REPORT, long_names_dir)
    assert 0 < metrics["shuffled_bytes"] < QUOTES * NAME_BYTES / 4


def test_quality_totals_does_not_shuffle_all_keys(spark, long_names_dir):
    with rows_moved(spark) as metrics:
        totals_df = steps.quality_totals(spark, long_names_dir)
        assert_matches_sql(totals_df, audits_sql.QUALITY_TOTALS, long_names_dir)
    assert 0 < metrics["shuffled_bytes"] < QUOTES * NAME_BYTES / 4


def test_staple_study_does_not_shuffle_all_keys(spark, long_names_dir, tmp_path):
    with rows_moved(spark) as metrics:
        serving.staple_study(spark, long_names_dir, tmp_path)
    duplicates_df = Warehouse(spark, tmp_path).read("duplicate_keys")
    assert_matches_sql(duplicates_df, audits_sql.DUPLICATE_KEYS, long_names_dir)
    assert 0 < metrics["shuffled_bytes"] < QUOTES * NAME_BYTES / 4
