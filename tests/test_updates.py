"""Merges and streams must produce the same tables regardless of order, batching or restarts."""

import os
import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from staplewatch.errors import BuildError
from staplewatch.operators.updates import affected_series_months
from staplewatch.plans import inputs_sql, serving, upserts, upserts_sql
from staplewatch.plans.builds import MART, MART_QUOTES, MartSources, build_tables
from staplewatch.schemas import SOURCE_SCHEMAS
from staplewatch.sources.tables import stream_table
from staplewatch.sources.warehouse import Draft, Warehouse
from staplewatch.streaming import jobs, jobs_sql, quotes, rollups
from staplewatch.streaming.runner import deduplicate_updates
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_source_file,
    get_physical_plan,
    make_quote,
    source,
    fetch_sql_rows,
    get_input_files,
    read_table_rows,
)


def copy_data_without_table(
    data_dir: str, excluded_table: str, output_dir: Path
) -> Path:
    """Copy all source tables except `excluded_table` and return the output directory."""
    for table in set(SOURCE_SCHEMAS) - {excluded_table}:
        shutil.copytree(
            Path(data_dir, f"{table}.parquet"), output_dir / f"{table}.parquet"
        )
    return output_dir


def make_sql_oracle(sql: str):
    return lambda data_dir: fetch_sql_rows(sql, data_dir)


STREAM_CASES = [
    (jobs.stream_clean_quotes, "price_updates", make_sql_oracle(jobs_sql.CLEAN_QUOTES)),
    (
        jobs.stream_quality_monitor,
        "price_updates",
        make_sql_oracle(jobs_sql.DAILY_QUALITY),
    ),
    (
        jobs.stream_mart_upsert,
        "price_updates",
        make_sql_oracle(upserts_sql.REFRESHED_MART),
    ),
    (jobs.stream_forecast_errors, "price_updates", brute_force.forecast_errors),
    (
        jobs.stream_weather_monthly,
        "region_weather",
        make_sql_oracle(inputs_sql.REGION_WEATHER_MONTHLY),
    ),
    (jobs.stream_latest_trend, "prices", make_sql_oracle(jobs_sql.LATEST_TREND)),
    (jobs.stream_price_files, "price_files", brute_force.country_prices),
]


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    STREAM_CASES,
    ids=[case[0].__name__ for case in STREAM_CASES],
)
def test_stream_resumes_after_failures(
    spark, odd_dir, tmp_path, monkeypatch, job, table, expected
):
    data_dir = copy_data_without_table(odd_dir, table, tmp_path / "data")
    target_dir = tmp_path / "target"
    rows = read_table_rows(odd_dir, table)
    original_publish = Draft._publish

    def fail_before_publish(*args):
        raise InterruptedError

    def fail_after_publish(*args):
        original_publish(*args)
        raise InterruptedError

    append_source_file(data_dir, table, rows[::3])
    job(spark, data_dir, target_dir)
    append_source_file(data_dir, table, rows[1::3])
    for failing_publish in (fail_before_publish, fail_after_publish):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Draft, "_publish", failing_publish)
            job(spark, data_dir, target_dir)
    # A moved or restored file keeps its old modification time but must still be processed.
    os.utime(append_source_file(data_dir, table, rows[2::3]), (0, 0))
    assert_same_rows(
        job(spark, data_dir, target_dir), expected(odd_dir), tolerance=1e-8
    )


def test_concurrent_streams_can_share_warehouse(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    start_functions = {
        "prices": rollups.start_latest_trend,
        "price_updates": quotes.start_quality_monitor,
    }
    queries = [
        start_query(
            stream_table(spark, odd_dir, table, files_per_batch=1),
            warehouse,
            every="1 second",
        )
        for table, start_query in start_functions.items()
    ]
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert [position.batch for position in warehouse.current().streams.values()] == [
        1,
        1,
    ]
    trend_df = warehouse.read(rollups.LATEST_TREND).drop("recent")
    assert_matches_sql(trend_df, jobs_sql.LATEST_TREND, odd_dir)
    assert_matches_sql(
        warehouse.read(quotes.DAILY_QUALITY), jobs_sql.DAILY_QUALITY, odd_dir
    )


def test_rebuilding_corrupt_mart_replays_full_stream(spark, odd_dir, tmp_path):
    get_input_files(jobs.stream_mart_upsert(spark, odd_dir, tmp_path))[0].unlink()
    mart_df = jobs.stream_mart_upsert(spark, odd_dir, tmp_path)
    assert_matches_sql(mart_df, upserts_sql.REFRESHED_MART, odd_dir)


def test_redelivered_files_are_deduplicated(spark, odd_dir, tmp_path):
    files = read_table_rows(odd_dir, "price_files")
    for batch in (files[:12] + files[:4], files[8:]):
        append_source_file(tmp_path, "price_files", batch)
        prices_df = jobs.stream_price_files(spark, tmp_path, tmp_path / "target")
    assert_same_rows(prices_df, brute_force.country_prices(odd_dir))
    quarantine_df = Warehouse(spark, tmp_path / "target").read(
        rollups.COUNTRY_PRICE_REJECTS
    )
    assert_same_rows(quarantine_df, brute_force.load_files(odd_dir)[1])


def test_hot_update_ids_are_partially_deduplicated_before_state_store(spark, tmp_path):
    input_dir = str(tmp_path / "landed")
    output_dir = str(tmp_path / "output")
    skewed_id_expr = (
        "CASE WHEN id < 100 THEN id WHEN id % 2 = 0 THEN 7 END AS update_id"
    )
    spark.range(0, 60_000, 1, 2).selectExpr(skewed_id_expr).write.parquet(input_dir)
    deduplicated_df = deduplicate_updates(
        spark.readStream.schema("update_id long").parquet(input_dir)
    )
    writer = deduplicated_df.writeStream.trigger(availableNow=True)
    query = writer.start(output_dir, checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()

    assert_same_rows(
        spark.read.parquet(output_dir), [(n,) for n in (None, *range(100))]
    )
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 20


def test_price_update_merge_is_independent_of_batching(spark, odd_dir, tmp_path):
    updates = sorted(
        read_table_rows(odd_dir, "price_updates"), key=lambda row: row["received_at"]
    )
    warehouse = Warehouse(spark, tmp_path)
    with warehouse.release() as draft:
        upserts.init_current_prices(
            draft, source(spark, "prices", read_table_rows(odd_dir, "prices"))
        )
    for batch in (updates[400:], updates[:400], updates[::2]):
        with warehouse.release() as draft:
            merged_df = upserts.merge_price_updates(
                draft, source(spark, "price_updates", batch)
            )
    assert_matches_sql(
        merged_df.drop("received_at"), upserts_sql.MERGED_PRICES, odd_dir
    )
    assert "Exchange" not in get_physical_plan(merged_df)


@pytest.mark.usefixtures("small_partitions")
def test_incremental_refresh_and_lookup_prune_partitions(spark, tmp_path):
    months = [date(year, month, 15) for year in (2015, 2020) for month in (1, 2)]
    prices = [
        make_quote(
            admin1=f"R{n % 150}",
            market=f"M{n}",
            date=month,
            price=n / 7 + month.toordinal(),
        )
        for n in range(300)
        for month in months
    ]

    def run_refresh(batch_id: int, *updates: dict):
        batch_dir = tmp_path / str(batch_id)
        version = dict(received_at=datetime(2024, 1, 1))
        tables = [
            prices,
            [],
            [],
            [dict(row, update_id=batch_id, **version) for row in updates],
        ]
        for table in zip([*MartSources._fields, "price_updates"], tables):
            append_source_file(batch_dir, *table)
        return upserts.incremental_mart_refresh(spark, batch_dir, tmp_path / "target")

    run_refresh(1, make_quote(admin1="R1"))
    release = Warehouse(spark, tmp_path / "target").current()
    batch = [
        make_quote(admin1="R7", market="M7", date=months[0], price=1.0),
        make_quote(admin1="R9"),
    ]
    keys_df = source(spark, "prices", batch)
    required_files = get_input_files(release.read(MART_QUOTES, keys_df))
    required_files += get_input_files(
        release.read(MART, affected_series_months(keys_df).drop("month"))
    )
    pruned_files = {
        *get_input_files(release.read(MART_QUOTES)),
        *get_input_files(release.read(MART)),
    } - {*required_files}
    assert len(pruned_files) > len(required_files)
    # Corrupt the partitions that should be pruned so that any read of them fails.
    for file in pruned_files:
        file.write_bytes(b"?" * file.stat().st_size)

    changes_df = run_refresh(2, *batch).select("region", "change")
    assert_same_rows(changes_df, [("R7", "updated"), ("R9", "updated")])
    history = serving.series_lookup(
        spark, "nowhere", tmp_path / "target", region="R7"
    ).collect()
    assert len(history) == 4
    assert history[0].avg_price == pytest.approx(
        (1 + 157 / 7 + months[0].toordinal()) / 2
    )


def test_stream_raises_on_lost_batch(spark, odd_dir, tmp_path):
    jobs.stream_latest_trend(spark, odd_dir, tmp_path)
    max(tmp_path.rglob("manifest.json")).write_text("?")
    with pytest.raises(BuildError, match="latest_trend has lost batch 0"):
        jobs.stream_latest_trend(spark, odd_dir, tmp_path)


def test_incremental_refresh_matches_rebuild_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    assert not upserts.incremental_mart_refresh(spark, odd_dir, tmp_path).isEmpty()
    assert upserts.incremental_mart_refresh(spark, odd_dir, tmp_path).isEmpty()
    assert_matches_sql(
        Warehouse(spark, tmp_path).read(MART), upserts_sql.REFRESHED_MART, odd_dir
    )


def test_refresh_inserts_updates_and_deletes_before_and_after_rebuild(spark, tmp_path):
    january, february, march = (date(2020, month, 1) for month in (1, 2, 3))
    prices = [
        make_quote(price=1e30),
        make_quote(market="Ford", price=1.0),
        make_quote(date=february),
    ]
    corrections = [
        make_quote(price=2.0),
        make_quote(date=february, unit="Crate"),
        make_quote(date=march),
    ]
    updates = [
        dict(row, update_id=n, received_at=datetime(2024, 1, 1))
        for n, row in enumerate(corrections)
    ]
    warehouse = Warehouse(spark, tmp_path)
    sources = MartSources(
        *(source(spark, *table) for table in zip(MartSources._fields, [prices, [], []]))
    )
    for _ in range(2):
        build_tables(warehouse, sources, [MART])
        with warehouse.release() as draft:
            changes_df = upserts.refresh_mart(
                draft, sources, source(spark, "price_updates", updates)
            )
        assert_same_rows(
            changes_df.select("month", "change", "new_avg_price"),
            [
                (january, "updated", 1.5),
                (february, "deleted", None),
                (march, "inserted", 10.0),
            ],
        )
