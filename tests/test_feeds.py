"""Tests comparing the feed loaders with Python's standard CSV and JSON parsers."""

import pytest
from staplewatch.plans import steps
from staplewatch.streaming import jobs as streams
from tests import brute_force
from tests.support import assert_same_rows


def values(records: list[dict]) -> list[tuple]:
    return [tuple(record.values()) for record in records]


def test_scan_weather_json_matches_reference_parser(spark, odd_dir):
    daily_records, _ = brute_force.load_payloads(odd_dir, "weather_payloads")
    assert_same_rows(steps.scan_weather_json(spark, odd_dir), values(daily_records))


def test_stream_price_files_aggregates_monthly_prices(spark, data_dir):
    assert_same_rows(
        streams.stream_price_files(spark, data_dir),
        brute_force.country_prices(data_dir),
    )
