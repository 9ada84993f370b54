"""Tests for the command-line interface."""

import pytest

from staplewatch.cli import main

pytestmark = pytest.mark.usefixtures("spark")


def test_missing_source_exits_with_error_message(tmp_path, capsys):
    assert main(["region_month_mart", str(tmp_path)]) == 1
    assert "Missing prices, weather_daily, cpi" in capsys.readouterr().err


def test_invalid_sql_exits_with_one_line_error(odd_dir, capsys):
    assert main(["sql", odd_dir, "SELECT avg_prize FROM region_month_mart"]) == 1
    assert "`avg_prize` cannot be resolved" in capsys.readouterr().err.splitlines()[-1]


def test_sql_command_writes_result_to_output_path(spark, odd_dir, tmp_path):
    statement = "SELECT max(avg_price) FROM region_month_mart WHERE region = 'CONSTANT'"
    assert main(["sql", odd_dir, statement, "--output", str(tmp_path / "answer")]) == 0
    assert spark.read.parquet(str(tmp_path / "answer")).first()[0] == 5
