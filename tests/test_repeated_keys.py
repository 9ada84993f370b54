"""Keys per task must stay bounded when most keys are duplicated, e.g. by a redelivered extract."""

import re

import pytest

from staplewatch.distributed import duplicates, joins
from staplewatch.plans import audits, audits_sql, steps
from tests.support import (
    assert_matches_sql,
    append_source_file,
    get_physical_plan,
    make_quote,
)

KEYS, KEYS_PER_TASK = 3000, 100


@pytest.fixture
def twice_dir(tmp_path, monkeypatch) -> str:
    """Return a data directory of synthetic quotes delivered twice, plus a hot key with nulls."""
    monkeypatch.setattr(duplicates, "KEYS_PER_TASK", KEYS_PER_TASK)
    monkeypatch.setattr(joins, "FEW_KEYS", 10)
    prices = [make_quote(market=f"M{n}") for n in range(KEYS)]
    append_source_file(
        tmp_path, "prices", [*prices, make_quote(admin1=None, market="A")]
    )
    append_source_file(
        tmp_path,
        "prices",
        [*prices, *[make_quote(admin1="A", market=None, date=None)] * 500],
    )
    return str(tmp_path)


def count_key_shuffle_partitions(df) -> int:
    """Return the minimum partition count of pre-aggregation full-key shuffles, or 0 if none."""
    shuffle_pattern = (
        r"\) MapInArrow\n.*\n.*\n\n\(\d+\) Exchange\n.*\n"
        r"Arguments: hashpartitioning\(admin1.*, (\d+)\), REPARTITION_BY_NUM"
    )
    return min(map(int, re.findall(shuffle_pattern, get_physical_plan(df))), default=0)


def test_quality_report_lists_duplicate_keys_with_bounded_task_size(spark, twice_dir):
    duplicates_df = audits.duplicate_keys(spark, twice_dir)
    assert count_key_shuffle_partitions(duplicates_df) >= KEYS / KEYS_PER_TASK
    assert_matches_sql(duplicates_df, audits_sql.DUPLICATE_KEYS, twice_dir)
    report_df = audits.quality_report(spark, twice_dir)
    assert_matches_sql(report_df, audits_sql.QUALITY_REPORT, twice_dir)


def test_quality_totals_count_duplicate_keys_with_bounded_task_size(spark, twice_dir):
    totals_df = steps.quality_totals(spark, twice_dir)
    assert count_key_shuffle_partitions(totals_df) >= KEYS / KEYS_PER_TASK
    assert_matches_sql(totals_df, audits_sql.QUALITY_TOTALS, twice_dir)
