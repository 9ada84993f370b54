"""Tests for deduplicating rows with counts and restoring the duplicates."""

import pytest
from pyspark.sql import functions as F

from staplewatch.llm.repeats import DeduplicatedRows
from tests.support import assert_same_rows, get_physical_plan

ROW_SCHEMA = "id long, text string"


@pytest.mark.parametrize("flood", [2, 5003])
def test_deduplicates_with_counts_and_restores_original_rows(spark, flood):
    counts = {
        (1, "a"): flood,
        (1, "b"): 1,
        (2, "a"): 1,
        (None, None): 3,
        (None, "a"): 1,
    }
    rows = [row for row, count in counts.items() for _ in range(count)]
    deduped = DeduplicatedRows(spark.createDataFrame(rows, ROW_SCHEMA), "id")
    assert_same_rows(deduped.distinct, [(*row, count) for row, count in counts.items()])
    assert_same_rows(deduped.restore(deduped.distinct), rows)


def test_restore_spreads_hot_key_across_partitions(spark):
    deduped = DeduplicatedRows(
        spark.range(40_000).selectExpr("7L AS id", "'flood' AS text"), "id"
    )
    partition_sizes = (
        deduped.restore(deduped.distinct).groupBy(F.spark_partition_id()).count()
    )
    total_rows, max_partition_size = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 40_000 and max_partition_size < total_rows / 4


@pytest.mark.parametrize("size", [0, 50])
def test_skips_shuffle_when_keys_are_unique(spark, size):
    deduped = DeduplicatedRows(
        spark.range(size).selectExpr("id", "'same' AS text"), "id"
    )
    restored = deduped.restore(deduped.distinct)
    assert restored.count() == size and "Exchange" not in get_physical_plan(restored)
