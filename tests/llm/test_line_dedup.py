"""Tests for line deduplication against brute force, across range partition and batch boundaries."""

import random
from collections import defaultdict

import pytest

from staplewatch.llm.line_dedup import dedup_lines
from tests.llm.support import make_edge_case_texts, make_documents_df, lower
from tests.support import assert_same_rows


def brute_force_line_dedup(rows, min_documents: int, keep_first: bool) -> list[tuple]:
    occurrences_by_line = defaultdict(list)
    for row in sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0)):
        for position, line in enumerate((row[1] or "").split("\n")):
            occurrences_by_line[lower(line.strip(" \t\n\v\f\r"))].append(
                (row, position)
            )
    dropped = {
        occurrence
        for key, occurrences in occurrences_by_line.items()
        if key and len({row for row, _ in occurrences}) >= min_documents
        for occurrence in occurrences[keep_first:]
    }
    results = []
    for row in rows:
        lines = (row[1] or "").split("\n")
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if (row, position) not in dropped
        ]
        results.append(
            (
                row[0],
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize(
    "min_documents, keep_first", [(1, True), (2, True), (7, True), (10, False)]
)
def test_matches_brute_force(
    spark, configure, many_partitions, min_documents, keep_first
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    rng = random.Random(1)
    lines = ["hot", " HOT\r", "Hot\t", ""] * 15 + [f"line {n}" for n in range(120)]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(16))) for _ in range(200)]
    rows = list(
        enumerate(
            [*texts, *make_edge_case_texts(), "\n".join(["in one document"] * 900)]
        )
    )
    rows += [rows[3], rows[3], (None, "line 1\nhot\nonly here")]
    result_df = dedup_lines(make_documents_df(spark, rows), min_documents, keep_first)
    assert_same_rows(
        result_df.drop("keep_bitmap"),
        brute_force_line_dedup(rows, min_documents, keep_first),
    )


def test_bitmap_records_transitions_and_texts_with_same_id_are_not_merged(spark):
    rows = [(1, "x\ny"), (2, "x\na\nb\ny\nx\nc"), (2, "d\ne")]
    result_df = dedup_lines(make_documents_df(spark, rows)).select(
        "text", "keep_bitmap"
    )
    assert_same_rows(result_df, [("x\ny", []), ("a\nb\nc", [0, 1, 3, 5]), ("d\ne", [])])


@pytest.mark.parametrize("keep_first", [True, False])
def test_duplicate_rows_each_get_same_result_as_single_row(spark, keep_first):
    rows = (
        [(1, "menu\nown\nMenu")] * 3 + [(2, "menu\nother")] * 2 + [(None, "alone")] * 2
    )
    result_df = dedup_lines(make_documents_df(spark, rows), keep_first=keep_first)
    assert_same_rows(
        result_df.drop("keep_bitmap"), brute_force_line_dedup(rows, 2, keep_first)
    )
