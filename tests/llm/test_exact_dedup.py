"""Tests for streaming exact deduplication: late files, hash collisions and duplicate rows."""

import os
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from staplewatch.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates
from tests.llm.support import (
    make_edge_case_texts,
    make_document_table,
    make_documents_df,
    lower,
)
from tests.support import assert_same_rows, get_physical_plan


def brute_force_exact_dedup(rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0))):
        ids_by_text[lower(text)].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest())
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("digest_chars", [32, 1])
def test_state_persists_and_hash_collisions_do_not_merge_texts(
    spark, tmp_path, digest_chars
):
    source_dir = tmp_path / "landed"
    state_dir = str(tmp_path / "state")
    ingested_rows = []
    source_dir.mkdir()
    batches = [
        [(n, f"Text {n % 40}") for n in range(100, 200)]
        + list(enumerate(make_edge_case_texts())),
        [(n, f"text {n % 50}") for n in (*range(50, 70), *range(300, 320))]
        + [
            (None, "text 1"),
            (None, "no id"),
            (None, "no id"),
            (999, "twice"),
            (999, "twice"),
        ],
    ]
    for batch_id, rows in enumerate(batches):
        pq.write_table(make_document_table(rows), source_dir / f"{batch_id}.parquet")
        # Backdate the second file's modification time to decades before the first.
        os.utime(source_dir / f"{batch_id}.parquet", (10**9 - batch_id * 10**9,) * 2)
        ingested_rows += rows
        deduplicator = ExactDeduplicator(
            spark, str(source_dir), state_dir, digest_chars
        ).ingest()
        assert_same_rows(
            deduplicator.verdicts(), brute_force_exact_dedup(ingested_rows)
        )
    result_df = deduplicator.ingest().verdicts()
    assert_same_rows(result_df, brute_force_exact_dedup(ingested_rows))
    assert "Python" not in get_physical_plan(result_df)
    assert "RocksDB" in (tmp_path / "state/state/offsets/0").read_text()


def test_drop_exact_duplicates_keeps_one_row_per_text_and_all_columns(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (2, "b"),
        (3, None),
        (4, ""),
        (None, "c"),
        (None, "a"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(2, "A"), (2, "b"), (4, ""), (None, "c")]
    )
