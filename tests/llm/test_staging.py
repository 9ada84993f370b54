"""Tests for staging a DataFrame as Parquet, skipping the copy for a plain directory scan."""

import pytest

from staplewatch.llm.staging import stage_as_parquet
from tests.llm.support import make_document_table, write_table
from tests.support import assert_same_rows


@pytest.fixture
def folder(tmp_path) -> str:
    (tmp_path / "two words").mkdir()
    return write_table(
        tmp_path / "two words", "first", make_document_table([(1, "a"), (2, "b")])
    )


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_plain_scan_is_not_copied(spark, folder, scheme):
    assert stage_as_parquet(spark.read.parquet(scheme + folder)) == scheme + folder


def test_stale_transformed_or_partial_scans_are_staged_to_new_path(spark, folder):
    stale_df = spark.read.parquet(folder)
    write_table(folder, "second", make_document_table([(3, "c")]))
    current_df = spark.read.parquet(folder)
    renamed_df = current_df.toDF("doc_id", "lang", "text", "source", "n_chars")
    single_file_df = spark.read.parquet(f"{folder}/second.parquet")
    for df in (stale_df, current_df.filter("doc_id > 1"), renamed_df, single_file_df):
        path = stage_as_parquet(df)
        assert path != folder
        assert_same_rows(spark.read.schema(df.schema).parquet(path), df)
