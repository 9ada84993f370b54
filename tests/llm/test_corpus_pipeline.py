"""Tests for the corpus pipeline stages, individually and end to end."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    make_edge_case_texts,
    make_document_table,
    make_documents_df,
    apply_random_edits,
    generate_prose,
    write_table,
)
from tests.llm.test_quality import generate_corrupted_text


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean = {n: generate_prose(n, 200) for n in range(100, 300)}
    exact_duplicates = {n: clean[n + 100].replace("The", "the") for n in range(10)}
    near_duplicates = {
        n: apply_random_edits(clean[n - 200], n, 2) for n in range(400, 410)
    }
    texts = (
        clean
        | exact_duplicates
        | near_duplicates
        | {n: generate_corrupted_text(n) for n in range(500, 540)}
    )
    rows = [
        (n, text, "en", "small" if n % 5 == 0 else "large") for n, text in texts.items()
    ]
    data_dir = write_table(tmp_path, "documents", make_document_table(rows))

    docs_df, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage.append({row.doc_id for row in docs_df.select("doc_id").collect()})
    assert ids_by_stage[:3] == [
        set(clean | exact_duplicates | near_duplicates),
        set(clean | near_duplicates),
        set(clean),
    ]
    assert (
        ids_by_stage[4] == ids_by_stage[3] < ids_by_stage[2]
        and 75 < len(ids_by_stage[3]) < 125
    )
    assert {
        row.doc_id for row in corpus_pipeline.run_pipeline(spark, data_dir).collect()
    } == ids_by_stage[4]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    rows = [
        *enumerate(make_edge_case_texts()),
        *[(None, generate_prose(1), None, None), (50, generate_prose(2))] * 2,
    ]
    docs_df = make_documents_df(spark, rows)
    result_df = stage(spark, docs_df, "unused")
    assert result_df.count() > 0
    if stage is not corpus_pipeline.pack_sequences:
        assert (
            result_df.columns == docs_df.columns
            and result_df.exceptAll(docs_df).isEmpty()
        )
    assert stage(spark, make_documents_df(spark, []), "unused").collect() == []
