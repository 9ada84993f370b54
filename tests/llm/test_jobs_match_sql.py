"""Tests that jobs with a SQL equivalent return the same results as their reference queries."""

import pytest

from staplewatch.llm import jobs, jobs_sql
from tests.llm.support import (
    assert_matches_document_sql,
    make_edge_case_texts,
    make_document_table,
    generate_prose,
    write_table,
)

CASES = [
    (jobs.jaccard_join, jobs_sql.NEAR_DUPLICATE_GROUPS_SQL),
    (jobs.line_dedup, jobs_sql.LINE_DEDUP_SQL),
    (jobs.exact_dedup, jobs_sql.EXACT_DUPLICATES_SQL),
]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def corpus_dir(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    texts = make_edge_case_texts()
    for n in range(10):
        texts.append(
            f"\vIn Ten \r\n{generate_prose(n, 9)}\n\nin ten" + "\nin nine" * 2 * (n > 0)
        )
    rows = enumerate(texts if request.param == "awkward" else [])
    return write_table(
        tmp_path_factory.mktemp("corpus"), "documents", make_document_table(rows)
    )


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, corpus_dir, job, sql):
    assert_matches_document_sql(job(spark, corpus_dir), sql, corpus_dir)
