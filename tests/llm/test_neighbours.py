"""Tests for approximate nearest neighbour search against a brute-force baseline."""

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from staplewatch.llm import jobs, neighbours
from staplewatch.llm.neighbours import (
    find_nearest_neighbours,
    compute_pruning_thresholds,
    prune_candidate_pairs,
)
from staplewatch.llm.vector_index import IndexLayout, build_index, l2_normalise
from tests.llm.support import make_partitioned_df
from tests.support import assert_same_rows, read_table_rows

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def make_vectors_df(spark, rows):
    rows = [dict(zip(VECTOR_SCHEMA.names, row)) for row in rows]
    return make_partitioned_df(spark, pa.Table.from_pylist(rows, VECTOR_SCHEMA))


def compute_recall(
    neighbours_df, vectors: np.ndarray, query_stride: int, k: int = 20
) -> float:
    """Return mean recall@k and verify ranks and scores. Vector IDs must equal row indices."""
    hits = sorted(neighbours_df.collect())
    recalls = []
    assert len(hits) == k * len(vectors[::query_stride])
    for query_id, start in zip(
        range(0, len(vectors), query_stride), range(0, len(hits), k)
    ):
        exact_scores = vectors @ vectors[query_id]
        exact_scores[query_id] = -np.inf
        query_ids, ranks, ids, scores = map(list, zip(*hits[start : start + k]))
        assert query_ids == [query_id] * k and ranks == list(range(1, k + 1))
        assert (
            scores
            == sorted(scores, reverse=True)
            == pytest.approx(exact_scores[ids], rel=1e-12)
        )
        recalls.append(len(set(ids) & set(np.argsort(-exact_scores)[:k])) / k)
    return np.mean(recalls)


def test_recall_on_sample_embeddings(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    rows = sorted(
        read_table_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert compute_recall(jobs.vector_search(spark, data_dir), vectors, 20) >= 0.93


def test_recall_with_clusters_varying_norms_and_many_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 40)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12, 40))[rng.integers(12, size=3000)] + rng.normal(
        size=(3000, 40)
    )
    vectors[::3] = vectors[0] + 1e-3 * rng.normal(size=(1000, 40))
    vectors *= rng.lognormal(sigma=0.5, size=(3000, 1))
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, sample_size=600, shard_values=200 * 40)
    assert index.segments.selectExpr("max(length(ids)) / 8").first()[0] < 300
    assert (
        compute_recall(
            find_nearest_neighbours(index, vectors_df.filter("vec_id % 20 = 0")),
            vectors,
            20,
        )
        >= 0.93
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (1, [1.0, 0.0]),
        (4, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (2, [-1.0, 0.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    index = build_index(vectors_df)
    neighbours_df = find_nearest_neighbours(
        index, vectors_df.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert_same_rows(neighbours_df, [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -1.0)])
    assert find_nearest_neighbours(index, vectors_df.filter("false")).collect() == []


def test_identical_vectors_are_ranked_by_id(spark):
    vectors_df = make_vectors_df(spark, [(n, [0.3] * 20) for n in range(300)])
    index = build_index(vectors_df, shard_values=1000)
    neighbours_df = find_nearest_neighbours(index, vectors_df.filter("vec_id = 2"), k=4)
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == [0, 1, 3, 4]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert find_nearest_neighbours(build_index(vectors_df), vectors_df).collect() == []


def test_early_pruning_drops_most_distant_candidates_and_few_near_ones():
    rng = np.random.default_rng(0)
    queries, candidates = rng.normal(size=(2, 300, 128))
    layout = IndexLayout(np.eye(128), queries[:1], np.array([300]), 300)
    is_near = l2_normalise(queries) @ l2_normalise(candidates).T > 0.2
    leading_blocks = [
        layout.column_blocks(vectors)[:6] for vectors in (queries, candidates)
    ]
    retained_pairs = prune_candidate_pairs(
        *leading_blocks,
        np.full(is_near.shape, 1.6),
        compute_pruning_thresholds(128, 0.002)
    )
    assert (
        is_near[retained_pairs].sum() > 0.99 * is_near.sum()
        and len(retained_pairs[0]) < 0.35 * is_near.size
    )
