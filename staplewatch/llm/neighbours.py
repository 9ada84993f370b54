"""Approximate nearest neighbour search by inner product, with adaptive dimension sampling.

Each query probes the inverted lists closest to it in direction and scans their candidates one block
of dimensions at a time. After a random rotation, the fraction of a squared distance that lies in
the leading dimensions follows a known distribution, so a hypothesis test can prune a candidate as
soon as it is unlikely to enter the current top k. Candidates that pass every test are scored
exactly.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staplewatch.distributed.workspace import checkpoint_rows
from staplewatch.llm.columns import bounded_sample
from staplewatch.llm.staging import Scratch
from staplewatch.llm.vector_index import (
    BLOCK_COLUMNS,
    IndexLayout,
    VectorIndex,
    matrix,
    unpack_segment,
    filter_valid_vectors,
)

HITS_SCHEMA = "query_id long, vec_id long, score double"

# Number of queries per task (each task gets its own copy of a shard) and per batch within a task.
QUERIES_PER_TASK = 4096
QUERY_BATCH_SIZE = 512
# The score threshold for candidates is updated after each chunk of this many vector components.
VALUES_PER_CHUNK = 8192
# The first pass probes enough lists to cover FIRST_PASS_FACTOR * k vectors, which gives the second
# pass a tight score threshold.
FIRST_PASS_FACTOR = 20
# Allows for the rounding of rotated vectors to single precision.
DISTANCE_TOLERANCE = 1e-5


def find_nearest_neighbours(
    index: VectorIndex | None,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    significance: float = 0.002,
    calibration_queries: int = 200,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank`` (starting at 1), ``vec_id`` and ``score``.

    ``queries`` must have ``vec_id`` and ``embedding``. A query never matches its own id. The score
    is the inner product of the original vectors in double precision; ties go to the smaller id. If
    there are fewer than ``k`` candidates, all are returned. Queries that are not valid for indexing
    produce no rows, duplicate queries count once, and other columns are ignored.

    The number of lists to probe is calibrated to reach the target ``recall`` on a sample of at most
    ``calibration_queries`` queries, whose true neighbours are found by brute force over the whole
    index. Each test wrongly prunes a true neighbour with probability at most ``significance``.
    """
    if index is None:
        return _select_top_k(queries.sparkSession.createDataFrame([], HITS_SCHEMA), k)
    num_dims = len(index.layout.rotation)
    thresholds = compute_pruning_thresholds(num_dims, significance)
    with Scratch(queries.sparkSession, "neighbours") as scratch:
        queries = scratch.store(
            filter_valid_vectors(queries).filter(F.size("embedding") == num_dims)
        )
        sample = bounded_sample(
            queries, queries.count(), calibration_queries, "vec_id"
        ).toArrow()
        num_probes = _calibrate_num_probes(index, sample, k, recall)

        def search(query_df: DataFrame, max_probes: int | None) -> DataFrame:
            routed = scratch.store(
                _route_queries(query_df, index.layout, k, max_probes)
            )
            return _scan_shards(index, routed, k, thresholds, scratch)

        first_pass = scratch.store(
            _select_top_k(search(queries.withColumn("bar", F.lit(-np.inf)), None), k)
        )
        min_scores = first_pass.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS bar"
        )
        return checkpoint_rows(
            _select_top_k(
                first_pass.drop("rank").union(
                    search(queries.join(min_scores, "vec_id"), num_probes)
                ),
                k,
            )
        )


class _TopKCandidates:
    """The running top ``k`` candidates for each query in a batch, sorted by descending score."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids, self.k = query_ids, k
        self.scores = np.full((len(query_ids), k), -np.inf)
        self.ids = np.zeros((len(query_ids), k), np.int64)

    def offer(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        unique_queries = np.unique(query)
        query = np.concatenate([np.repeat(unique_queries, self.k), query])
        ids = np.concatenate([self.ids[unique_queries].ravel(), ids])
        scores = np.concatenate([self.scores[unique_queries].ravel(), scores])
        order = np.lexsort((ids, -scores, query))
        top_idx = order[
            np.searchsorted(query[order], unique_queries)[:, None] + np.arange(self.k)
        ]
        self.ids[unique_queries], self.scores[unique_queries] = (
            ids[top_idx],
            scores[top_idx],
        )

    def hits(self) -> pa.Table:
        query_idx, rank = np.nonzero(self.scores > -np.inf)
        columns = [
            self.query_ids[query_idx],
            self.ids[query_idx, rank],
            self.scores[query_idx, rank],
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def compute_pruning_thresholds(length: int, significance: float) -> list[float]:
    """Compute a per-block threshold on the ratio of partial to full squared distance.

    For ``d`` of ``n`` randomly rotated dimensions, the ratio follows Beta(d / 2, (n - d) / 2). Each
    threshold is the ``1 - significance`` quantile of that distribution.
    """
    edges = np.linspace(0, 1, 100_001)
    midpoints = (edges[:-1] + edges[1:]) / 2
    thresholds = []
    for dims in range(BLOCK_COLUMNS, length, BLOCK_COLUMNS):
        log_density = (dims / 2 - 1) * np.log(midpoints) + (
            (length - dims) / 2 - 1
        ) * np.log1p(-midpoints)
        cdf = np.cumsum(np.exp(log_density - log_density.max()))
        thresholds.append(
            float(edges[np.searchsorted(cdf, (1 - significance) * cdf[-1]) + 1])
        )
    return [*thresholds, 1.0]


def _calibrate_num_probes(
    index: VectorIndex, sample: pa.Table, k: int, recall: float
) -> int:
    """Return the number of lists to probe to reach the target ``recall`` on the sampled queries."""
    if not len(sample):
        return 0
    query_ids = sample["vec_id"].to_numpy()
    queries = matrix(sample["embedding"])

    def find_neighbour_lists(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = _TopKCandidates(np.arange(len(queries)), k)
        for segment in (segment for batch in batches for segment in batch.to_pylist()):
            ids, vectors, _ = unpack_segment(segment)
            scores = np.where(query_ids[:, None] == ids, -np.inf, queries @ vectors.T)
            scores = np.sort(scores, axis=1)[:, -k:]
            query_idx, score_idx = np.nonzero(scores > top_k.scores[:, -1:])
            top_k.offer(
                query_idx,
                np.full(len(query_idx), segment["list"]),
                scores[query_idx, score_idx],
            )
        yield from top_k.hits().to_batches()

    ground_truth = _select_top_k(
        index.segments.mapInArrow(find_neighbour_lists, HITS_SCHEMA), k
    ).toArrow()
    probe_ranks = np.argsort(index.layout.probe_order(queries), axis=1)
    hit_ranks = probe_ranks[
        ground_truth["query_id"].to_numpy(), ground_truth["vec_id"].to_numpy()
    ]
    return (
        int(np.quantile(hit_ranks, recall, method="higher")) + 1
        if len(hit_ranks)
        else 0
    )


def _route_queries(
    queries: DataFrame, layout: IndexLayout, k: int, num_probes: int | None
) -> DataFrame:
    """Emit one row per query for each shard that contains lists it probes.

    Routes to the first-pass lists if ``num_probes`` is None, otherwise to the remaining lists up to
    ``num_probes``.
    """
    first_shard = (layout.starts // layout.shard_rows).tolist()
    last_shard = ((layout.starts + layout.sizes - 1) // layout.shard_rows).tolist()

    def route_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        routes = defaultdict(list)
        for row, order in enumerate(layout.probe_order(matrix(batch["embedding"]))):
            first_pass_probes = (
                np.searchsorted(np.cumsum(layout.sizes[order]), FIRST_PASS_FACTOR * k)
                + 1
            )
            list_ids = (
                order[:first_pass_probes]
                if num_probes is None
                else order[first_pass_probes:num_probes]
            )
            for list_id in list_ids[layout.sizes[list_ids] > 0].tolist():
                for shard in range(first_shard[list_id], last_shard[list_id] + 1):
                    routes[row, shard].append(list_id)
        rows, shards = np.array(list(routes), np.int64).reshape(-1, 2).T
        routed = batch.take(rows).append_column("shard", pa.array(shards))
        return routed.append_column(
            "lists", pa.array(routes.values(), pa.list_(pa.int32()))
        )

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), QUERY_BATCH_SIZE):
                yield route_batch(batch.slice(start, QUERY_BATCH_SIZE))

    schema = (
        "vec_id long, embedding array<double>, bar double, shard long, lists array<int>"
    )
    return queries.select("vec_id", "embedding", "bar").mapInArrow(
        route_partition, schema
    )


def _scan_shards(
    index: VectorIndex,
    routed: DataFrame,
    k: int,
    thresholds: list[float],
    scratch: Scratch,
) -> DataFrame:
    """Scan each shard for its routed queries, scaling the number of tasks with the query count."""
    num_tasks = F.ceil(F.count("*") / QUERIES_PER_TASK).alias("tasks")
    task_counts = scratch.store(routed.groupBy("shard").agg(num_tasks))
    layout = index.layout
    queries = routed.join(task_counts, "shard").withColumn(
        "task", F.expr("pmod(xxhash64(vec_id), tasks)")
    )
    segments = index.segments.join(task_counts, "shard").withColumn(
        "task", F.expr("explode(sequence(0L, tasks - 1))")
    )

    def scan_shard(query_table: pa.Table, shard: pa.Table) -> pa.Table:
        # Sort segments so that score thresholds, and thus the candidates found, are deterministic.
        sorted_segments = shard.sort_by(
            [("list", "ascending"), ("ids", "ascending")]
        ).to_pylist()
        starts = range(0, len(query_table), QUERY_BATCH_SIZE)
        return pa.concat_tables(
            _scan(
                query_table.slice(start, QUERY_BATCH_SIZE),
                sorted_segments,
                layout,
                k,
                thresholds,
            )
            for start in starts
        )

    return (
        queries.drop("tasks")
        .groupBy("shard", "task")
        .cogroup(segments.drop("tasks").groupBy("shard", "task"))
        .applyInArrow(scan_shard, HITS_SCHEMA)
    )


def _scan(
    query_batch: pa.Table,
    shard: list[dict],
    layout: IndexLayout,
    k: int,
    thresholds: list,
) -> pa.Table:
    top_k = _TopKCandidates(query_batch["vec_id"].to_numpy(), k)
    queries = matrix(query_batch["embedding"])
    min_scores = query_batch["bar"].to_numpy()
    query_blocks = layout.column_blocks(queries)
    query_norms = np.linalg.norm(queries, axis=1)
    probe_lists = query_batch["lists"].combine_chunks()
    list_ids = probe_lists.flatten().to_numpy()
    parent_idx = probe_lists.value_parent_indices().to_numpy()
    chunk_size = max(VALUES_PER_CHUNK // queries.shape[1], 1)

    for segment in shard:
        ids, vectors, blocks = unpack_segment(segment)
        active_queries = parent_idx[list_ids == segment["list"]]
        norms = np.linalg.norm(vectors, axis=1)
        for start in range(0, len(ids) if len(active_queries) else 0, chunk_size):
            chunk = slice(start, start + chunk_size)
            # A candidate reaches min_score if its unit vector is within this squared distance.
            min_score = np.maximum(
                min_scores[active_queries], top_k.scores[active_queries, -1]
            )
            radius = (
                2
                - 2 * (min_score / query_norms[active_queries])[:, None] / norms[chunk]
                + DISTANCE_TOLERANCE
            )
            query_idx, row_idx = prune_candidate_pairs(
                query_blocks[:, active_queries], blocks[:, chunk], radius, thresholds
            )
            query_idx = active_queries[query_idx]
            row_idx = row_idx + start
            not_self_match = top_k.query_ids[query_idx] != ids[row_idx]
            query_idx = query_idx[not_self_match]
            row_idx = row_idx[not_self_match]
            top_k.offer(
                query_idx,
                ids[row_idx],
                (queries[query_idx] * vectors[row_idx]).sum(axis=1),
            )
    return top_k.hits()


def prune_candidate_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    radius: np.ndarray,
    thresholds: list[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that pass every block's radius test."""
    squared_norms = [(blocks[0] ** 2).sum(axis=1) for blocks in (queries, candidates)]
    partial_dist = (
        squared_norms[0][:, None] + squared_norms[1] - 2 * queries[0] @ candidates[0].T
    )
    query_idx, row_idx = np.nonzero(
        partial_dist <= thresholds[0] * radius + DISTANCE_TOLERANCE
    )
    partial_dist = partial_dist[query_idx, row_idx]
    radius = radius[query_idx, row_idx]
    for query_block, candidate_block, threshold in zip(
        queries[1:], candidates[1:], thresholds[1:]
    ):
        diff = query_block.take(query_idx, axis=0) - candidate_block.take(
            row_idx, axis=0
        )
        partial_dist += np.einsum("ij,ij->i", diff, diff)
        keep_idx = np.flatnonzero(
            partial_dist <= threshold * radius + DISTANCE_TOLERANCE
        )
        query_idx = query_idx[keep_idx]
        row_idx = row_idx[keep_idx]
        partial_dist = partial_dist[keep_idx]
        radius = radius[keep_idx]
    return query_idx, row_idx
