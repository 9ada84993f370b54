"""An inverted file (IVF) index of randomly rotated vectors, stored in column blocks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplewatch.distributed.joins import get_latest_per_key
from staplewatch.llm.columns import bounded_sample
from staplewatch.llm.staging import Scratch, store

BLOCK_COLUMNS = 16
SEGMENT_ROWS = 256
SAMPLE_ROWS_PER_LIST = 8
KMEANS_ITERATIONS = 10
# Number of vectors compared with the centroids at a time.
CHUNK_ROWS = 1024


@dataclass(frozen=True)
class IndexLayout:
    """Index metadata, bounded in size by the training sample.

    The inverted lists are concatenated and split into shards of ``shard_rows``, so small lists
    share a shard and large lists span several.
    """

    rotation: np.ndarray
    centroids: np.ndarray
    sizes: np.ndarray
    shard_rows: int

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def probe_order(self, queries: np.ndarray) -> np.ndarray:
        """Return all list ids for each query, in descending order of centroid similarity."""
        return np.argsort(-(queries @ self.centroids.T), axis=1, kind="stable")

    def column_blocks(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise, rotate and zero-pad vectors into an array of shape (block, vector, column)."""
        rotated = (l2_normalise(vectors) @ self.rotation).astype(np.float32)
        rotated = np.pad(rotated, [(0, 0), (0, -len(self.rotation) % BLOCK_COLUMNS)])
        return (
            rotated.reshape(len(vectors), -1, BLOCK_COLUMNS).transpose(1, 0, 2).copy()
        )


@dataclass(frozen=True)
class VectorIndex:
    """Each row of ``segments`` packs ids, vectors and blocks from one ``shard`` and ``list``."""

    layout: IndexLayout
    segments: DataFrame


def build_index(
    vectors: DataFrame, sample_size: int = 16_000, shard_values: int = 1 << 19
) -> VectorIndex | None:
    """Index all valid rows of ``vec_id`` and ``embedding``, or return None if there are none.

    Roughly sqrt(row count) centroids are fitted on at most ``sample_size`` vectors. Each shard
    holds about ``shard_values`` components. Vectors are skipped if :func:`filter_valid_vectors`
    drops them or their dimension differs from the most common one.
    """
    with Scratch(vectors.sparkSession, "vector-index") as scratch:
        vectors = scratch.store(filter_valid_vectors(vectors))
        dim_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
        most_common = dim_counts.orderBy(F.desc("count"), "length").first()
        if most_common is None:
            return None
        dim, num_rows = most_common
        vectors = vectors.filter(F.size("embedding") == dim)
        sample = bounded_sample(vectors, num_rows, sample_size, "vec_id").toArrow()[
            "embedding"
        ]
        num_lists = max(
            min(round(num_rows**0.5), len(sample) // SAMPLE_ROWS_PER_LIST), 1
        )
        centroids = _spherical_kmeans(l2_normalise(matrix(sample)), num_lists)

        @F.arrow_udf("int")
        def assign_list(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                _find_nearest_centroids(matrix(embeddings), centroids), pa.int32()
            )

        assigned_vectors = scratch.store(
            vectors.withColumn("list", assign_list("embedding"))
        )
        list_sizes = dict(assigned_vectors.groupBy("list").count().collect())
        layout = IndexLayout(
            np.linalg.qr(np.random.default_rng(0).normal(size=(dim, dim)))[0],
            centroids,
            np.array([list_sizes.get(list_id, 0) for list_id in range(num_lists)]),
            max(shard_values // dim, 1),
        )
        return VectorIndex(layout, store(_build_segments(assigned_vectors, layout)))


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return valid rows of ``vec_id`` and double-precision ``embedding``, deduplicated by id.

    Drops null ids and vectors that are null, empty or zero, or contain a null or non-finite
    value. For duplicate ids, keeps the greatest vector in array sort order.
    """
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    squared_norm = "aggregate(embedding, 0D, (total, x) -> total + x * x)"
    # NaN sorts above infinity, so one range check rejects null, zero and non-finite norms.
    is_valid = f"vec_id IS NOT NULL AND {squared_norm} BETWEEN 4.9E-324D AND 1.7E308D"
    return get_latest_per_key(typed_vectors.filter(is_valid), ["vec_id"], ["embedding"])


def matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def unpack_segment(segment: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialise a row of ``segments`` into ids, original vectors and column blocks."""
    ids = np.frombuffer(segment["ids"], np.int64)
    blocks = np.frombuffer(segment["blocks"], np.float32).reshape(
        -1, len(ids), BLOCK_COLUMNS
    )
    return ids, np.frombuffer(segment["vectors"]).reshape(len(ids), -1), blocks


def _build_segments(assigned_vectors: DataFrame, layout: IndexLayout) -> DataFrame:
    def pack_segment(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        vectors = matrix(table["embedding"])
        arrays = {
            "ids": table["vec_id"].to_numpy(),
            "vectors": vectors,
            "blocks": layout.column_blocks(vectors),
        }
        packed = {name: [array.tobytes()] for name, array in arrays.items()}
        return pa.table(
            {"shard": table["shard"][:1], "list": table["list"][:1], **packed}
        )

    list_start, list_size = (
        f"array({', '.join(f'{n}L' for n in values)})[list]"
        for values in (layout.starts, layout.sizes)
    )
    position = f"({list_start} + pmod(xxhash64(vec_id), {list_size}))"
    bucket_exprs = (
        f"{position} div {layout.shard_rows} AS shard",
        f"{position} div {SEGMENT_ROWS} AS segment",
    )
    schema = "shard long, list int, ids binary, vectors binary, blocks binary"
    segments = assigned_vectors.selectExpr("*", *bucket_exprs).groupBy(
        "shard", "list", "segment"
    )
    return segments.applyInArrow(pack_segment, schema)


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors, len(vectors) // CHUNK_ROWS + 1)
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def _spherical_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(points, centroids), points)
        is_nonzero = np.linalg.norm(sums, axis=1) > 0
        centroids[is_nonzero] = l2_normalise(sums[is_nonzero])
    return centroids
