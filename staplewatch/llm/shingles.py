"""Build each document's shingle set and find its rarest shingles by corpus-wide frequency.

One row per shingle would shuffle several times the corpus size. Instead, documents are
hash-partitioned into slices. Each slice sends its distinct shingles, packed at four bytes each, to
counting buckets and receives a one-byte frequency level for each. Even a shingle that appears in a
third of all documents is therefore shuffled only once per slice.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from staplewatch.llm.words import hash_strings, is_run_start, mix_hashes, split_words

SLICE_BYTES = 4 << 20
SLICES_PER_BUCKET = 2

PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "copies": pa.int64(),
        "size": pa.int64(),
        "n_unique": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "digest": pa.binary(),
        "bitmap": pa.binary(),
        "shingles": pa.binary(),
    }
)
_COUNTS_SCHEMA = pa.schema(
    {
        "slice": pa.int64(),
        "bucket": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
_FREQUENCY_LEVELS_SCHEMA = pa.schema(
    {"slice": pa.int64(), "bucket": pa.int64(), "levels": pa.binary()}
)


def count_slices(docs: DataFrame, slice_bytes: int = SLICE_BYTES) -> int:
    """Return the number of slices of about ``slice_bytes`` in the corpus, at least one per core."""
    # Add a fixed per-row overhead so that slices of very short texts also stay bounded.
    total_bytes = docs.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    return max(
        total_bytes // slice_bytes + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def profile_documents(
    docs: DataFrame, width: int, threshold_pct: int, num_slices: int
) -> DataFrame:
    """Return ``doc_id``, ``copies`` and set ``size`` per row, plus join fields if it could match.

    ``docs`` must contain distinct rows of ``doc_id``, ``copies`` and a non-null ``text``.

    Uses prefix filtering: with shingles sorted from rare to frequent, two sets that meet the
    Jaccard threshold share a shingle among the first ``size - ceil(size * threshold_pct / 100) + 1``
    of each. The first ``n_unique`` of those appear in no other document, and ``prefix`` holds the
    rest. If none remain, as for most documents, ``prefix`` is null, as are the set's ``digest``,
    ``bitmap`` and sorted ``shingles``.
    """
    shingle_rows = partial(
        _shingle_slice, width=width, buckets=num_slices // SLICES_PER_BUCKET + 1
    )
    sliced_docs = docs.withColumn(
        "slice", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_slices))
    )
    frequency_levels = (
        sliced_docs.groupBy("slice")
        .applyInArrow(
            lambda rows: _count_shingle_keys(rows, shingle_rows(rows)[1]),
            from_arrow_schema(_COUNTS_SCHEMA),
        )
        .groupBy("bucket")
        .applyInArrow(
            _compute_frequency_levels, from_arrow_schema(_FREQUENCY_LEVELS_SCHEMA)
        )
    )
    return (
        sliced_docs.groupBy("slice")
        .cogroup(frequency_levels.groupBy("slice"))
        .applyInArrow(
            lambda rows, levels: _build_profiles(
                rows, *shingle_rows(rows), levels, threshold_pct
            ),
            from_arrow_schema(PROFILE_SCHEMA),
        )
    )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Only ASCII letters are lowercased before hashing.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    ngram_hashes = _hash_ngrams(word_hashes, width)
    shingle_sets = []
    for start, stop in pairwise(words.starts.tolist()):
        if stop - start < width:
            shingle_sets.append(
                _hash_ngrams(word_hashes[start:stop], max(stop - start, 1))
            )
        else:
            sorted_hashes = np.sort(ngram_hashes[start : stop - width + 1])
            shingle_sets.append(sorted_hashes[is_run_start(sorted_hashes)])
    return shingle_sets


def build_bitmap_signature(shingles: np.ndarray) -> bytes:
    """Build a signature of four to eight bits per shingle, in which each shingle flips one bit."""
    num_bits = 4 << len(shingles).bit_length()
    flip_counts = np.bincount(
        shingles.view(np.int64) & (num_bits - 1), minlength=num_bits
    )
    return np.packbits(flip_counts & 1).tobytes()


def fold_signature(signature: bytes, length: int) -> np.ndarray:
    """XOR-fold a signature into the bitmap that the same set would have at ``length`` bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(signature, np.uint8).reshape(-1, length))


def least_difference(first: bytes, second: bytes) -> int:
    """Return a lower bound on the size of two sets' symmetric difference, given their bitmaps."""
    length = min(len(first), len(second))
    return int(
        np.bitwise_count(
            fold_signature(first, length) ^ fold_signature(second, length)
        ).sum()
    )


def exact_difference(first: bytes, second: bytes) -> int:
    """Return the size of the symmetric difference of two sorted shingle arrays."""
    left, right = (np.frombuffer(buffer, np.uint64) for buffer in (first, second))
    return len(left) + len(right) - 2 * int(intersection_sizes(left, [right])[0])


def intersection_sizes(shingles: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Return a sorted array's intersection size with each of ``others``; none may be empty."""
    queries = np.concatenate(others)
    is_match = shingles.take(np.searchsorted(shingles, queries), mode="clip") == queries
    return np.add.reduceat(
        is_match, np.cumsum([0, *map(len, others[:-1])]), dtype=np.int64
    )


def are_similar(
    total_size: np.ndarray, difference: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Test the Jaccard threshold, given two sets' summed sizes and symmetric difference size."""
    return 100 * (total_size - difference) >= threshold_pct * (total_size + difference)


def _hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    count = max(len(word_hashes) - width + 1, 0)
    ngram_hashes = word_hashes[:count]
    for offset in range(1, width):
        ngram_hashes = mix_hashes(ngram_hashes) + word_hashes[offset : offset + count]
    return ngram_hashes


def _shingle_slice(
    rows: pa.Table, width: int, buckets: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the rows' shingle sets and a counting key per shingle (bucket plus 32 hash bits).

    Key collisions only overestimate a shingle's frequency, and do so equally for every document.
    """
    shingle_sets = build_shingle_sets(rows["text"].combine_chunks(), width)
    shingles = np.concatenate(shingle_sets)
    return shingle_sets, (shingles >> 32) % buckets << 32 | shingles & 0xFFFFFFFF


def _count_shingle_keys(rows: pa.Table, keys: np.ndarray) -> pa.Table:
    keys, counts = np.unique(keys, return_counts=True)
    counts, bucket_ids = np.minimum(counts, 255).astype(np.uint8), (keys >> 32).astype(
        np.int64
    )
    starts = np.flatnonzero(is_run_start(bucket_ids))
    bucket_ranges = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
    columns = [
        pa.repeat(rows["slice"][0], len(starts)),
        bucket_ids[starts],
        [
            keys[bucket_range].astype(np.uint32).tobytes()
            for bucket_range in bucket_ranges
        ],
        [counts[bucket_range].tobytes() for bucket_range in bucket_ranges],
    ]
    return pa.table(columns, schema=_COUNTS_SCHEMA)


def _compute_frequency_levels(tallies: pa.Table) -> pa.Table:
    """Return log-scaled total counts for each slice's keys; level 0 means a single document."""
    slice_counts = tallies["counts"].to_pylist()
    keys = np.frombuffer(b"".join(tallies["keys"].to_pylist()), np.uint32)
    _, key_idx = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_idx, np.frombuffer(b"".join(slice_counts), np.uint8))
    levels = np.ceil(4 * np.log2(totals)).astype(np.uint8)[key_idx]
    slice_levels = np.split(
        levels, np.cumsum([len(counts) for counts in slice_counts])[:-1]
    )
    columns = [
        tallies["slice"],
        tallies["bucket"],
        [part.tobytes() for part in slice_levels],
    ]
    return pa.table(columns, schema=_FREQUENCY_LEVELS_SCHEMA)


def _build_profiles(
    rows: pa.Table,
    shingle_sets: list[np.ndarray],
    keys: np.ndarray,
    frequency_levels: pa.Table,
    threshold_pct: int,
) -> pa.Table:
    key_levels = np.frombuffer(
        b"".join(frequency_levels.sort_by("bucket")["levels"].to_pylist()), np.uint8
    )
    shingle_levels = key_levels[np.unique(keys, return_inverse=True)[1]]
    profiles = rows.select(["doc_id", "copies"]).to_pylist()
    stop = 0
    for profile, shingles in zip(profiles, shingle_sets):
        size, stop = len(shingles), stop + len(shingles)
        doc_levels = shingle_levels[stop - size : stop]
        n_unique = size - np.count_nonzero(doc_levels)
        prefix_length = size * (100 - threshold_pct) // 100 + 1
        profile["size"] = size
        if profile["doc_id"] is not None and n_unique < min(prefix_length, size):
            profile.update(
                n_unique=n_unique,
                prefix=shingles[
                    np.argsort(doc_levels, kind="stable")[n_unique:prefix_length]
                ].view(np.int64),
                digest=xxhash.xxh3_128_digest(shingles.tobytes()),
                bitmap=build_bitmap_signature(shingles),
                shingles=shingles.tobytes(),
            )
    return pa.Table.from_pylist(profiles, PROFILE_SCHEMA)
