"""Pack tokenised documents into training sequences with little padding and few splits.

Sequences are planned as a cutting-stock problem, which needs only the histogram of chunk lengths
(at most one row per possible length). Chunks are then ranked globally by length, and each chunk's
rank determines its sequence.
"""

from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staplewatch.distributed.joins import broadcast_if_small
from staplewatch.distributed.ordering import add_row_numbers
from staplewatch.distributed.workspace import repartition_if_small
from staplewatch.llm.columns import whole_text
from staplewatch.llm.cutting_stock import plan_patterns
from staplewatch.llm.staging import store
from staplewatch.llm.tokenizing import TextEncoder
from staplewatch.llm.words import iter_batch_slices
from staplewatch.llm.worker_memory import with_memory_release

# Each distinct word is looked up once per batch, so larger batches encode faster.
ENCODING_BATCH_BYTES = 6 << 20

# A slot holds the chunks ranked ``first`` to ``last``, each ``shortest`` to ``longest`` tokens long.
# In the concatenation of all sequences, they start at offset ``place``, ``stride`` tokens apart.
SLOT_COLUMNS = ["shortest", "longest", "first", "last", "place", "stride"]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenise ``text``, append ``end_id``, and assign every token to exactly one sequence.

    Returns one row per chunk: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, ``ids`` as little-endian 32-bit integers, ``sequence_id`` and ``offset``.
    Documents are split at multiples of ``capacity``. A chunk is split once more only if its
    pattern's padding fraction would exceed ``max_padding``; a value of 1 disables these splits.

    A null or empty text yields only ``end_id``. Every input row is packed, including duplicates and
    rows with a null ``doc_id``. Chunks of equal length are assigned in ``doc_id`` order. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    chunks = _tokenize_and_chunk(
        docs, Path(tokenizer_path).read_text("utf-8"), end_id, capacity
    )
    chunks = store(chunks.withColumn("piece", F.monotonically_increasing_id()))
    slots = plan_slots(
        dict(chunks.groupBy("length").count().collect()), capacity, max_padding
    )
    slots = spark.createDataFrame(pa.table(list(slots.T), SLOT_COLUMNS))
    slots = slots.withColumn("length", F.explode(F.sequence("shortest", "longest")))

    sort_columns = ["length", "doc_id", "start", "piece"]
    remaining_sql = f"({capacity} - place % {capacity})"
    split_sql = (
        f"inline(array(struct(0L AS skip, least(length, {remaining_sql}) AS size, 0 AS later),"
        f" struct({remaining_sql} AS skip, length - {remaining_sql} AS size, 1 AS later)))"
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy("place")
    # The slots are safe to broadcast because the capacity bounds their number: there are a few
    # patterns per length, each with a few chunks.
    layout = (
        add_row_numbers(chunks.select(*sort_columns), sort_columns)
        .join(F.broadcast(slots), "length")
        .filter("position BETWEEN first AND last")
        .selectExpr("piece", "length", "place + (position - first) * stride AS place")
        .selectExpr("piece", "place", split_sql)
        .filter("size > 0")
        .withColumn("sequence_id", F.expr(f"place div {capacity} + later"))
        .withColumn("offset", F.sum("size").over(sequence_window) - F.col("size"))
        .select("piece", "skip", "size", "sequence_id", "offset")
    )
    return chunks.join(broadcast_if_small(layout), "piece").selectExpr(
        "doc_id",
        "start + skip AS start",
        "size AS length",
        "substring(ids, int(4 * skip + 1), int(4 * size)) AS ids",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its unpadded ``ids`` and its chunks' start ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> joined || ids) AS ids",
            "parts.offset AS offsets",
        )
    )


def plan_slots(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> np.ndarray:
    """Plan slots from a histogram of chunk lengths, returning rows in ``SLOT_COLUMNS`` layout."""
    if not histogram:
        return np.empty((0, len(SLOT_COLUMNS)), np.int64)
    min_lengths, max_lengths, demand = _bucket_lengths(histogram, capacity)
    next_rank = np.cumsum(demand) - demand + 1
    leftover_counts = np.zeros_like(demand)
    slots, end_offset = [], 0

    def add_slot(bucket: int, count: int, start_offset: int, stride: int) -> None:
        rank_range = next_rank[bucket], next_rank[bucket] + count - 1
        slots.append(
            (
                min_lengths[bucket],
                max_lengths[bucket],
                *rank_range,
                start_offset,
                stride,
            )
        )
        next_rank[bucket] += count

    for pattern, num_sequences in plan_patterns(max_lengths, demand, capacity):
        if pattern @ max_lengths < (1 - max_padding) * capacity:
            leftover_counts += num_sequences * pattern
            continue
        buckets = np.repeat(np.arange(len(max_lengths)), pattern)[::-1]
        for bucket, offset in zip(
            buckets, np.cumsum(max_lengths[buckets]) - max_lengths[buckets]
        ):
            add_slot(bucket, num_sequences, end_offset + offset, capacity)
        end_offset += num_sequences * capacity
    # Chunks from patterns with too much padding are concatenated and split at sequence boundaries.
    for bucket in np.flatnonzero(leftover_counts)[::-1]:
        add_slot(bucket, leftover_counts[bucket], end_offset, max_lengths[bucket])
        end_offset += leftover_counts[bucket] * max_lengths[bucket]
    return np.array(slots, np.int64)


def _bucket_lengths(histogram: Mapping[int, int], capacity: int) -> np.ndarray:
    """Bucket lengths within 1/64 of each other and return each bucket's min, max and count.

    Planning with each bucket's maximum length keeps the linear program to a few hundred rows.
    """
    buckets = []
    for length in sorted(histogram, reverse=True):
        if not buckets or buckets[-1][1] - length > min(length // 64, capacity // 256):
            buckets.append([length, length, 0])
        buckets[-1][0] = length
        buckets[-1][2] += histogram[length]
    return np.array(buckets[::-1], np.int64).T


def _tokenize_and_chunk(
    docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int
) -> DataFrame:
    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_json)
            for batch_slice in iter_batch_slices(batch["text"], ENCODING_BATCH_BYTES):
                encoded = encoder.encode(batch["text"][batch_slice])
                offsets = encoded.offsets.to_numpy()
                ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
                    "<u4"
                )
                n_tokens = np.diff(offsets) + 1
                n_chunks = -(-n_tokens // capacity)
                doc_idx = np.repeat(np.arange(len(n_tokens)), n_chunks)
                start = (
                    np.arange(len(doc_idx)) - (np.cumsum(n_chunks) - n_chunks)[doc_idx]
                ) * capacity
                length = np.minimum(n_tokens[doc_idx] - start, capacity)
                buffers = [
                    None,
                    pa.py_buffer(4 * np.r_[0, np.cumsum(length)]),
                    pa.py_buffer(ids),
                ]
                packed_ids = pa.Array.from_buffers(
                    pa.large_binary(), len(doc_idx), buffers
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][batch_slice].take(doc_idx),
                        "start": start,
                        "length": length,
                        "ids": packed_ids.cast(pa.binary()),
                        "doc_tokens": n_tokens[doc_idx],
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long"), whole_text("text").alias("text"))
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return repartition_if_small(texts, "doc_id").mapInArrow(
        with_memory_release(chunk_batches), schema
    )
