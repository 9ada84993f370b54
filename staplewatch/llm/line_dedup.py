"""Line-level deduplication across documents, without shuffling the line text.

Only hashes are shuffled. They are range-partitioned by hash, document and position to avoid skew:
even a line that appears in every document is spread over many tasks. Each task streams through its
sorted partition, and the result is a small bitmap for each document.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staplewatch.distributed.joins import broadcast_if_small
from staplewatch.distributed.workspace import checkpoint_rows
from staplewatch.llm.columns import ascii_lower, whole_text
from staplewatch.llm.repeats import DeduplicatedRows
from staplewatch.llm.staging import Scratch
from staplewatch.llm.words import is_run_start

WHITE_SPACE = " \t\n\v\f\r"

# The two halves of the 128-bit hash of a line's key.
HASH_COLUMNS = ["high", "low"]


def dedup_lines(
    docs: DataFrame, min_documents: int = 2, keep_first: bool = True
) -> DataFrame:
    """Remove lines that are duplicated across documents.

    Returns ``doc_id``, the remaining ``text``, the original line count ``n_lines``, ``n_dropped``
    and ``keep_bitmap``.

    Lines are split on ``\\n``. The deduplication key is the line with whitespace trimmed and ASCII
    letters lower-cased. If a non-empty key appears in at least ``min_documents`` documents, all its
    occurrences are dropped, except that ``keep_first`` keeps the first in the smallest ``doc_id``.

    A null or empty text counts as one empty line, which is kept. Every input row produces one
    output row. Rows with the same id and text count as one document and get the same result. Null
    ids sort first. Other columns are ignored.
    """
    bitmaps = build_keep_bitmaps(docs, min_documents, keep_first)
    return (
        _with_document_key(docs)
        .join(broadcast_if_small(bitmaps), "document", "left")
        .withColumn(
            "keep_bitmap", F.coalesce("keep_bitmap", F.array().cast("array<int>"))
        )
        .select(
            "document.doc_id",
            apply_bitmap("text", "keep_bitmap").alias("text"),
            F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
            F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
            "keep_bitmap",
        )
    )


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = 2, keep_first: bool = True
) -> DataFrame:
    """Build a keep bitmap for each document that has lines to drop.

    Returns ``document`` (id and text hash), ``n_dropped`` and ``keep_bitmap``. The bitmap is
    run-length encoded: it starts in the "keep" state and lists the line positions where it toggles.
    """
    dedup_key = ascii_lower(F.col("line"))
    distinct_docs = DeduplicatedRows(
        _with_document_key(docs), "document.doc_id"
    ).distinct
    line_hashes = (
        distinct_docs.select(
            "document", F.posexplode(F.split("text", "\n")).alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter("line != ''")
        .select("document", "position", dedup_key.alias("key"))
        .selectExpr(
            "xxhash64(key) AS high", "xxhash64(1, key) AS low", "document", "position"
        )
    )
    with Scratch(docs.sparkSession, "line-dedup") as scratch:
        # Materialize first, or sampling the range bounds would split and hash every text twice.
        partitioned = scratch.store(line_hashes).repartitionByRange(
            *line_hashes.columns
        )
        partitioned = checkpoint_rows(
            partitioned.sortWithinPartitions(*line_hashes.columns).withColumn(
                "range", F.spark_partition_id()
            )
        )
    boundary_hashes = docs.sparkSession.sparkContext.broadcast(
        _find_boundary_duplicates(partitioned, min_documents)
    )
    dropped_lines = partitioned.withColumn("owner", F.xxhash64("document")).mapInArrow(
        lambda batches: _find_lines_to_drop(
            batches, boundary_hashes.value, min_documents, keep_first
        ),
        line_hashes.select("document", "position").schema,
    )
    return (
        dropped_lines.groupBy("document")
        .agg(F.collect_list("position").alias("gone"))
        .withColumn("next", F.transform("gone", lambda position: position + 1))
        .selectExpr(
            "document",
            "bigint(size(gone)) AS n_dropped",
            "sort_array(array_except(gone, next) || array_except(next, gone)) AS keep_bitmap",
        )
    )


def apply_bitmap(text: Column | str, keep_bitmap: Column | str) -> Column:
    """Return the lines kept by the bitmap, joined by ``\\n``. Neither input may be null."""

    def filter_lines(doc_text: str, toggles: list[int]) -> str:
        if not toggles:
            return doc_text
        lines = doc_text.split("\n")
        bounds = [0, *toggles, None]
        return "\n".join(
            line
            for run in zip(bounds[::2], bounds[1::2])
            for line in lines[slice(*run)]
        )

    @F.arrow_udf("string")
    def filter_lines_udf(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        return pa.array(
            list(map(filter_lines, texts.to_pylist(), bitmaps.to_pylist())), pa.string()
        )

    return filter_lines_udf(text, keep_bitmap)


def _with_document_key(docs: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", whole_text("text").alias("text"))
    return texts.selectExpr(
        "struct(doc_id, xxhash64(text) AS text_hash) AS document", "text"
    )


def _find_boundary_duplicates(
    partitioned: DataFrame, min_documents: int
) -> dict[tuple[int, int], int]:
    """Map each duplicate hash on a partition boundary to the first partition that contains it.

    These hashes may span partitions, so a single task cannot count their documents. Only the first
    and last hash of a partition can appear in another, so there are at most two per partition.
    """
    bounds = F.array(
        F.min(F.struct(*HASH_COLUMNS)), F.max(F.struct(*HASH_COLUMNS))
    ).alias("ends")
    boundary_hashes = partitioned.groupBy("range").agg(bounds).select(F.inline("ends"))
    duplicates = (
        partitioned.join(F.broadcast(boundary_hashes), HASH_COLUMNS, "left_semi")
        .groupBy(*HASH_COLUMNS)
        .agg(
            F.min("range").alias("range"),
            F.count_distinct("document").alias("documents"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    return {(row.high, row.low): row["range"] for row in duplicates.collect()}


def _find_lines_to_drop(
    batches: Iterator[pa.RecordBatch],
    boundary_hashes: Mapping[tuple[int, int], int],
    min_documents: int,
    keep_first: bool,
) -> Iterator[pa.RecordBatch]:
    """Stream one sorted partition and yield the document and position of each line to drop.

    Only rows of a batch's last hash are buffered, and only while it is below ``min_documents``.
    """
    buffered, carryover_hash = [], None
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        high, low, doc_hash = (
            rows[name].to_numpy() for name in (*HASH_COLUMNS, "owner")
        )
        is_first = is_run_start(high) | is_run_start(low)
        run_ids = np.cumsum(is_first) - 1
        is_duplicate = (
            np.bincount(run_ids, is_first | is_run_start(doc_hash)) >= min_documents
        )

        first_hash = (high[0], low[0])
        last_hash = (high[-1], low[-1])
        partition_id = rows["range"][0].as_py()
        is_duplicate[0] |= first_hash == carryover_hash or first_hash in boundary_hashes
        is_duplicate[-1] |= last_hash in boundary_hashes
        is_first[0] = (
            first_hash != carryover_hash
            and boundary_hashes.get(first_hash, partition_id) == partition_id
        )
        yield rows.select(["document", "position"]).filter(
            is_duplicate[run_ids] & ~(is_first & keep_first)
        )
        carryover_hash = last_hash if is_duplicate[-1] else None
        buffered = [] if is_duplicate[-1] else [rows.filter(run_ids == run_ids[-1])]
