"""Duplicate key detection with bounded task size, regardless of the duplicate rate."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplewatch.distributed.joins import prefilter_by_keys
from staplewatch.distributed.workspace import checkpoint_rows
from staplewatch.functions.hashing import fingerprint

KEYS_PER_TASK = 1_000_000


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their count ``n``. Nulls compare equal.

    A plain ``groupBy`` would hold all of a task's keys in memory and shuffle them. This counts
    hashes first, then only the keys with a duplicated hash. Both aggregations use enough tasks to
    stay within ``KEYS_PER_TASK``.
    """
    rows, max_distinct = rows.select(*key), rows.count()
    if max_distinct > KEYS_PER_TASK:
        hashes_df = checkpoint_rows(
            _count_duplicates(rows.select(fingerprint(key)), max_distinct).drop("n")
        )
        fingerprinted_df = rows.select("*", fingerprint(key))
        max_distinct = hashes_df.count()
        rows = prefilter_by_keys(fingerprinted_df, hashes_df, ["fingerprint"]).drop(
            "fingerprint"
        )
    return _count_duplicates(rows, max_distinct)


def _count_duplicates(keys: DataFrame, max_distinct: int) -> DataFrame:
    """Return the duplicated rows with their count ``n``.

    ``max_distinct`` is an approximate upper bound on the number of distinct rows.
    """
    key_cols = keys.columns
    if max_distinct <= KEYS_PER_TASK:
        return keys.groupBy(key_cols).agg(F.count("*").alias("n")).filter("n > 1")

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate each batch so that a hot key does not overload a single task."""
        for batch in batches:
            groups = pa.table(batch).group_by(key_cols, use_threads=False)
            counts = groups.aggregate([([], "count_all")]).select(
                [*key_cols, "count_all"]
            )
            yield from counts.rename_columns([*key_cols, "n"]).to_batches()

    num_partitions = max(
        max_distinct // KEYS_PER_TASK + 1,
        keys.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        keys.mapInArrow(
            count_per_batch, keys.withColumn("n", F.lit(None).cast("long")).schema
        )
        .repartition(num_partitions, *key_cols)
        .groupBy(key_cols)
        .agg(F.sum("n").alias("n"))
        .filter("n > 1")
    )
