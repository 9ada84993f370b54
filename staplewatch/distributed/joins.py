"""Joins and deduplication on keys that may be null or skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staplewatch.distributed.bloom import split_by_bloom_filter
from staplewatch.distributed.workspace import checkpoint_rows

BROADCAST_LIMIT_BYTES = 64 << 20
FEW_ROWS = 5000

# Broadcast the keys of batches up to this size. For larger batches, broadcast a Bloom filter.
FEW_KEYS = 100_000


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Checkpoint a join side and broadcast it if its measured size is within ``limit_bytes``.

    A larger side uses a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    rows = checkpoint_rows(rows)
    # JSON length is a conservative estimate of row size that works for any column types.
    size_bytes = rows.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return F.broadcast(rows) if size_bytes <= limit_bytes else rows.hint("merge")


def broadcast_if_few_rows(rows: DataFrame) -> DataFrame:
    """Like :func:`broadcast_if_small`, for a join side that usually has only a few narrow rows.

    Up to ``FEW_ROWS`` rows are collected directly, avoiding the checkpoint and the sizing job.
    """
    head = rows.limit(FEW_ROWS + 1).toArrow()
    if len(head) > FEW_ROWS:
        return broadcast_if_small(rows)
    return F.broadcast(rows.sparkSession.createDataFrame(head, rows.schema))


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Run an inner or left join with null-safe key equality, keeping only the left key columns."""
    aliases = {name: f"_other_{name}" for name in key}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def prefilter_by_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key is in the batch, plus a few false positives from hashing.

    The stored table is not shuffled. A downstream join or aggregation then shuffles roughly the
    rows that the batch touches, instead of the whole table for every batch.
    """
    hashes_df = _hash_keys(batch_df, stored_df, key)
    count = batch_df.count()
    if count > FEW_KEYS:
        return split_by_bloom_filter(stored_df, key, hashes_df, count)[0]
    lookup_df = F.broadcast(hashes_df.distinct())
    return stored_df.join(lookup_df, F.xxhash64(*key) == F.col("_wanted"), "left_semi")


def anti_join_on_key(
    stored_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return exactly the stored rows whose key is not in the batch, using null-safe equality.

    Only candidate matches are shuffled and compared. All other rows bypass the shuffle.
    """
    keys_df = batch_df.select(*key)
    count = batch_df.count()
    if count <= FEW_KEYS:
        return null_safe_join(stored_df, F.broadcast(keys_df), key, "left_anti")
    candidates_df, unmatched_df = split_by_bloom_filter(
        stored_df, key, _hash_keys(batch_df, stored_df, key), count
    )
    # Use a left join: Spark would push an anti join below the Bloom filter and shuffle every row.
    joined_df = null_safe_join(
        candidates_df, keys_df.withColumn("_found", F.lit(True)), key, "left"
    )
    return unmatched_df.union(joined_df.filter(F.isnull("_found")).drop("_found"))


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key.

    Spark also applies the one-row limit before the shuffle, so a hot key sends one row per task.
    """
    # Leading with a hash lets the sort skip most string comparisons on the key.
    latest_first = Window.partitionBy(F.xxhash64(*key), *key).orderBy(
        *map(F.desc, version)
    )
    return (
        rows.withColumn("_age", F.row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def _hash_keys(
    batch_df: DataFrame, stored_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Hash the batch keys after casting to the stored types, since hashes depend on the type."""
    cast_keys = (
        F.col(field.name).try_cast(field.dataType)
        for field in stored_df.select(*key).schema
    )
    return batch_df.select(F.xxhash64(*cast_keys).alias("_wanted"))
