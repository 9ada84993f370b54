"""A Bloom filter stored as a small table, used to separate non-matching rows before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staplewatch.distributed.workspace import checkpoint_rows

# Each key sets four bits of one 64-bit word. At this load the false positive rate is about 0.5%.
KEYS_PER_WORD = 4
WORDS_PER_ROW = 1024
# Caps the filter at 64 MB. Extra keys add false positives but never cause false negatives.
MAX_ROWS = 8192


def split_by_bloom_filter(
    rows: DataFrame, key: Sequence[str], hashes_df: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches.

    The ``xxhash64`` of each key is tested against a filter of the ``count`` given hashes.
    """
    size = min(count // (KEYS_PER_WORD * WORDS_PER_ROW) + 1, MAX_ROWS) * WORDS_PER_ROW
    masks_df = hashes_df.select(*_word_index_and_mask(hashes_df[0], size))
    zeros_df = hashes_df.sparkSession.range(size).selectExpr("id AS word", "0L AS bits")
    words_df = (
        zeros_df.union(masks_df).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    )
    bloom_df = words_df.groupBy(F.expr(f"word div {WORDS_PER_ROW} AS _row")).agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("_words")
    )
    word_idx, mask = _word_index_and_mask(F.xxhash64(*key), size)
    probed_df = rows.join(
        F.broadcast(checkpoint_rows(bloom_df)),
        F.floor(word_idx / WORDS_PER_ROW) == F.col("_row"),
    )
    may_match = (
        F.get("_words", (word_idx % WORDS_PER_ROW).cast("int")).bitwiseAND(mask) == mask
    )
    return probed_df.filter(may_match).drop(*bloom_df.columns), probed_df.filter(
        ~may_match
    ).drop(*bloom_df.columns)


def _word_index_and_mask(key_hash: Column, size: int) -> tuple[Column, Column]:
    mask = F.lit(0)
    for shift in (40, 46, 52, 58):
        bit_idx = F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_idx)
        )
    return key_hash.bitwiseAND((1 << 40) - 1) % size, mask
