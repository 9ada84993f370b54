"""Identify Parquet rows by file path and row index, and filter them without a shuffle.

A table of locators repeats the file path for every row and quickly exceeds the broadcast limit, at
which point joining with it shuffles all the text. Encoded as bitmaps, the same locators take about
one bit per row of the files, so hundreds of millions of rows can be filtered during the scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staplewatch.distributed.joins import BROADCAST_LIMIT_BYTES, broadcast_if_small

# Number of bits in a Spark bitmap.
BITMAP_ROWS = 32_768


def row_locator(df: DataFrame) -> Column:
    """Return a struct of ``row`` and ``file`` identifying each row of a Parquet scan or stream."""
    metadata = df.metadataColumn("_metadata")
    return F.struct(
        metadata["row_index"].alias("row"), metadata["file_path"].alias("file")
    )


def filter_by_locator(
    df: DataFrame,
    locator: Column,
    locators_df: DataFrame,
    keep: bool = True,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return the rows whose ``locator`` appears in the ``locator`` column of ``locators_df``.

    With ``keep=False``, return all other rows instead. ``df`` is shuffled only if the total size of
    the bitmaps exceeds ``limit_bytes``.
    """
    bitmaps = (
        locators_df.selectExpr(
            "locator.file",
            f"locator.row - locator.row % {BITMAP_ROWS} AS first_row",
            f"locator.row % {BITMAP_ROWS} AS bit",
        )
        .groupBy("file", "first_row")
        .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )
    bitmaps = broadcast_if_small(bitmaps, limit_bytes)
    bit_offset = locator["row"] % BITMAP_ROWS
    byte = F.substring(
        bitmaps["bitmap"], F.shiftright(bit_offset.cast("int"), 3) + 1, 1
    )
    join_conditions = [
        locator["file"] == bitmaps["file"],
        locator["row"] - bit_offset == bitmaps["first_row"],
        F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), bit_offset.cast("int") % 8)
        == 1,
    ]
    return df.join(bitmaps, join_conditions, "left_semi" if keep else "left_anti")
