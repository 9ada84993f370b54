"""Exact row numbers and ranks for groups too large for one task.

A window function sorts each group in a single task. Here the rows are range-partitioned instead,
and each partition is numbered independently, then offset by the totals of preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staplewatch.distributed.joins import broadcast_if_few_rows
from staplewatch.distributed.workspace import get_num_partitions, checkpoint_rows


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number within each ``by`` group, and ``group_size``.

    Rows are numbered in ``order_by`` order. Without groups the result is also globally sorted.
    """
    partitioned_df = checkpoint_rows(
        _range_partition(df, by, order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumn("_id", F.monotonically_increasing_id())
    )
    group_window = Window.partitionBy("_group")
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(F.count("*").alias("_rows"), F.max("_id").alias("_last_id"))
        .select(
            "_group",
            "_slice",
            (
                F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_last_id")
            ).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    # Without groups there is one offset per partition. With groups, skew is bounded because no
    # join key spans more than one partition.
    offsets_df = broadcast_if_few_rows(offsets_df) if by else F.broadcast(offsets_df)
    return partitioned_df.join(offsets_df, ["_group", "_slice"]).select(
        *df.columns, F.expr("_id + _shift AS position"), "group_size"
    )


def rank_descending(
    df: DataFrame,
    score: Column,
    rank_col: str,
    by: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1 plus the total weight of the group's rows with a higher score.

    The default weight is 1. Equal scores share a rank and nulls tie for last. Tied rows are also
    spread across partitions, since a large fraction of the rows may have the same score.
    """
    scored_df = df.withColumns(
        {"_score": score, "_weight": F.lit(1) if weight is None else weight}
    )
    score_desc = F.desc_nulls_last("_score")
    partitioned_df = checkpoint_rows(
        _range_partition(scored_df, by, [score_desc, F.xxhash64(*df.columns)])
    )
    partition_window = Window.partitionBy("_group", "_slice").orderBy(score_desc)
    tie_window = partition_window.rangeBetween(Window.currentRow, Window.currentRow)
    rank = (
        1 + F.sum("_weight").over(partition_window) - F.sum("_weight").over(tie_window)
    )
    if get_num_partitions(partitioned_df) > 1:
        runs_df = partitioned_df = partitioned_df.withColumn(
            "_tie", F.struct("_group", "_score")
        )
        for run_col in ("_group", "_tie"):
            partitioned_df = partitioned_df.join(
                _carryover_weights(runs_df, run_col), [run_col, "_slice"], "left"
            )
        rank += F.expr("coalesce(_group_carry, 0) - coalesce(_tie_carry, 0)")
    return partitioned_df.select(*df.columns, rank.alias(rank_col))


def ntile_from_position(num_buckets: int) -> Column:
    """Compute ``ntile`` from the output of :func:`add_row_numbers`. Larger buckets come first."""
    base_size = f"(group_size div {num_buckets})"
    num_large = f"(group_size % {num_buckets})"
    return F.expr(
        f"1 + CASE WHEN position <= {num_large} * ({base_size} + 1) THEN (position - 1) div ({base_size} + 1)"
        f" ELSE (position - 1 - {num_large}) div {base_size} END"
    )


def _range_partition(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows. Callers must checkpoint the result, as the bounds are sampled."""
    # Wrapping the group key in a struct makes joins on it null-safe.
    group_key = F.struct(*by) if by else F.lit(0)
    return df.repartitionByRange(*by, *order_by).withColumns(
        {"_group": group_key, "_slice": F.spark_partition_id()}
    )


def _carryover_weights(partitioned_df: DataFrame, run_col: str) -> DataFrame:
    """Return the total weight in preceding partitions for each run of equal ``run_col`` values.

    Only a partition's first run can have started earlier, so there is at most one row per
    partition.
    """
    preceding = (
        Window.partitionBy(run_col)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.broadcast(
        partitioned_df.groupBy(run_col, "_slice")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            run_col,
            "_slice",
            F.sum("_weight").over(preceding).alias(f"{run_col}_carry"),
        )
        .filter(f"{run_col}_carry IS NOT NULL")
    )
