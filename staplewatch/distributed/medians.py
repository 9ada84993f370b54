"""Exact medians for groups of any size.

Spark's ``median`` holds every distinct value of a group in the memory of one task. Here a
quantile sketch first gives lower and upper bounds on each group's median, and only the values
within those bounds, about one in a thousand, are counted and ranked.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplewatch.distributed.joins import broadcast_if_small, null_safe_join
from staplewatch.distributed.ordering import rank_descending

SKETCH_ACCURACY = 10_000


def exact_median(
    df: DataFrame, by: Sequence[str], value: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Return ``median`` and ``n_values`` for each group with a non-null value. Scans ``df`` twice.

    For an even count the median is the mean of the two middle values. ``accuracy`` trades sketch
    size against the tightness of the bounds and never changes the result.
    """
    values_df = df.select(*by, F.col(value).alias("_value"))
    # The sketch's relative rank error is at most 1 / accuracy.
    margin = min(4 / accuracy, 0.5)
    bounds_df = values_df.groupBy(*by).agg(
        F.count("_value").alias("n_values"),
        F.percentile_approx("_value", [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_ends"
        ),
    )
    bounds_df = bounds_df.selectExpr(
        *by, "n_values", "_ends[0] AS _low", "_ends[1] AS _high"
    )

    # Clamping values to the bounds does not change the median.
    clamped = F.expr("least(greatest(_value, _low), _high) AS _middle")
    counts_df = (
        null_safe_join(values_df, broadcast_if_small(bounds_df), by, "inner")
        .groupBy(*by, "n_values", clamped)
        .agg(F.count("_value").alias("_copies"))
        .filter("_copies > 0")
    )
    ranked_df = rank_descending(
        counts_df, F.col("_middle"), "_first", by, weight=F.col("_copies")
    )
    return (
        ranked_df.filter(
            "_first <= n_values div 2 + 1 AND _first + _copies > (n_values + 1) div 2"
        )
        .groupBy(*by, "n_values")
        .agg(F.avg("_middle").alias("median"))
    )
