"""K-means segmentation of price series by drift and volatility."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplewatch.distributed.clustering import standardised_k_means
from staplewatch.operators.series import drop_null_series_keys, lag_price
from staplewatch.operators.volatility import SUPPORT_THRESHOLD_ROWS
from staplewatch.schemas import SERIES_KEY

SEGMENTS = 4


def log_return_stats(monthly: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Compute log-return ``drift`` and ``volatility`` for positive series with enough history."""
    log_return = F.log(F.try_divide("avg_price", "prev_month_price"))
    return (
        lag_price(drop_null_series_keys(monthly, keys), keys)
        .groupBy(*keys)
        .agg(
            F.avg(log_return).alias("drift"),
            F.stddev_samp(log_return).alias("volatility"),
            F.expr(
                f"count(*) > {SUPPORT_THRESHOLD_ROWS} AND min(avg_price) > 0 AS _usable"
            ),
        )
        .filter("_usable")
        .drop("_usable")
    )


def segment_series(
    monthly: DataFrame, keys: Sequence[str] = SERIES_KEY, n_segments: int = SEGMENTS
) -> DataFrame:
    """Assign each series a ``segment``, numbered by rising volatility, and centroid ``distance``."""
    clustered = standardised_k_means(
        log_return_stats(monthly, keys), "volatility", "drift", n_segments
    )
    return clustered.withColumnRenamed("cluster", "segment")


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Compute the size, mean drift and mean volatility of each segment."""
    return segmented.groupBy("segment").agg(
        F.count("*").alias("n_series"),
        F.avg("drift").alias("mean_drift"),
        F.avg("volatility").alias("mean_volatility"),
    )
