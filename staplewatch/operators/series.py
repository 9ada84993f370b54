"""Window operations on price series.

A series has at most one row per calendar month, so its window partition stays small regardless of
the number of underlying quotes. ``keys`` are the columns that identify a series.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staplewatch.distributed.workspace import write_bucketed
from staplewatch.functions.calendar import months_apart
from staplewatch.functions.numbers import pct_change
from staplewatch.schemas import SERIES_KEY

ROLLING_ROWS = 3
ROWS_PER_BUCKET = 500_000


def repartition_by_series(
    monthly: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Bucket the rows by series key so that later windows and aggregations by series avoid a shuffle.

    A table that fits in one bucket is cheaper to reshuffle, so it is returned unchanged.
    """
    n_buckets = monthly.count() // ROWS_PER_BUCKET + 1
    if n_buckets == 1:
        return monthly
    parallelism = monthly.sparkSession.sparkContext.defaultParallelism
    return write_bucketed([monthly], keys, max(n_buckets, parallelism))


def ordered_series_window(keys: Sequence[str] = SERIES_KEY) -> WindowSpec:
    """Return a window partitioned by series and ordered by month, nulls last."""
    return Window.partitionBy(*keys).orderBy(F.asc_nulls_last("month"))


def full_series_window(keys: Sequence[str] = SERIES_KEY) -> WindowSpec:
    """Return a window over the whole series. It shares a sort with :func:`ordered_series_window`."""
    return ordered_series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def expanding_series_window(keys: Sequence[str] = SERIES_KEY) -> WindowSpec:
    """Return a window over each series up to and including the current row."""
    return ordered_series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def drop_incomplete(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows filter pushdown."""
    return rows.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def drop_null_series_keys(
    monthly: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Drop rows with a null series key or month."""
    return drop_incomplete(monthly, [*keys, "month"])


def add_series_position(
    series: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add ``place``, the 1-based row number in the series, and ``n_months``, the series length."""
    return series.withColumns(
        {
            "place": F.row_number().over(ordered_series_window(keys)),
            "n_months": F.count("*").over(full_series_window(keys)),
        }
    )


def filter_min_history(
    series: DataFrame, min_rows: int, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Keep series with at least ``min_rows`` rows, adding the :func:`add_series_position` columns."""
    return add_series_position(series, keys).filter(F.col("n_months") >= min_rows)


def lag_price(series: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add ``prev_month_price``, the price in the previous row, regardless of calendar gaps."""
    return series.withColumn(
        "prev_month_price", F.lag("avg_price").over(ordered_series_window(keys))
    )


def mom_change(series: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add ``prev_month_price`` and ``mom_pct_change``, the percent change from it."""
    change = pct_change("avg_price", "prev_month_price")
    return lag_price(series, keys).withColumn("mom_pct_change", change)


def calendar_change(series: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Like :func:`mom_change`, but null unless the previous calendar month has a positive price."""
    window = ordered_series_window(keys)
    lagged = series.withColumns(
        {
            "_month": F.lag("month").over(window),
            "_price": F.lag("avg_price").over(window),
        }
    )
    prev_month_price = F.expr(
        "if(add_months(_month, 1) = month AND _price > 0, _price, NULL)"
    )
    return (
        lagged.withColumn("prev_month_price", prev_month_price)
        .withColumn("mom_pct_change", pct_change("avg_price", "prev_month_price"))
        .drop("_month", "_price")
    )


def rolling_mean(
    series: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    rows: int = ROLLING_ROWS,
    include_current: bool = True,
    name: str = "rolling_3mo_avg",
) -> DataFrame:
    """Add the rolling mean price over up to ``rows`` rows, ending at the current or previous row."""
    frame_end = 0 if include_current else -1
    window = ordered_series_window(keys).rowsBetween(frame_end - rows + 1, frame_end)
    return series.withColumn(name, F.avg("avg_price").over(window))


def latest_trend(monthly: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return each series' ``last_month`` with its price, percent change and rolling mean."""
    trend = rolling_mean(mom_change(drop_null_series_keys(monthly, keys), keys), keys)
    return (
        add_series_position(trend, keys)
        .filter("place = n_months")
        .selectExpr(
            *keys,
            "month AS last_month",
            "avg_price",
            "mom_pct_change",
            "rolling_3mo_avg",
        )
    )


def series_gaps(monthly: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return each run of missing months within a series, with the prices before and after it."""
    window = ordered_series_window(keys)
    return (
        lag_price(drop_null_series_keys(monthly, keys), keys)
        .withColumn("_before", F.lag("month").over(window))
        .select(
            *keys,
            F.add_months("_before", 1).alias("gap_start"),
            F.add_months("month", -1).alias("gap_end"),
            (months_apart("month", "_before") - 1).alias("missing_months"),
            F.col("prev_month_price").alias("price_before"),
            F.col("avg_price").alias("price_after"),
        )
        .filter("missing_months > 0")
    )


def calendar_aligned_trends(
    monthly: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Fill in each series' missing months, computing changes between observed prices only.

    ``carried_price`` forward-fills the latest observed price, and ``months_stale`` gives its age.
    """
    window = ordered_series_window(keys)
    months_covered = F.coalesce(months_apart("_next", "month"), F.lit(1))
    gap_filled = (
        drop_null_series_keys(monthly, keys)
        .withColumn("_next", F.lead("month").over(window))
        .withColumn("months_stale", F.explode(F.sequence(F.lit(0), months_covered - 1)))
        .selectExpr(
            *keys,
            "add_months(month, int(months_stale)) AS month",
            "if(months_stale = 0, avg_price, NULL) AS avg_price",
            "avg_price AS carried_price",
            "months_stale",
        )
    )
    return gap_filled.withColumns(
        {
            "mom_pct_change": pct_change(
                "avg_price", F.lag("avg_price", 1).over(window)
            ),
            "yoy_pct_change": pct_change(
                "avg_price", F.lag("avg_price", 12).over(window)
            ),
        }
    )
