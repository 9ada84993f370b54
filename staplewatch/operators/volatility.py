"""Price volatility, measured as the sample standard deviation of a series' monthly prices.

``by`` lists extra grouping columns, such as ``country``. Series are compared within each group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staplewatch.distributed.ordering import (
    ntile_from_position,
    add_row_numbers,
    rank_descending,
)
from staplewatch.distributed.workspace import checkpoint_rows
from staplewatch.functions.numbers import PRICE_DECIMALS
from staplewatch.functions.text import series_label, title_case
from staplewatch.operators.series import (
    drop_null_series_keys,
    drop_incomplete,
    mom_change,
    rolling_mean,
    full_series_window,
)
from staplewatch.schemas import SERIES_KEY

# A series needs more rows than this for its volatility to be listed or assigned a quartile.
SUPPORT_THRESHOLD_ROWS = 12


def series_volatility(
    monthly: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute ``price_stddev`` (null for a single row) and ``n_months`` for each series."""
    return monthly.groupBy(*keys).agg(
        F.stddev_samp("avg_price").alias("price_stddev"), F.count("*").alias("n_months")
    )


def volatility_min_support(
    monthly: DataFrame,
    support_threshold: int = SUPPORT_THRESHOLD_ROWS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the volatility of each series with more than ``support_threshold`` rows."""
    volatility = series_volatility(monthly, [*by, *SERIES_KEY])
    return volatility.filter(F.col("n_months") > support_threshold).drop("n_months")


def partition_stddev(monthly: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add each series' volatility to its rows as ``region_price_stddev``."""
    stddev = F.stddev_samp("avg_price").over(full_series_window(keys))
    return monthly.withColumn("region_price_stddev", stddev)


def attach_volatility(
    monthly: DataFrame, volatility: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Inner-join per-series volatility to the monthly rows, dropping rows with null join keys."""
    renamed = volatility.withColumnRenamed("price_stddev", "region_price_stddev").drop(
        "n_months"
    )
    return monthly.join(renamed, [*by, *SERIES_KEY])


def volatility_rank_rows(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the volatility and its rank among the *monthly rows* of the same commodity.

    All rows of a series tie, so three regions with 80 months each rank 1, 81 and 161. The ranking
    itself runs on one row per series, weighted by its month count.
    """
    monthly = checkpoint_rows(drop_incomplete(monthly, SERIES_KEY))
    ranks = rank_descending(
        series_volatility(monthly, [*by, *SERIES_KEY]),
        _rounded_volatility(),
        "volatility_rank",
        by=[*by, "commodity"],
        weight=F.col("n_months"),
    )
    return attach_volatility(monthly, ranks, by)


def series_trends(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the trend report: previous price, change, rolling mean, volatility and its rank."""
    keys = [*by, *SERIES_KEY]
    return rolling_mean(mom_change(volatility_rank_rows(monthly, by), keys), keys)


def volatility_rank_series(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank series by volatility across all commodities, with no minimum row count."""
    volatility = series_volatility(monthly, [*by, *SERIES_KEY]).drop("n_months")
    ranked = rank_descending(volatility, _rounded_volatility(), "volatility_rank", by)
    return ranked.withColumn("label", series_label("region", "commodity"))


def top_volatile(
    monthly: DataFrame,
    count: int = 10,
    support_threshold: int = SUPPORT_THRESHOLD_ROWS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the most volatile series with enough history, labelled for display."""
    top = volatility_min_support(monthly, support_threshold, by)
    order = [_rounded_volatility().desc(), *map(F.asc_nulls_last, SERIES_KEY)]
    if by:
        # Spark also applies this limit before the shuffle, so large groups shuffle few rows.
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        top = (
            top.withColumn("_place", row_number)
            .filter(F.col("_place") <= count)
            .drop("_place")
        )
    else:
        top = top.orderBy(*order).limit(count)
    return top.withColumn("label", series_label(title_case("region"), "commodity"))


def volatility_quartiles(
    monthly: DataFrame, support_threshold: int = SUPPORT_THRESHOLD_ROWS
) -> DataFrame:
    """Assign each commodity's regions to volatility quartiles, where 1 is the most volatile."""
    volatility = volatility_min_support(
        drop_null_series_keys(monthly), support_threshold
    )
    numbered = add_row_numbers(
        volatility, [_rounded_volatility().desc(), "region"], ["commodity"]
    )
    return numbered.select(
        *volatility.columns, ntile_from_position(4).alias("risk_quartile")
    )


def _rounded_volatility() -> Column:
    return F.round("price_stddev", PRICE_DECIMALS)
