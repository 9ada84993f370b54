"""Early warning signals: price shocks, sustained rises and priority regions for relief stock."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staplewatch.functions.numbers import RATIO_DECIMALS, pct_change
from staplewatch.operators.series import (
    calendar_change,
    drop_null_series_keys,
    rolling_mean,
    expanding_series_window,
    full_series_window,
)
from staplewatch.schemas import SERIES_KEY

SHOCK_PCT = 20
WARNING_PCT = 5


def pct_change_at_least(threshold_pct: float) -> Column:
    """Check whether ``mom_pct_change`` reaches ``threshold_pct``, allowing for rounding error."""
    return F.round("mom_pct_change", RATIO_DECIMALS) >= threshold_pct


def price_shock_months(
    monthly: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    threshold_pct: float = SHOCK_PCT,
) -> DataFrame:
    """Return months whose price rose at least ``threshold_pct`` from the prior calendar month."""
    return calendar_change(drop_null_series_keys(monthly, keys), keys).filter(
        pct_change_at_least(threshold_pct)
    )


def early_warning_episodes(
    monthly: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    threshold_pct: float = WARNING_PCT,
) -> DataFrame:
    """Find runs of consecutive months where the rolling mean rose at least ``threshold_pct``."""
    smoothed = rolling_mean(
        drop_null_series_keys(monthly, keys), keys, name="avg_price"
    )
    flagged = calendar_change(smoothed, keys).withColumn(
        "_alert", pct_change_at_least(threshold_pct)
    )
    # Gaps and islands: months in one episode share the same running count of non-alert months.
    episode_id = F.expr("count_if(_alert IS NOT TRUE)").over(
        expanding_series_window(keys)
    )
    rise_pct = pct_change(
        F.max_by("avg_price", "month"), F.min_by("prev_month_price", "month")
    )
    return (
        flagged.withColumns(
            {
                "_episode": episode_id,
                "_last": F.max("month").over(full_series_window(keys)),
            }
        )
        .filter("_alert")
        .groupBy(*keys, "_episode")
        .agg(
            F.min("month").alias("start_month"),
            F.max("month").alias("end_month"),
            F.count("*").alias("n_months"),
            rise_pct.alias("rise_pct"),
            F.expr("bool_or(month = _last) AS ongoing"),
        )
        .drop("_episode")
    )


def stock_watch_list(
    outlook: DataFrame, top_k: int = 10, horizon: int = 3
) -> DataFrame:
    """Return each commodity's top regions by forecast price rise ``horizon`` months ahead.

    Only series whose forecast beats the baseline and that reach their commodity's latest month
    qualify. They sort first, so a single top-k per commodity, which Spark prunes before the
    shuffle, finds both that month and the list.
    """
    rise_pct = F.round("expected_rise_pct", RATIO_DECIMALS)
    priority_window = Window.partitionBy("commodity").orderBy(
        F.desc("last_month"), F.desc_nulls_last("_rise"), "region"
    )
    return (
        outlook.withColumnRenamed(f"forecast_{horizon}", "forecast")
        .withColumn("expected_rise_pct", pct_change("forecast", "last_price"))
        .withColumn(
            "_rise", F.when(F.expr("beats_baseline AND last_price > 0"), rise_pct)
        )
        .withColumn("priority", F.row_number().over(priority_window))
        .filter(F.col("priority") <= top_k)
        .withColumn(
            "_latest", F.max("last_month").over(Window.partitionBy("commodity"))
        )
        .filter("last_month = _latest AND _rise > 0")
        .withColumn("priority", F.col("priority").cast("long"))
        .select(
            "commodity",
            "priority",
            "region",
            "last_price",
            "forecast",
            "expected_rise_pct",
        )
    )
