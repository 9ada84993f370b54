"""Logistic regression model that predicts next-month price shocks per series.

Features use only data from prior months to avoid target leakage.
"""

import datetime
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staplewatch.distributed.workspace import checkpoint_rows
from staplewatch.operators.alerts import SHOCK_PCT, pct_change_at_least
from staplewatch.operators.forecasting import TRAIN_FRACTION
from staplewatch.operators.marts import join_weather
from staplewatch.operators.rainfall import lagged_rainfall
from staplewatch.operators.series import (
    calendar_change,
    drop_null_series_keys,
    ordered_series_window,
)
from staplewatch.schemas import SERIES_MONTH_KEY

# Clip percent changes to this magnitude so that a misplaced decimal point cannot skew the fit.
CLIP_PCT = 40
# Added to monthly rainfall before taking ratios, so that dry months do not give extreme values.
RAIN_FLOOR_MM = 10
PENALTY = 1e-4

# The constants in the two ratios are weak priors for series with little history.
FEATURES = {
    "momentum": "last_change / 100",
    "overshoot": f"least(prev_month_price / nullif(recent_price, 0) - 1, {CLIP_PCT} / 100)",
    "restlessness": "ln((coalesce(moves_before, 0) + 20) / (months_before + 3))",
    "shock_record": "ln((shocks_before + 0.3) / (months_before + 6))",
    "season_sin": "sin(month(month) * pi() / 6)",
    "season_cos": "cos(month(month) * pi() / 6)",
    "national_rain_1": "national_1",
    "national_rain_2": "national_2",
    "regional_rain_1": "regional_1",
    "regional_rain_2": "regional_2",
}


def build_shock_features(
    monthly: DataFrame, national: DataFrame, regional: DataFrame
) -> DataFrame:
    """Build features and the ``is_shock`` label for months whose prior month has a positive price."""
    joined = drop_null_series_keys(monthly).join(
        _lagged_rainfall_log_ratio(regional, "regional", ["region"]),
        ["region", "month"],
        "left",
    )
    clipped_sql = f"sign(mom_pct_change) * least(abs(mom_pct_change), {CLIP_PCT})"
    changes = calendar_change(joined).withColumns(
        {"is_shock": pct_change_at_least(SHOCK_PCT), "change": F.expr(clipped_sql)}
    )
    window = ordered_series_window()
    history_window = window.rowsBetween(Window.unboundedPreceding, -1)
    history = changes.withColumns(
        {
            "last_change": F.lag("change").over(window),
            "recent_price": F.avg(F.abs("avg_price")).over(window.rowsBetween(-6, -1)),
            "months_before": F.count("change").over(history_window),
            "moves_before": F.sum(F.abs("change")).over(history_window),
            "shocks_before": F.count_if("is_shock").over(history_window),
        }
    )
    examples = join_weather(
        history.filter("is_shock IS NOT NULL"),
        _lagged_rainfall_log_ratio(national, "national"),
    )
    feature_exprs = (
        f"coalesce(nanvl({sql}, NULL), 0D) AS {name}" for name, sql in FEATURES.items()
    )
    return examples.selectExpr(*SERIES_MONTH_KEY, "is_shock", *feature_exprs)


def train_and_score_holdout(
    examples: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Train on the earliest ``train_fraction`` of examples, in whole months, and score the rest."""
    examples = checkpoint_rows(examples)
    # Collects only one row per calendar month.
    month_counts = sorted(
        examples.groupBy("month").agg(F.count("*"), F.count_if("is_shock")).collect()
    )
    train_months = _training_months(month_counts, train_fraction)
    n_train = sum(row[1] for row in train_months)
    n_shocks = sum(row[2] for row in train_months)
    base_rate = F.lit(n_shocks / n_train if n_train else 0.0)
    is_test = F.col("month") > train_months[-1].month if train_months else F.lit(False)
    # Fall back to the base rate unless the training set contains both classes.
    probability = (
        _fit(examples.filter(~is_test)) if 0 < n_shocks < n_train else base_rate
    )
    return examples.filter(is_test).select(
        *SERIES_MONTH_KEY,
        "is_shock",
        base_rate.alias("base_rate"),
        probability.alias("shock_probability"),
    )


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Compute the Brier score and ROC AUC for the model and the base-rate baseline.

    AUC uses probability bins of width 0.0001, so at most 10,001 rows are sorted per predictor.
    """
    unpivot_sql = (
        "stack(2, 'model', shock_probability, 'base_rate', base_rate) AS (predictor, p)"
    )
    bins = (
        scored.selectExpr("is_shock", unpivot_sql)
        .groupBy("predictor", F.expr("floor(p * 10000) AS level"))
        .agg(
            F.expr("double(count_if(is_shock)) AS shocks"),
            F.expr("double(count_if(NOT is_shock)) AS calm"),
            F.expr("sum(pow(p - int(is_shock), 2)) AS squared_error"),
        )
    )
    cumulative_negatives = F.sum("calm").over(
        Window.partitionBy("predictor").orderBy("level")
    )
    return (
        bins.withColumn("calm_below", cumulative_negatives - F.col("calm") / 2)
        .groupBy("predictor")
        .agg(
            F.expr("bigint(sum(shocks + calm)) AS n_test"),
            F.expr("bigint(sum(shocks)) AS n_shocks"),
            F.expr("sum(squared_error) / sum(shocks + calm) AS brier_score"),
            F.expr(
                "try_divide(sum(shocks * calm_below), sum(shocks) * sum(calm)) AS roc_area"
            ),
        )
    )


def _lagged_rainfall_log_ratio(
    weather: DataFrame, prefix: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return lagged log ratios of rainfall to its expanding mean for the same month of the year."""
    seasonal_window = Window.partitionBy(*by, F.month("month")).orderBy("month")
    smoothed_rain = F.col("rainfall_mm") + RAIN_FLOOR_MM
    partitioned = weather.repartition(*by) if by else weather
    log_ratios = partitioned.withColumn(
        "wetness",
        F.log(F.try_divide(smoothed_rain, F.avg(smoothed_rain).over(seasonal_window))),
    )
    return lagged_rainfall(log_ratios, prefix, by, measure="wetness")


def _training_months(
    month_counts: Sequence[tuple[datetime.date, int, int]], train_fraction: float
) -> Sequence[tuple[datetime.date, int, int]]:
    """Return the months containing any of the earliest ``floor(train_fraction * n)`` examples."""
    offsets = list(accumulate((n for _, n, _ in month_counts), initial=0))
    return [
        month
        for month, start in zip(month_counts, offsets)
        if start < int(train_fraction * offsets[-1])
    ]


def _fit(training: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over the features."""
    vectors = training.select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        F.expr("double(is_shock) AS label"),
    )
    model = LogisticRegression(regParam=PENALTY).fit(vectors)
    terms = [
        f"{weight:.17e} * {name}" for name, weight in zip(FEATURES, model.coefficients)
    ]
    return F.expr(f"1 / (1 + exp(-({model.intercept:.17e} + {' + '.join(terms)})))")
