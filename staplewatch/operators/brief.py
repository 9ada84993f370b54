"""Summarise each commodity's analysis results as metrics and plain-language recommendations."""

from calendar import month_name

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplewatch.functions.numbers import EPSILON, PRICE_DECIMALS

# Minimum number of monthly observations for a rainfall correlation to be actionable.
MIN_PAIRS = 12


def wettest_month(weather: DataFrame) -> int | None:
    """Return the month number with the highest mean rainfall; ties go to the earliest month."""
    monthly_rain = weather.dropna(subset=["month", "rainfall_mm"]).groupBy(
        F.month("month").alias("n")
    )
    monthly_rain = monthly_rain.agg(
        F.round(F.avg("rainfall_mm"), PRICE_DECIMALS).alias("rain")
    )
    wettest_row = monthly_rain.orderBy(F.desc("rain"), "n").first()
    return wettest_row.n if wettest_row else None


def build_findings(
    volatility: DataFrame,
    price_changes: DataFrame,
    correlations: DataFrame,
    scorecards: DataFrame,
    wettest_month_num: int | None,
) -> DataFrame:
    """Combine the analysis results into one row per commodity.

    Reports the most volatile region and its real price change, the region to watch, the model's
    gain over the baseline and the wettest month. Ties are broken by region name, then by shortest
    lead time. Unavailable results are null.
    """

    def select_top_per_commodity(df: DataFrame, metric: str, *fields: str) -> DataFrame:
        top_row_sql = f"min(struct(-round({metric}, {PRICE_DECIMALS}) AS _rank, {', '.join(fields)}))"
        top_rows = df.groupBy("commodity").agg(F.expr(top_row_sql).alias("best"))
        return top_rows.select("commodity", "best.*").drop("_rank")

    valid_correlations = correlations.filter(
        f"correlation IS NOT NULL AND n_pairs >= {MIN_PAIRS}"
    )
    watch_regions = select_top_per_commodity(
        valid_correlations,
        "abs(correlation)",
        "region AS watch_region",
        "lead_months",
        "correlation",
    )
    return (
        select_top_per_commodity(volatility, "price_stddev", "region")
        .join(price_changes, ["region", "commodity"], "left")
        .join(watch_regions, "commodity", "left")
        .join(scorecards, "commodity", "left")
        .selectExpr(
            "commodity",
            "region AS volatile_region",
            "real_pct",
            "watch_region",
            "lead_months",
            "correlation",
            f"if(baseline_mae < {EPSILON}, NULL, 100 * (1 - model_mae / baseline_mae))"
            " AS model_gain_pct",
        )
        .withColumn("wettest_month", F.lit(wettest_month_num).cast("long"))
    )


def add_recommendations(findings: DataFrame) -> DataFrame:
    """Format the output of :func:`build_findings` as four sentences of advice per commodity."""
    month_names_sql = ", ".join(f"'{name}'" for name in month_name)
    risk_sql = """
        format_string('%s prices swing most in %s', commodity, volatile_region)
        || if(real_pct IS NULL, ', where the change after inflation is unknown.',
              format_string(', where they %s by %.0f percent after inflation.',
                            if(real_pct < 0, 'fell', 'rose'), abs(real_pct)))"""
    rain_sql = """
        if(watch_region IS NULL, 'No region has enough history to link its prices to rainfall.',
           format_string('Watch %s first: its prices follow the rain of %s earlier most closely'
                         || ' (correlation %+.2f).', watch_region,
                         if(lead_months = 1, 'a month', lead_months || ' months'), correlation))"""
    model_sql = f"""
        CASE WHEN model_gain_pct > {100 * EPSILON}
               THEN format_string('The model cuts the error of repeating the last price by'
                                  || ' %.0f percent.', model_gain_pct)
             WHEN model_gain_pct IS NOT NULL
               THEN 'The model does not beat the baseline, so plan with the last price.'
             ELSE 'The model is not shown to beat the baseline, so plan with the last price.'
        END"""
    action_sql = f"""
        'Place buffer stock in ' || volatile_region
        || coalesce(' before the rains peak in ' || array({month_names_sql})[int(wettest_month)], '')
        || '.'"""
    sentences = map(F.expr, (risk_sql, rain_sql, model_sql, action_sql))
    return findings.select("commodity", F.concat_ws(" ", *sentences).alias("advice"))
