"""Analyse price drivers: inflation, exchange rates, seasonality and weather."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staplewatch.distributed.medians import exact_median
from staplewatch.functions.calendar import month_index, month_number, month_start
from staplewatch.functions.numbers import EPSILON, finite_or_null, pct_change
from staplewatch.operators.marts import join_cpi, join_weather
from staplewatch.operators.rainfall import lagged_rainfall
from staplewatch.operators.series import drop_null_series_keys, drop_incomplete
from staplewatch.schemas import SERIES_KEY

MIN_ATTRIBUTION_ROWS = 60

# Regression terms for each factor. January is the reference level for the month dummies.
ATTRIBUTION_FACTORS = {
    "weather": ["rain_1", "rain_2"],
    "inflation": ["ln(cpi)"],
    "season": [f"double(month(month) = {month_num})" for month_num in range(2, 13)],
}

# A term is collinear with earlier ones when they leave less than this share of its variance.
COLLINEARITY_TOLERANCE = 1e-10


def inflation_decomposition(monthly: DataFrame, cpi: DataFrame) -> DataFrame:
    """Split each series' price change, from first to last CPI month, into inflation and real."""
    with_cpi = (
        join_cpi(drop_null_series_keys(monthly), cpi)
        .filter("avg_price > 0")
        .filter(finite_or_null("cpi") > 0)
    )
    measures = {
        "nominal_pct": "avg_price",
        "inflation_pct": "cpi",
        "real_pct": "avg_price / cpi",
    }
    changes = [
        pct_change(
            F.expr(f"max_by({sql}, month)"), F.expr(f"min_by({sql}, month)")
        ).alias(name)
        for name, sql in measures.items()
    ]
    return (
        with_cpi.groupBy(*SERIES_KEY)
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            *changes,
        )
        .filter("first_month < last_month")
    )


def implied_exchange_rate(prices: DataFrame) -> DataFrame:
    """Compute the monthly median local-to-USD price ratio and its year-over-year change."""
    quotes = (
        drop_incomplete(prices, ["currency", "date"])
        .filter((finite_or_null("price") > 0) & (finite_or_null("usdprice") > 0))
        .withColumns(
            {"month": month_start("date"), "rate": F.try_divide("price", "usdprice")}
        )
    )
    rates = exact_median(quotes, ["currency", "month"], "rate").selectExpr(
        "currency", "month", "n_values AS n_quotes", "median AS local_per_usd"
    )
    prior_year_window = (
        Window.partitionBy("currency")
        .orderBy(month_index("month"))
        .rangeBetween(-12, -12)
    )
    return (
        rates.withColumn("_earlier", F.first("local_per_usd").over(prior_year_window))
        .withColumn("yearly_pct_change", pct_change("local_per_usd", "_earlier"))
        .drop("_earlier")
    )


def seasonal_profile(monthly: DataFrame) -> DataFrame:
    """Compute a seasonal index per commodity and month number, using complete years only.

    The index is the mean ratio of the monthly price to its series' annual mean.
    """
    year_window = Window.partitionBy(*SERIES_KEY, "_year")
    return (
        drop_null_series_keys(monthly)
        .filter("avg_price > 0")
        .withColumn("_year", F.year("month"))
        .withColumns(
            {
                "_months": F.count("*").over(year_window),
                "_mean": F.avg("avg_price").over(year_window),
            }
        )
        .filter("_months = 12")
        .groupBy("commodity", month_number("month").alias("month_num"))
        .agg(
            F.count("*").alias("n_series_years"),
            F.expr("avg(avg_price / _mean) AS seasonal_index"),
        )
    )


def price_attribution(
    monthly: DataFrame,
    weather: DataFrame,
    cpi: DataFrame,
    min_rows: int = MIN_ATTRIBUTION_ROWS,
) -> DataFrame:
    """Compute each factor's share of within-region log price variance, per commodity.

    A factor's share is the drop in R-squared when it is excluded. Centring every term within its
    series replaces per-region intercepts, so the regression has 14 terms for any number of
    regions, and each commodity reduces to one small cross-product matrix.
    """
    terms = [
        *(term for group in ATTRIBUTION_FACTORS.values() for term in group),
        "ln(avg_price)",
    ]
    target_index = len(terms) - 1
    joined = join_weather(
        join_cpi(drop_null_series_keys(monthly), cpi), lagged_rainfall(weather, "rain")
    )
    joined = joined.filter(
        "avg_price > 0 AND cpi > 0 AND rain_1 IS NOT NULL AND rain_2 IS NOT NULL"
    )
    matrices = _centred_cross_products(joined, terms).filter(
        F.col("n_rows") >= min_rows
    )

    def build_rss_sql(excluded_factor: str | None) -> str:
        pivots = (
            i
            for i in range(target_index)
            if terms[i] not in ATTRIBUTION_FACTORS.get(excluded_factor, ())
        )
        return f"{_residual_cross_products_sql(pivots)}[{target_index}][{target_index}]"

    def build_share_sql(reduced_model_rss: str) -> str:
        return (
            f"if(total < {EPSILON}, NULL, ({reduced_model_rss} - unexplained) / total)"
        )

    return matrices.selectExpr(
        "*",
        f"products[{target_index}][{target_index}] AS total",
        f"{build_rss_sql(None)} AS unexplained",
    ).selectExpr(
        "commodity",
        "n_rows",
        f"{build_share_sql('total')} AS explained_share",
        *(
            f"{build_share_sql(build_rss_sql(factor))} AS {factor}_share"
            for factor in ATTRIBUTION_FACTORS
        ),
    )


def _centred_cross_products(df: DataFrame, terms: list[str]) -> DataFrame:
    """Compute ``n_rows`` and the ``products`` matrix of series-centred terms per commodity."""
    aliases = [f"x{i}" for i in range(len(terms))]
    window_sql = f"OVER (PARTITION BY {', '.join(SERIES_KEY)})"
    aliased = df.selectExpr(
        *SERIES_KEY, *(f"{term} AS {x}" for term, x in zip(terms, aliases))
    )
    with_means = aliased.selectExpr(
        "*", *(f"avg({x}) {window_sql} AS mean_{x}" for x in aliases)
    )
    # A term that is constant within a series must centre to exactly zero despite rounding error.
    deviations = (
        f"if(abs({x} - mean_{x}) > 1e-13 * abs({x}), {x} - mean_{x}, 0D) AS {x}"
        for x in aliases
    )
    # Summing the matrix row by row keeps the aggregate narrow enough for whole-stage codegen.
    sums = F.expr(
        f"array({', '.join(f'sum(x * {alias})' for alias in aliases)}) AS sums"
    )
    return (
        with_means.selectExpr("commodity", *deviations)
        .selectExpr("*", f"posexplode(array({', '.join(aliases)})) AS (place, x)")
        .groupBy("commodity", "place")
        .agg(F.count("*").alias("n_rows"), sums)
        .groupBy("commodity", "n_rows")
        .agg(F.expr("sort_array(collect_list(struct(place, sums))).sums AS products"))
    )


def _residual_cross_products_sql(pivots: Iterable[int]) -> str:
    """Build SQL for the residual cross products after regressing out the terms at ``pivots``."""
    return f"""
        aggregate(array({", ".join(map(str, pivots))}), products, (m, p) ->
            if(m[p][p] > {COLLINEARITY_TOLERANCE} * products[p][p],
               transform(m, r -> zip_with(r, m[p], (a, b) -> a - r[p] * b / m[p][p])),
               m))"""
