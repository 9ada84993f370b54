"""Data quality checks on loaded quotes. They report issues without modifying the data."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staplewatch.distributed.duplicates import find_duplicate_keys
from staplewatch.distributed.joins import broadcast_if_small
from staplewatch.distributed.medians import exact_median
from staplewatch.distributed.workspace import checkpoint_rows
from staplewatch.functions.calendar import calendar_year, month_start
from staplewatch.functions.numbers import RATIO_DECIMALS
from staplewatch.functions.units import price_per_kilogram
from staplewatch.operators.cleaning import WHOLESALE, clean_prices, filter_convertible
from staplewatch.operators.marts import join_cpi, join_weather
from staplewatch.operators.series import drop_incomplete
from staplewatch.schemas import QUOTE_KEY, SERIES_KEY

# Quote columns that joins and averages depend on, keyed by the name of their null count column.
AUDITED_COLUMNS = {
    "null_region": "admin1",
    "null_date": "date",
    "null_commodity": "commodity",
    "null_price": "price",
}

OUTLIER_FACTOR = 5


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the row count as ``n_rows``."""
    return df.agg(F.count("*").alias("n_rows"))


def null_audit(prices: DataFrame) -> DataFrame:
    """Return one row with ``total_rows`` and the null counts, which are null for an empty table."""
    return prices.agg(*_null_counts())


def duplicate_keys(prices: DataFrame) -> DataFrame:
    """Return duplicate quote keys with their count ``n``, most frequent first."""
    return (
        find_duplicate_keys(prices, QUOTE_KEY)
        .withColumnRenamed("admin1", "region")
        # A global sort reads its input twice. This small shuffle avoids recomputing the key counts.
        .repartition("n", "region", *QUOTE_KEY[1:])
        .orderBy(F.desc("n"), "region", *QUOTE_KEY[1:])
    )


def excluded_units(cleaned: DataFrame) -> DataFrame:
    """Count cleaned quotes with no price per kilogram by commodity and unit, largest first."""
    return (
        filter_convertible(cleaned, keep=False)
        .groupBy("commodity", "unit")
        .agg(F.count("*").alias("n"))
        .orderBy(F.desc("n"), "commodity", "unit")
    )


def audit_single_pass(prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the results of :func:`null_audit` and :func:`excluded_units` in a single scan."""
    excluded_count = F.count_if(
        (F.col("pricetype") == WHOLESALE) & price_per_kilogram().isNull()
    )
    counts = checkpoint_rows(
        prices.groupBy("commodity", "unit").agg(
            excluded_count.alias("n"), *_null_counts()
        )
    )
    null_count_exprs = (f"sum({name}) AS {name}" for name in AUDITED_COLUMNS)
    excluded = counts.filter("n > 0").select("commodity", "unit", "n")
    return (
        counts.selectExpr(
            "coalesce(sum(total_rows), 0) AS total_rows", *null_count_exprs
        ),
        excluded.orderBy(F.desc("n"), "commodity", "unit"),
    )


def quality_totals(duplicates: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return one row with the counts of duplicate keys and excluded quotes."""
    return _combine_summaries(
        duplicates.selectExpr("count(*) AS duplicate_groups"),
        excluded.selectExpr("coalesce(sum(n), 0) AS excluded_rows"),
    )


def quality_report(
    audit: DataFrame, duplicates: DataFrame, excluded: DataFrame
) -> DataFrame:
    """Combine the null audit with the duplicate key and excluded quote totals in one row."""
    return _combine_summaries(audit, quality_totals(duplicates, excluded))


def duplicate_key_impact(prices: DataFrame) -> DataFrame:
    """Compare monthly prices affected by duplicate keys with the mean that counts each key once."""
    key_totals = (
        clean_prices(prices, "market")
        .groupBy(*SERIES_KEY, "market", "date")
        .agg(F.count("price_per_kg").alias("n"), F.sum("price_per_kg").alias("total"))
        .filter("n > 0")
    )
    return (
        key_totals.groupBy(*SERIES_KEY, month_start("date").alias("month"))
        .agg(
            F.sum("n").alias("n_quotes"),
            F.count("*").alias("n_keys"),
            F.expr("sum(total) / sum(n) AS avg_price"),
            F.expr("avg(total / n) AS dedup_price"),
        )
        .filter("n_quotes > n_keys")
        .selectExpr("*", "avg_price - dedup_price AS price_shift")
    )


def find_outlier_quotes(prices: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Return quotes more than ``factor`` times above or below their commodity's monthly median."""
    group_keys = ["commodity", "month"]
    quotes = drop_incomplete(
        clean_prices(prices, "market"), ["commodity", "date"]
    ).withColumn("month", month_start("date"))
    medians = exact_median(quotes, group_keys, "price_per_kg").filter("median > 0")
    medians = medians.selectExpr(*group_keys, "median AS median_per_kg")
    ratio = F.col("ratio")
    # Rounding is slow, so the unrounded comparison runs first and rules out nearly all quotes.
    is_outlier = ~ratio.between(1 / factor, factor) & ~F.round(
        ratio, RATIO_DECIMALS
    ).between(1 / factor, factor)
    return (
        quotes.join(broadcast_if_small(medians), group_keys)
        .select(
            "region",
            "market",
            "commodity",
            "date",
            "unit",
            "price",
            "price_per_kg",
            "median_per_kg",
        )
        .withColumn("ratio", F.try_divide("price_per_kg", "median_per_kg"))
        .filter(is_outlier)
    )


def mart_reconciliation(
    prices: DataFrame, weather: DataFrame, cpi: DataFrame
) -> DataFrame:
    """Reconcile used and excluded quotes per year, and count mart rows missing rainfall or CPI."""
    is_wholesale = F.col("pricetype") == WHOLESALE
    monthly_counts = prices.groupBy(
        "admin1", "commodity", month_start("date").alias("month")
    ).agg(
        F.count("*").alias("quotes"),
        F.count_if(is_wholesale).alias("wholesale"),
        F.count(price_per_kilogram(unit=F.when(is_wholesale, F.col("unit")))).alias(
            "used"
        ),
    )
    return (
        join_cpi(join_weather(monthly_counts, weather), cpi)
        .groupBy(calendar_year("month").alias("year"))
        .agg(
            F.expr("sum(quotes) AS n_quotes"),
            F.expr("sum(quotes - wholesale) AS other_pricetype"),
            F.expr("sum(wholesale - used) AS unconvertible"),
            F.expr("sum(used) AS used_quotes"),
            F.expr("count_if(used > 0) AS mart_rows"),
            F.expr("count_if(used > 0 AND rainfall_mm IS NULL) AS without_rainfall"),
            F.expr("count_if(used > 0 AND cpi IS NULL) AS without_cpi"),
        )
    )


def _combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge the columns of several single-row DataFrames into one row."""
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), summaries)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))


def _null_counts() -> list[Column]:
    null_count_exprs = [
        f"sum(int({column} IS NULL)) AS {name}"
        for name, column in AUDITED_COLUMNS.items()
    ]
    return [F.expr(sql) for sql in ("count(*) AS total_rows", *null_count_exprs)]
