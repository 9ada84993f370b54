"""Column profiles and coverage statistics of the raw quotes, for use in a data dictionary."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staplewatch.functions.calendar import calendar_year, month_start
from staplewatch.functions.hashing import fingerprint
from staplewatch.operators.series import drop_incomplete
from staplewatch.schemas import QUOTE_KEY

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count, exact distinct count and top value frequency."""
    names_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        names_by_type[dtype].append(name)

    def value_counts(names: list[str]) -> DataFrame:
        # Each union branch scans one column, and columns of the same type need no cast.
        branches = (
            df.select(F.lit(name).alias("column_name"), df[name]) for name in names
        )
        values = reduce(DataFrame.union, branches).toDF("column_name", "value")
        counts = values.groupBy("column_name", "value").agg(F.count("*").alias("n"))
        return counts.selectExpr("column_name", "value IS NULL AS is_null", "n")

    # A zero count per column keeps the columns of an empty table in the result.
    zero_counts = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(True), F.lit(0)
    )
    counts = reduce(
        DataFrame.union, [*map(value_counts, names_by_type.values()), zero_counts]
    )
    return counts.groupBy("column_name").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(if(is_null, n, 0)) AS n_null"),
        F.expr("count_if(NOT is_null) AS n_distinct"),
        F.expr("max(if(is_null, 0, n)) AS top_count"),
    )


def priceflag_by_pricetype(prices: DataFrame) -> DataFrame:
    """Count observed and estimated quotes and compute their share of each price type."""
    counts = prices.groupBy("pricetype", "priceflag").agg(
        F.count("*").alias("n_quotes")
    )
    pricetype_total = F.sum("n_quotes").over(Window.partitionBy("pricetype"))
    return counts.withColumn("share", F.col("n_quotes") / pricetype_total)


def coverage_by_year(prices: DataFrame) -> DataFrame:
    """Compute exact yearly counts of quotes, regions, markets, commodities and new markets."""
    dimensions = ["admin1", "market_id", "commodity"]
    with_year = drop_incomplete(prices, ["date"]).withColumn(
        "year", calendar_year("date")
    )
    # One row per year and value of one dimension; the other two dimensions are null.
    dimension_values = with_year.groupingSets(
        [["year", name] for name in dimensions], "year", *dimensions
    ).agg(F.expr("if(grouping(commodity) = 0, count(*), 0) AS quotes"))
    yearly_counts = (
        dimension_values.withColumn(
            "first_year", F.min("year").over(Window.partitionBy(*dimensions))
        )
        .groupBy("year")
        .agg(
            F.sum("quotes").alias("n_quotes"),
            F.count("admin1").alias("n_regions"),
            F.count("market_id").alias("n_markets"),
            F.count("commodity").alias("n_commodities"),
            F.expr("count(if(year = first_year, market_id, NULL)) AS new_markets"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per year.
    prev_year_quotes = F.first("n_quotes").over(
        Window.orderBy("year").rangeBetween(-1, -1)
    )
    return yearly_counts.withColumn(
        "quote_growth", F.try_divide("n_quotes", prev_year_quotes)
    )


def approx_coverage(prices: DataFrame) -> DataFrame:
    """Estimate distinct markets and quote keys per commodity and year, with all subtotals.

    HyperLogLog sketches are built once and merged to compute the subtotals.
    """
    sketches = (
        drop_incomplete(prices, ["commodity", "date"])
        .select(
            "commodity",
            calendar_year("date").alias("year"),
            "market_id",
            fingerprint(QUOTE_KEY),
        )
        .groupBy("commodity", "year")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("market_id", SKETCH_BITS).alias("markets"),
            F.hll_sketch_agg("fingerprint", SKETCH_BITS).alias("keys"),
        )
    )
    total_aggs = [
        F.expr("coalesce(sum(n), 0) AS n_quotes"),
        _distinct_estimate("markets").alias("approx_markets"),
        _distinct_estimate("keys").alias("approx_keys"),
    ]
    grouping_sets = [["commodity", "year"], ["commodity"], ["year"]]
    subtotals = sketches.groupingSets(grouping_sets, "commodity", "year").agg(
        *total_aggs
    )
    # Unlike a cube, a separate grand total returns a row even for empty input.
    return subtotals.unionByName(sketches.agg(*total_aggs), allowMissingColumns=True)


def approx_price_quantiles(cleaned: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th price percentiles per commodity and month."""
    quantiles = F.percentile_approx("price_per_kg", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        drop_incomplete(cleaned, ["commodity", "date"])
        .groupBy("commodity", month_start("date").alias("month"))
        .agg(F.count("price_per_kg").alias("n_quotes"), quantiles.alias("at"))
        .filter("n_quotes > 0")
        .selectExpr(
            "commodity",
            "month",
            "n_quotes",
            "at[0] AS p10",
            "at[1] AS p50",
            "at[2] AS p90",
        )
    )


def _distinct_estimate(sketch_col: str) -> Column:
    merged = F.hll_union_agg(sketch_col)
    # An unmerged sketch's estimate depends on input order. A self-union makes it depend only on
    # the registers, so row order and duplicates do not affect the result.
    return F.hll_sketch_estimate(F.hll_union(merged, merged))
