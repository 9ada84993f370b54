"""Clean raw quotes and convert them to wholesale prices per kilogram."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplewatch.functions.calendar import month_start
from staplewatch.functions.numbers import finite_or_null
from staplewatch.functions.units import price_per_kilogram

WHOLESALE = "Wholesale"
RETAIL = "Retail"


def project_prices(prices: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols`` followed by the quote columns needed for analysis."""
    return prices.selectExpr(
        *extra_cols,
        "admin1 AS region",
        "commodity",
        "date",
        "pricetype",
        "priceflag",
        "unit",
        "price"
    )


def filter_pricetype(quotes: DataFrame, pricetype: str = WHOLESALE) -> DataFrame:
    """Filter quotes to one price type. Estimated quotes are kept to avoid gaps in the series."""
    return quotes.filter(F.col("pricetype") == pricetype)


def filter_commodity(df: DataFrame, commodity: str) -> DataFrame:
    """Rows of exactly one commodity, so 'Maize' leaves out 'Maize (flint)'."""
    return df.filter(F.col("commodity") == commodity)


def clean_prices(prices: DataFrame, *extra_cols: str) -> DataFrame:
    """Return wholesale quotes with ``price_per_kg``, null where a quote cannot be converted."""
    wholesale = filter_pricetype(project_prices(prices, *extra_cols))
    return wholesale.withColumn("price_per_kg", price_per_kilogram())


def filter_convertible(clean_quotes: DataFrame, keep: bool = True) -> DataFrame:
    """Return quotes with a price per kilogram, or those without one if ``keep=False``."""
    return clean_quotes.filter(
        F.isnotnull("price_per_kg") if keep else F.isnull("price_per_kg")
    )


def native_unit_prices(clean_quotes: DataFrame) -> DataFrame:
    """Compute monthly mean prices for units not convertible to kilograms, such as crates."""
    return (
        filter_convertible(clean_quotes, keep=False)
        .filter(F.isnotnull("unit") & F.isnotnull(finite_or_null("price")))
        .groupBy("region", "commodity", "unit", month_start("date").alias("month"))
        .agg(F.count("*").alias("n_quotes"), F.avg("price").alias("avg_unit_price"))
    )
