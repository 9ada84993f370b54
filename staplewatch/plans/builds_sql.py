"""DuckDB reference queries for the published tables."""

from staplewatch.plans.inputs_sql import (
    CONVERTED_QUOTES,
    MART,
    REGION_WEATHER_MONTHLY,
    mart,
)

CLEAN_PRICES = f"""
    SELECT region, commodity, date, pricetype, priceflag, unit, price, price_per_kg
    FROM ({CONVERTED_QUOTES}) WHERE pricetype = 'Wholesale'"""

REGIONAL_WEATHER_MART = mart("prices", REGION_WEATHER_MONTHLY, "region, month")

MART_SORTED_EXPORT = f"""
    SELECT row_number() OVER (ORDER BY region, commodity, month) AS row_no, * FROM ({MART})"""
