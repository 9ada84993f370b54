"""DuckDB reference queries for the data quality and profiling jobs."""

from staplewatch.plans.builds_sql import CLEAN_PRICES
from staplewatch.plans.inputs_sql import (
    CONVERTED_QUOTES,
    DATED_SERIES,
    MART,
    SERIES_WINDOW,
    USABLE_QUOTES,
)
from staplewatch.schemas import QUOTE_COLUMNS

NULL_AUDIT = """
    SELECT count(*) AS total_rows,
           sum((admin1 ISNULL)::INT)::BIGINT AS null_region,
           sum((date ISNULL)::INT)::BIGINT AS null_date,
           sum((commodity ISNULL)::INT)::BIGINT AS null_commodity,
           sum((price ISNULL)::INT)::BIGINT AS null_price
    FROM prices"""

DUPLICATE_KEYS = f"""
    SELECT region, market, commodity, date, pricetype, count(*) AS n
    FROM ({CONVERTED_QUOTES}) GROUP BY ALL HAVING n > 1"""

EXCLUDED_UNITS = f"""
    SELECT commodity, unit, count(*) - count(price_per_kg) AS n
    FROM ({CLEAN_PRICES}) GROUP BY ALL HAVING n > 0"""

QUALITY_TOTALS = f"""
    SELECT (SELECT count(*) FROM ({DUPLICATE_KEYS})) AS duplicate_groups,
           (SELECT count(*) - count(price_per_kg) FROM ({CLEAN_PRICES})) AS excluded_rows"""

QUALITY_REPORT = f"SELECT * FROM ({NULL_AUDIT}) POSITIONAL JOIN ({QUALITY_TOTALS})"

DUPLICATE_KEY_IMPACT = f"""
    WITH weighted AS (
        SELECT *, 1 / count(*) OVER (PARTITION BY region, market, commodity, date) AS weight
        FROM ({USABLE_QUOTES})
    )
    SELECT region, commodity, month, count(*) AS n_quotes, round(sum(weight))::BIGINT AS n_keys,
           avg(price_per_kg) AS avg_price, sum(weight * price_per_kg) / sum(weight) AS dedup_price,
           avg_price - dedup_price AS price_shift
    FROM weighted GROUP BY region, commodity, month HAVING min(weight) < 1"""

OUTLIER_QUOTES = f"""
    WITH compared AS (
        SELECT region, market, commodity, date, unit, price, price_per_kg,
               median(price_per_kg) OVER (PARTITION BY commodity, month) AS median_per_kg
        FROM ({USABLE_QUOTES}) WHERE commodity NOTNULL AND date NOTNULL
    )
    SELECT *, price_per_kg / median_per_kg AS ratio
    FROM compared WHERE median_per_kg > 0 AND round(ratio, 6) NOT BETWEEN 0.2 AND 5"""

MART_RECONCILIATION = f"""
    WITH quotes AS (
        SELECT year(date) AS year, count(*) AS n_quotes,
               count(*) FILTER (pricetype IS DISTINCT FROM 'Wholesale') AS other_pricetype,
               count(*) FILTER (pricetype = 'Wholesale' AND price_per_kg ISNULL) AS unconvertible,
               count(price_per_kg) FILTER (pricetype = 'Wholesale') AS used_quotes
        FROM ({CONVERTED_QUOTES}) GROUP BY ALL
    )
    SELECT quotes.*, count(avg_price) AS mart_rows,
           count(avg_price) - count(rainfall_mm) AS without_rainfall,
           count(avg_price) - count(cpi) AS without_cpi
    FROM quotes LEFT JOIN ({MART}) ON year IS NOT DISTINCT FROM year(month) GROUP BY ALL"""

SERIES_GAPS = f"""
    SELECT region, commodity,
           (month + INTERVAL 1 MONTH)::DATE AS gap_start,
           (lead(month) OVER series - INTERVAL 1 MONTH)::DATE AS gap_end,
           date_diff('month', month, lead(month) OVER series) - 1 AS missing_months,
           avg_price AS price_before, lead(avg_price) OVER series AS price_after
    FROM ({DATED_SERIES}) WINDOW {SERIES_WINDOW} QUALIFY missing_months > 0"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
           coalesce(sum(n) FILTER ({name} ISNULL), 0)::BIGINT AS n_null,
           count({name}) AS n_distinct, coalesce(max(n) FILTER ({name} NOTNULL), 0) AS top_count
    FROM (SELECT {name}, count(*) AS n FROM prices GROUP BY ALL)"""
    for name in QUOTE_COLUMNS
)

COVERAGE_BY_YEAR = """
    WITH dated AS (
        SELECT *, year(date) AS year, min(year(date)) OVER (PARTITION BY market_id) AS first_year
        FROM prices WHERE date NOTNULL
    ),
    years AS (
        SELECT year, count(*) AS n_quotes, count(DISTINCT admin1) AS n_regions,
               count(DISTINCT market_id) AS n_markets, count(DISTINCT commodity) AS n_commodities,
               count(DISTINCT market_id) FILTER (year = first_year) AS new_markets
        FROM dated GROUP BY year
    )
    SELECT now.*, now.n_quotes / past.n_quotes AS quote_growth
    FROM years now LEFT JOIN years past ON now.year = past.year + 1"""

PRICEFLAG_BY_PRICETYPE = """
    SELECT pricetype, priceflag, count(*) AS n_quotes,
           count(*) / sum(count(*)) OVER (PARTITION BY pricetype) AS share
    FROM prices GROUP BY pricetype, priceflag"""
