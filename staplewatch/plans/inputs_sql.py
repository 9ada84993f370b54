"""DuckDB SQL for the shared job inputs. Queries read views named after the source tables."""

PRICE_PER_KG = r"""
    CASE WHEN NOT isfinite(price) THEN NULL
         WHEN unit = 'KG' THEN price
         WHEN suffix(unit, 'KG')
              AND regexp_full_match(replace(unit, ' KG', ''),
                                    ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try(replace(unit, ' KG', '')::DOUBLE))
           THEN price / nullif(try(replace(unit, ' KG', '')::DOUBLE), 0)
    END"""

SERIES_WINDOW = "series AS (PARTITION BY region, commodity ORDER BY month NULLS LAST)"


def converted_quotes_sql(quotes: str) -> str:
    """Build SQL adding ``region``, ``month`` and ``price_per_kg`` to quotes of all price types."""
    return f"""
        SELECT *, admin1 AS region, date_trunc('month', date)::DATE AS month,
               {PRICE_PER_KG} AS price_per_kg
        FROM {quotes}"""


def usable_quotes_sql(quotes: str) -> str:
    """Build SQL selecting wholesale quotes with a non-null price per kilogram."""
    return f"FROM ({converted_quotes_sql(quotes)}) WHERE pricetype = 'Wholesale' AND price_per_kg NOTNULL"


def monthly_prices_sql(quotes: str) -> str:
    """Build SQL aggregating a table or subquery of quotes into monthly prices."""
    return f"""
        SELECT region, commodity, month, avg(price_per_kg) AS avg_price
        FROM ({usable_quotes_sql(quotes)}) GROUP BY ALL"""


_WEATHER_MEASURES = """
    sum(precipitation_sum) FILTER (NOT isnan(precipitation_sum)) AS rainfall_mm,
    avg(temperature_2m_max) FILTER (NOT isnan(temperature_2m_max)) AS avg_temp_c"""

WEATHER_MONTHLY = f"""
    SELECT date_trunc('month', time)::DATE AS month, {_WEATHER_MEASURES}
    FROM weather_daily GROUP BY ALL"""

REGION_WEATHER_MONTHLY = f"""
    SELECT admin1 AS region, date_trunc('month', time)::DATE AS month, count(*) AS n_days,
           {_WEATHER_MEASURES}
    FROM (SELECT DISTINCT * FROM region_weather) GROUP BY ALL"""

YEARLY_CPI = "SELECT year, fp_cpi_totl AS cpi FROM cpi WHERE NOT isnan(fp_cpi_totl)"


def mart(
    quotes: str, weather: str = WEATHER_MONTHLY, weather_key: str = "month"
) -> str:
    """Build the mart query from a table or subquery of quotes."""
    return f"""
        SELECT region, commodity, month, avg_price, rainfall_mm, avg_temp_c, cpi,
               100 * avg_price / nullif(cpi, 0) AS real_price
        FROM (SELECT *, year(month) AS year FROM ({monthly_prices_sql(quotes)}))
        LEFT JOIN ({weather}) USING ({weather_key})
        LEFT JOIN ({YEARLY_CPI}) USING (year)"""


CONVERTED_QUOTES = converted_quotes_sql("prices")
USABLE_QUOTES = usable_quotes_sql("prices")
PRICES_MONTHLY = monthly_prices_sql("prices")
MART = mart("prices")

DATED_SERIES = (
    f"FROM ({PRICES_MONTHLY}) WHERE COLUMNS(['region', 'commodity', 'month']) NOTNULL"
)

CALENDAR_CHANGES = f"""
    WITH dated AS ({DATED_SERIES})
    SELECT now.*, past.avg_price AS prev_month_price,
           100 * (now.avg_price / past.avg_price - 1) AS mom_pct_change
    FROM dated now JOIN dated past USING (region, commodity)
    WHERE now.month = past.month + INTERVAL 1 MONTH AND past.avg_price > 0"""
