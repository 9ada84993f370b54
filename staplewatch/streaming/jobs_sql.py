"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from staplewatch.plans.forecasts_sql import SERIES_TAIL
from staplewatch.plans.inputs_sql import (
    WEATHER_MONTHLY,
    YEARLY_CPI,
    converted_quotes_sql,
)

_UPDATES = converted_quotes_sql(
    "(SELECT *, count(*) AS deliveries FROM price_updates GROUP BY ALL)"
)

CLEAN_QUOTES = f"""
    SELECT update_id, region, market, commodity, date, price_per_kg, rainfall_mm,
           100 * price_per_kg / nullif(cpi, 0) AS real_price_per_kg
    FROM ({_UPDATES})
    LEFT JOIN ({WEATHER_MONTHLY}) USING (month)
    LEFT JOIN ({YEARLY_CPI}) ON year = year(date)
    WHERE pricetype = 'Wholesale'"""

DAILY_QUALITY = f"""
    SELECT received_at::DATE AS received_day, sum(deliveries)::BIGINT AS n_deliveries,
           count(*) AS n_updates,
           count(*) - count(admin1) AS null_region, count(*) - count(date) AS null_date,
           count(*) - count(commodity) AS null_commodity, count(*) - count(price) AS null_price,
           count(*) FILTER (pricetype = 'Wholesale' AND price_per_kg ISNULL) AS excluded_rows,
           count(*) FILTER (received_at::DATE - date > 60) AS late_updates
    FROM ({_UPDATES}) GROUP BY received_day"""

LATEST_TREND = f"""
    SELECT region, commodity, last_month, last_price AS avg_price,
           second_last_price AS prev_month_price,
           100 * (last_price / nullif(second_last_price, 0) - 1) AS mom_pct_change,
           list_avg([last_price, second_last_price, third_last_price]) AS rolling_3mo_avg
    FROM ({SERIES_TAIL})"""
