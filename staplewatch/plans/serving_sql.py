"""DuckDB SQL for the serving jobs."""

from staplewatch.plans.inputs import DEFAULT_REGION, DEFAULT_STAPLE
from staplewatch.plans.inputs_sql import MART, PRICES_MONTHLY, WEATHER_MONTHLY

SELECTION_LISTS = f"""
    WITH monthly AS ({PRICES_MONTHLY})
    SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY choice) AS place, choice
    FROM (
        SELECT 'region' AS list_name, region AS choice FROM monthly
        UNION SELECT 'commodity', commodity FROM monthly
    )"""

SERIES_LOOKUP = f"""
    SELECT month, avg_price, real_price, rainfall_mm
    FROM ({MART}) WHERE (region, commodity) = ('{DEFAULT_REGION}', '{DEFAULT_STAPLE}')"""

YEARLY_SUMMARY = f"""
    WITH rain AS (
        SELECT year(month) AS rain_year, sum(rainfall_mm) AS total
        FROM ({WEATHER_MONTHLY}) GROUP BY ALL
    )
    SELECT commodity, year(month) AS year, count(*) AS n_rows, avg(avg_price) AS avg_price,
           avg(real_price) AS real_price, any_value(total) AS rainfall_mm, any_value(cpi) AS cpi
    FROM ({MART}) LEFT JOIN rain ON rain_year = year(month)
    WHERE commodity NOTNULL AND month NOTNULL GROUP BY ALL"""
