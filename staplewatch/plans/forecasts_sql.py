"""DuckDB reference queries for model inputs. Fits have no SQL form and are tested against NumPy."""

from staplewatch.plans.inputs_sql import DATED_SERIES, SERIES_WINDOW, WEATHER_MONTHLY

_LAGGED = f"""
    SELECT *, lag(avg_price) OVER series AS prev_month_price,
           avg(avg_price) OVER (series ROWS 2 PRECEDING) AS rolling_3mo_avg
    FROM ({DATED_SERIES}) WINDOW {SERIES_WINDOW} QUALIFY prev_month_price NOTNULL"""

FORECAST_FEATURES = f"""
    SELECT *, month(month) AS month_num,
           5 * row_number() OVER series <= 4 * count(*) OVER whole AS is_train
    FROM ({_LAGGED}) WINDOW {SERIES_WINDOW}, whole AS (PARTITION BY region, commodity)
    QUALIFY count(*) OVER whole >= 11"""

SERIES_TAIL = f"""
    SELECT region, commodity, count(*) AS n_months, count(*) >= 12 AS can_forecast,
           max(month) AS last_month, list(avg_price ORDER BY month DESC)[1] AS last_price,
           list(avg_price ORDER BY month DESC)[2] AS second_last_price,
           list(avg_price ORDER BY month DESC)[3] AS third_last_price
    FROM ({DATED_SERIES}) GROUP BY region, commodity"""

POOLED_SPLIT = f"""
    SELECT * EXCLUDE avg_temp_c, month(month) AS month_num,
           5 * row_number() OVER (pool ORDER BY month, region) <= 4 * count(*) OVER pool AS is_train
    FROM ({_LAGGED}) JOIN ({WEATHER_MONTHLY}) USING (month)
    WHERE rainfall_mm NOTNULL WINDOW pool AS (PARTITION BY commodity)"""
