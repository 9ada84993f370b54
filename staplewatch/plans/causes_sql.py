"""DuckDB reference queries for the inflation, exchange rate, seasonality and rainfall reports."""

from staplewatch.plans.inputs_sql import (
    CALENDAR_CHANGES,
    CONVERTED_QUOTES,
    DATED_SERIES,
    REGION_WEATHER_MONTHLY,
    WEATHER_MONTHLY,
    YEARLY_CPI,
)

INFLATION_DECOMPOSITION = f"""
    SELECT region, commodity, min(month) AS first_month, max(month) AS last_month,
           100 * (arg_max(avg_price, month) / arg_min(avg_price, month) - 1) AS nominal_pct,
           100 * (arg_max(cpi, month) / arg_min(cpi, month) - 1) AS inflation_pct,
           100 * ((100 + nominal_pct) / (100 + inflation_pct) - 1) AS real_pct
    FROM ({DATED_SERIES}) JOIN ({YEARLY_CPI}) ON year = year(month)
    WHERE avg_price > 0 AND cpi > 0 AND isfinite(cpi)
    GROUP BY region, commodity HAVING count(*) >= 2"""

IMPLIED_EXCHANGE_RATE = f"""
    WITH rates AS (
        SELECT currency, month, count(*) AS n_quotes, median(price / usdprice) AS local_per_usd
        FROM ({CONVERTED_QUOTES})
        WHERE currency NOTNULL AND month NOTNULL
          AND price > 0 AND usdprice > 0 AND isfinite(price) AND isfinite(usdprice)
        GROUP BY ALL
    )
    SELECT now.*, 100 * (now.local_per_usd / past.local_per_usd - 1) AS yearly_pct_change
    FROM rates now LEFT JOIN rates past
      ON now.currency = past.currency AND now.month = past.month + INTERVAL 12 MONTH"""

SEASONAL_PROFILE = f"""
    WITH dated AS (SELECT *, year(month) AS year FROM ({DATED_SERIES}) WHERE avg_price > 0),
    complete AS (
        SELECT region, commodity, year, avg(avg_price) AS level
        FROM dated GROUP BY ALL HAVING count(*) = 12
    )
    SELECT commodity, month(month) AS month_num, count(*) AS n_series_years,
           avg(avg_price / level) AS seasonal_index
    FROM dated JOIN complete USING (region, commodity, year) GROUP BY ALL"""

RAINFALL_ANOMALY = """
    WITH monthly AS (
        SELECT admin1 AS region, date_trunc('month', time)::DATE AS month, count(*) AS n_days,
               sum(precipitation_sum) AS rainfall_mm
        FROM (SELECT DISTINCT * FROM region_weather) WHERE NOT isnan(precipitation_sum) GROUP BY ALL
    )
    SELECT *, avg(rainfall_mm) OVER (PARTITION BY region, month(month)) AS normal_mm,
           rainfall_mm - normal_mm AS anomaly_mm,
           sum(rainfall_mm) OVER (PARTITION BY region, year(month) ORDER BY month)
             AS year_to_date_mm
    FROM monthly"""

RAINFALL_LEAD_CORRELATION = f"""
    WITH changes AS (
        SELECT * REPLACE ((month - to_months(lead_months))::DATE AS month)
        FROM (SELECT *, unnest([1, 2]) AS lead_months FROM ({CALENDAR_CHANGES}))
    ),
    pairs AS (
        SELECT *, 'national' AS weather_source FROM changes JOIN ({WEATHER_MONTHLY}) USING (month)
        UNION ALL BY NAME
        SELECT *, 'regional' AS weather_source
        FROM changes JOIN ({REGION_WEATHER_MONTHLY}) USING (region, month)
    )
    SELECT region, commodity, weather_source, lead_months::BIGINT AS lead_months,
           count(*) AS n_pairs,
           if(least(stddev_samp(mom_pct_change), stddev_samp(rainfall_mm)) < 1e-9,
              NULL, corr(mom_pct_change, rainfall_mm)) AS correlation
    FROM pairs WHERE rainfall_mm NOTNULL GROUP BY ALL HAVING n_pairs >= 3"""
