"""DuckDB SQL for the trend, volatility and market reports."""

from staplewatch.plans.inputs import DEFAULT_STAPLE
from staplewatch.plans.inputs_sql import (
    CONVERTED_QUOTES,
    DATED_SERIES,
    MART,
    PRICES_MONTHLY,
    SERIES_WINDOW,
    USABLE_QUOTES,
)

MART_WITH_WINDOWS = f"""
    SELECT *, lag(avg_price) OVER series AS prev_month_price,
           100 * (avg_price / nullif(prev_month_price, 0) - 1) AS mom_pct_change,
           avg(avg_price) OVER (series ROWS 2 PRECEDING) AS rolling_3mo_avg,
           stddev_samp(avg_price) OVER (PARTITION BY region, commodity) AS region_price_stddev
    FROM ({MART}) WINDOW {SERIES_WINDOW}"""

_RANKED_ROWS = f"""
    SELECT *, rank() OVER (PARTITION BY commodity ORDER BY round(region_price_stddev, 9) DESC)
                AS volatility_rank
    FROM ({MART_WITH_WINDOWS}) WHERE region NOTNULL AND commodity NOTNULL"""

SERIES_TRENDS = (
    f"SELECT * EXCLUDE (rainfall_mm, avg_temp_c, cpi, real_price) FROM ({_RANKED_ROWS})"
)

STAPLE_ANALYSIS = f"""
    SELECT region, month, avg_price, real_price, rainfall_mm, prev_month_price, mom_pct_change,
           rolling_3mo_avg, volatility_rank
    FROM ({_RANKED_ROWS}) WHERE commodity = '{DEFAULT_STAPLE}'"""

CALENDAR_ALIGNED_TRENDS = f"""
    WITH dated AS ({DATED_SERIES}),
    calendar AS (
        SELECT region, commodity,
               unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
        FROM dated GROUP BY region, commodity
    )
    SELECT *, last_value(avg_price IGNORE NULLS) OVER series AS carried_price,
           date_diff('month', max(month) FILTER (avg_price NOTNULL) OVER series, month)
             AS months_stale,
           100 * (avg_price / nullif(lag(avg_price, 1) OVER series, 0) - 1) AS mom_pct_change,
           100 * (avg_price / nullif(lag(avg_price, 12) OVER series, 0) - 1) AS yoy_pct_change
    FROM calendar LEFT JOIN dated USING (region, commodity, month) WINDOW {SERIES_WINDOW}"""

SERIES_VOLATILITY = f"""
    SELECT region, commodity, stddev_samp(avg_price) AS price_stddev, count(*) AS n_months
    FROM ({PRICES_MONTHLY}) GROUP BY ALL"""

VOLATILITY_RANK_SERIES = f"""
    SELECT * EXCLUDE n_months,
           rank() OVER (ORDER BY round(price_stddev, 9) DESC) AS volatility_rank,
           region || ' · ' || commodity AS label
    FROM ({SERIES_VOLATILITY})"""

TOP_VOLATILE = rf"""
    SELECT * EXCLUDE n_months,
           array_to_string([
               if(regexp_matches(run, '\pL'), upper(run[1]) || lower(run[2:]), run)
               FOR run IN regexp_extract_all(region, '\pL+|\PL+')
           ], '') || ' · ' || commodity AS label
    FROM ({SERIES_VOLATILITY}) WHERE n_months > 12
    ORDER BY round(price_stddev, 9) DESC, region, commodity LIMIT 10"""

VOLATILITY_QUARTILES = f"""
    SELECT region, commodity, stddev_samp(avg_price) AS price_stddev,
           ntile(4) OVER (PARTITION BY commodity ORDER BY round(price_stddev, 9) DESC, region)
             AS risk_quartile
    FROM ({DATED_SERIES}) GROUP BY region, commodity HAVING count(*) > 12"""

MARKET_MONTHLY = f"""
    SELECT commodity, market_id, month, avg(price_per_kg) AS avg_price
    FROM ({USABLE_QUOTES})
    WHERE price_per_kg > 0 AND COLUMNS(['commodity', 'market_id', 'month']) NOTNULL GROUP BY ALL"""

MATCHED_MARKET_INDEX = f"""
    WITH markets AS ({MARKET_MONTHLY}),
    links AS (
        SELECT now.commodity, now.month, count(*) AS n_markets, count(past.month) AS n_matched,
               coalesce(geomean(now.avg_price / past.avg_price), 1) AS link
        FROM markets now LEFT JOIN markets past
          ON now.commodity = past.commodity AND now.market_id = past.market_id
         AND now.month = past.month + INTERVAL 1 MONTH
        GROUP BY now.commodity, now.month
    )
    SELECT *, 100 * product(link) OVER (PARTITION BY commodity ORDER BY month) AS chained_index
    FROM links"""

RETAIL_WHOLESALE_SPREAD = f"""
    WITH markets AS (
        SELECT region, market, commodity, month, pricetype, avg(price_per_kg) AS per_kg
        FROM ({CONVERTED_QUOTES}) WHERE price_per_kg > 0 GROUP BY ALL
    )
    SELECT region, commodity, month, count(*) AS n_markets,
           avg(w.per_kg) AS wholesale_per_kg, avg(r.per_kg) AS retail_per_kg,
           100 * (retail_per_kg / wholesale_per_kg - 1) AS spread_pct
    FROM markets w JOIN markets r USING (region, market, commodity, month)
    WHERE w.pricetype = 'Wholesale' AND r.pricetype = 'Retail' GROUP BY region, commodity, month"""

NATIVE_UNIT_PRICES = f"""
    SELECT region, commodity, unit, month, count(*) AS n_quotes, avg(price) AS avg_unit_price
    FROM ({CONVERTED_QUOTES})
    WHERE pricetype = 'Wholesale' AND price_per_kg ISNULL AND isfinite(price) AND unit NOTNULL
    GROUP BY ALL"""
