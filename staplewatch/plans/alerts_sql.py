"""DuckDB reference queries for the rule-based alerts."""

from staplewatch.plans.inputs_sql import CALENDAR_CHANGES, DATED_SERIES, SERIES_WINDOW

PRICE_SHOCK_MONTHS = (
    f"SELECT * FROM ({CALENDAR_CHANGES}) WHERE round(mom_pct_change, 6) >= 20"
)

EARLY_WARNING_EPISODES = f"""
    WITH smoothed AS (
        SELECT *, avg(avg_price) OVER (series ROWS 2 PRECEDING) AS level,
               lead(month) OVER series ISNULL AS is_last
        FROM ({DATED_SERIES}) WINDOW {SERIES_WINDOW}
    ),
    alerts AS (
        SELECT now.*, past.level AS level_before
        FROM smoothed now JOIN smoothed past USING (region, commodity)
        WHERE now.month = past.month + INTERVAL 1 MONTH AND past.level > 0
          AND round(100 * (now.level / past.level - 1), 6) >= 5
    ),
    runs AS (
        SELECT *, month - to_months((row_number() OVER series)::INT) AS run
        FROM alerts WINDOW {SERIES_WINDOW}
    )
    SELECT region, commodity, min(month) AS start_month, max(month) AS end_month,
           count(*) AS n_months,
           100 * (arg_max(level, month) / arg_min(level_before, month) - 1) AS rise_pct,
           bool_or(is_last) AS ongoing
    FROM runs GROUP BY region, commodity, run"""
