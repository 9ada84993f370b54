"""DuckDB SQL for the intermediate tables."""

from staplewatch.plans.builds_sql import CLEAN_PRICES
from staplewatch.plans.forecasts_sql import FORECAST_FEATURES
from staplewatch.plans.inputs import DEFAULT_STAPLE
from staplewatch.plans.inputs_sql import CONVERTED_QUOTES, DATED_SERIES, MART
from staplewatch.plans.trends_sql import (
    MART_WITH_WINDOWS,
    SERIES_TRENDS,
    SERIES_VOLATILITY,
)

_MONTHLY_COLUMNS = "region, commodity, month, avg_price"
_STAPLE_FILTER = f"commodity = '{DEFAULT_STAPLE}'"

PROJECTED_QUOTES = f"""
    SELECT region, commodity, date, pricetype, priceflag, unit, price FROM ({CONVERTED_QUOTES})"""
WHOLESALE_QUOTES = f"SELECT * EXCLUDE price_per_kg FROM ({CLEAN_PRICES})"
CONVERTIBLE_QUOTES = f"SELECT * FROM ({CLEAN_PRICES}) WHERE price_per_kg NOTNULL"
ROW_COUNT = "SELECT count(*) AS n_rows FROM prices"

STAPLE_MART = f"SELECT * FROM ({MART}) WHERE {_STAPLE_FILTER}"
PRICES_WITH_WEATHER = (
    f"SELECT {_MONTHLY_COLUMNS}, rainfall_mm, avg_temp_c FROM ({MART})"
)
PRICES_WITH_CPI = f"SELECT {_MONTHLY_COLUMNS}, cpi FROM ({MART})"
REAL_PRICES = f"SELECT {_MONTHLY_COLUMNS}, cpi, real_price FROM ({MART})"
SORTED_MART = f"SELECT * FROM ({MART}) ORDER BY region, commodity, month"
MART_PREVIEW = f"{SORTED_MART} LIMIT 10"
DISTINCT_COMMODITIES = f"SELECT commodity FROM ({MART}) GROUP BY ALL"

LAGGED_PRICES = (
    f"SELECT {_MONTHLY_COLUMNS}, prev_month_price FROM ({MART_WITH_WINDOWS})"
)
PRICE_CHANGES = f"SELECT {_MONTHLY_COLUMNS}, prev_month_price, mom_pct_change FROM ({MART_WITH_WINDOWS})"
ROLLING_MEANS = f"SELECT {_MONTHLY_COLUMNS}, rolling_3mo_avg FROM ({MART_WITH_WINDOWS})"
COMPLETE_ROWS = f"""
    SELECT {_MONTHLY_COLUMNS}, prev_month_price, rolling_3mo_avg
    FROM ({MART_WITH_WINDOWS}) WHERE prev_month_price NOTNULL"""
LONG_SERIES = f"""
    SELECT * FROM ({DATED_SERIES}) QUALIFY count(*) OVER (PARTITION BY region, commodity) >= 12"""

VOLATILITY_MIN_SUPPORT = (
    f"SELECT * EXCLUDE n_months FROM ({SERIES_VOLATILITY}) WHERE n_months > 12"
)
REGION_VOLATILITY = f"""
    SELECT region, price_stddev AS region_price_stddev FROM ({SERIES_VOLATILITY}) WHERE {_STAPLE_FILTER}"""
PRICES_WITH_VOLATILITY = (
    f"SELECT {_MONTHLY_COLUMNS}, region_price_stddev FROM ({MART_WITH_WINDOWS})"
)
STAPLE_WITH_VOLATILITY = f"""
    SELECT {_MONTHLY_COLUMNS}, region_price_stddev FROM ({SERIES_TRENDS}) WHERE {_STAPLE_FILTER}"""
STAPLE_WITH_RANK = f"""
    SELECT {_MONTHLY_COLUMNS}, region_price_stddev, volatility_rank
    FROM ({SERIES_TRENDS}) WHERE {_STAPLE_FILTER}"""

SPLIT_MONTHS = f"SELECT region, commodity, month, is_train FROM ({FORECAST_FEATURES})"
NAIVE_BASELINE = f"""
    SELECT {_MONTHLY_COLUMNS}, prev_month_price AS baseline FROM ({FORECAST_FEATURES}) WHERE NOT is_train"""
BASELINE_ERRORS = f"""
    SELECT region, commodity, avg(abs(avg_price - baseline)) AS mae
    FROM ({NAIVE_BASELINE}) GROUP BY ALL"""
