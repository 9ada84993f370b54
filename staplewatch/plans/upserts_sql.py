"""DuckDB SQL for the results of merging quote updates."""

from staplewatch.plans.inputs_sql import MART, mart
from staplewatch.schemas import QUOTE_COLUMNS, QUOTE_KEY

_COLUMNS = ", ".join(QUOTE_COLUMNS)
_QUOTE_JOIN_CONDITION = " AND ".join(
    f"p.{name} IS NOT DISTINCT FROM u.{name}" for name in QUOTE_KEY
)

LATEST_UPDATES = f"""
    SELECT DISTINCT ON ({", ".join(QUOTE_KEY)}) {_COLUMNS}, update_id
    FROM price_updates ORDER BY received_at DESC, update_id DESC"""

MERGED_PRICES = f"""
    SELECT {_COLUMNS}, NULL::BIGINT AS update_id
    FROM prices p ANTI JOIN price_updates u ON {_QUOTE_JOIN_CONDITION}
    UNION ALL ({LATEST_UPDATES})"""

REFRESHED_MART = mart(f"({MERGED_PRICES})")

MART_CHANGES = f"""
    WITH sides AS (
        SELECT region, commodity, month, avg_price AS old_avg_price FROM ({MART})
        UNION ALL BY NAME
        SELECT region, commodity, month, avg_price AS new_avg_price, real_price AS new_real_price
        FROM ({REFRESHED_MART})
    )
    SELECT region, commodity, month,
           CASE WHEN old_avg_price ISNULL THEN 'inserted'
                WHEN new_avg_price ISNULL THEN 'deleted'
                ELSE 'updated' END AS change,
           old_avg_price, new_avg_price, new_real_price
    FROM (SELECT region, commodity, month, max(COLUMNS('_price$')) FROM sides GROUP BY ALL)
    WHERE (abs(new_avg_price - old_avg_price) > 1e-9) IS NOT FALSE"""
