"""Reference SQL (DuckDB dialect) for items bought together: all pairs of every buyer's items."""

from tidemark.plans.traffic_sql import VALID_BEHAVIOR_MESSAGES_SQL

BOUGHT_TOGETHER_SQL = VALID_BEHAVIOR_MESSAGES_SQL + """
, bought AS (
    SELECT DISTINCT user_id, item_id FROM valid WHERE behavior = 'buy'
), ranked AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS buyers,
           row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id) AS rank
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id
)
SELECT item_id, CAST(rank AS INTEGER) AS rank, other_item_id, buyers FROM ranked WHERE rank <= 5
"""
