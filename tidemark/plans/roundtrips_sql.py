"""Reference SQL (DuckDB dialect) for the round trips: what reading back must give."""

from tidemark.plans.traffic_sql import VALID_BEHAVIOR_MESSAGES_SQL

TOPIC_ROUNDTRIP_SQL = """
SELECT order_id, nullif(trim(event_type, ' '), '') AS event_type, nullif(trim(tx_id, ' '), '') AS tx_id, ts_s
FROM order_events
"""

FILE_ROUNDTRIP_SQL = """
SELECT user_id, nullif(trim(ip, ' '), '') AS ip, trim(event_type, ' ') AS event_type, ts_s FROM login_events
"""

PUBLISH_BEHAVIOR_TOPIC_SQL = VALID_BEHAVIOR_MESSAGES_SQL + """
SELECT CAST(NULL AS VARCHAR) AS key,
       user_id || ',' || item_id || ',' || category_id || ',' || behavior || ',' || epoch_s AS value
FROM valid
"""
