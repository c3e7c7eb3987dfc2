"""Reference SQL (DuckDB dialect) for the arrival report."""

from tidemark.plans.traffic_sql import VALID_BEHAVIOR_MESSAGES_SQL

ARRIVAL_DISORDER_HOURLY_SQL = VALID_BEHAVIOR_MESSAGES_SQL + """
, arrival AS (
    SELECT kafka_partition, kafka_offset, any_value(kafka_ts) AS kafka_ts FROM behavior_topic GROUP BY ALL
), compared AS (
    SELECT kafka_ts, epoch_s, max(epoch_s) OVER (
        ORDER BY epoch_us(kafka_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM valid JOIN arrival USING (kafka_partition, kafka_offset)
), lags AS (
    SELECT epoch_us(kafka_ts) // 3600000000 AS hour, greatest(coalesce(newest - epoch_s, 0), 0) AS lag FROM compared
), placed AS (
    SELECT hour, lag, count(*) OVER (PARTITION BY hour ORDER BY lag) AS upto, count(*) OVER (PARTITION BY hour) AS n FROM lags
)
SELECT make_timestamp(hour * 3600000000) AS hour_start, count(*) AS messages, count(*) FILTER (lag > 1) AS late_messages,
       min(lag) FILTER (100 * upto >= 99 * n) AS p99_lag_s, max(lag) AS max_lag_s
FROM placed GROUP BY hour
"""
