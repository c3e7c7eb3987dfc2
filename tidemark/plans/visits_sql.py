"""Reference SQL (DuckDB dialect) for the shopping funnel and visits."""

from tidemark.plans.traffic_sql import VALID_BEHAVIOR_MESSAGES_SQL

BEHAVIOR_FUNNEL_HOURLY_SQL = VALID_BEHAVIOR_MESSAGES_SQL + """
, steps AS (
    SELECT epoch_s - (epoch_s % 3600) AS ws, user_id, behavior FROM valid
    WHERE behavior IN ('pv', 'cart', 'fav', 'buy')
), buyers AS (
    SELECT DISTINCT ws, user_id FROM steps WHERE behavior = 'buy'
)
SELECT make_timestamp(s.ws * 1000000) AS window_start, make_timestamp((s.ws + 3600) * 1000000) AS window_end,
       count(DISTINCT s.user_id) FILTER (behavior = 'pv') AS pv_users,
       count(DISTINCT s.user_id) FILTER (behavior = 'cart') AS cart_users,
       count(DISTINCT s.user_id) FILTER (behavior = 'fav') AS fav_users,
       count(DISTINCT s.user_id) FILTER (behavior = 'buy') AS buy_users,
       count(DISTINCT s.user_id) FILTER (behavior = 'pv' AND b.user_id IS NOT NULL)
           / nullif(count(DISTINCT s.user_id) FILTER (behavior = 'pv'), 0) AS pv_to_buy
FROM steps s LEFT JOIN buyers b ON s.ws = b.ws AND s.user_id = b.user_id
GROUP BY s.ws
"""

USER_SESSIONS_SQL = VALID_BEHAVIOR_MESSAGES_SQL + """
, gaps AS (
    SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) AS gap FROM valid
), numbered AS (
    SELECT *, sum(CASE WHEN gap > 1800 THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY epoch_s) AS n FROM gaps
)
SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS session_start, make_timestamp(max(epoch_s) * 1000000) AS session_end,
       count(*) AS events, count(*) FILTER (behavior = 'pv') AS views, count(DISTINCT item_id) AS items,
       bool_or(behavior = 'buy') AS bought
FROM numbered GROUP BY user_id, n
"""

USER_RETENTION_SQL = VALID_BEHAVIOR_MESSAGES_SQL + """
, seen AS (
    SELECT DISTINCT user_id, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day FROM valid
), cohort AS (
    SELECT user_id, min(day) AS cohort_day FROM seen GROUP BY user_id
), sizes AS (
    SELECT cohort_day, count(*) AS cohort_users FROM cohort GROUP BY cohort_day
)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_after, cohort_users, count(*) AS active_users, count(*) / cohort_users AS retention
FROM seen JOIN cohort USING (user_id) JOIN sizes USING (cohort_day)
GROUP BY cohort_day, day, cohort_users
"""

USER_PROFILES_SQL = VALID_BEHAVIOR_MESSAGES_SQL + """
SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS first_seen, make_timestamp(max(epoch_s) * 1000000) AS last_seen,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
       count(*) FILTER (behavior = 'fav') AS favs, count(*) FILTER (behavior = 'buy') AS buys,
       (max((epoch_s, item_id)) FILTER (behavior = 'pv'))[2] AS last_item
FROM valid GROUP BY user_id
"""
