"""Reference SQL (DuckDB dialect) for the shop's hourly summary, over the SQL of its parts."""

from tidemark.plans.ads_sql import CAP_CLICKS_SQL
from tidemark.plans.logins_sql import LOGIN_FAIL_BURSTS_SQL
from tidemark.plans.orders_sql import ORDER_TIMEOUTS_SQL
from tidemark.plans.payments_sql import UNMATCHED_PAYMENTS_SQL
from tidemark.plans.traffic_sql import PAGE_VIEWS_SQL, UNIQUE_VISITORS_SQL
from tidemark.plans.weblogs_sql import PARSE_ACCESS_LOG_SQL

OPERATIONS_SUMMARY_SQL = f"""
WITH figures AS (
    SELECT window_start AS seen, 'page_views' AS figure, pv AS n FROM ({PAGE_VIEWS_SQL})
    UNION ALL SELECT window_start, 'visitors', uv FROM ({UNIQUE_VISITORS_SQL})
    UNION ALL SELECT ts, 'requests', 1 FROM ({PARSE_ACCESS_LOG_SQL})
    UNION ALL SELECT make_timestamp(ts_s * 1000000), 'blocked_clicks', 1 FROM ({CAP_CLICKS_SQL}) WHERE status <> 'passed'
    UNION ALL SELECT first_fail_ts, 'login_alerts', 1 FROM ({LOGIN_FAIL_BURSTS_SQL})
    UNION ALL SELECT create_ts, 'order_timeouts', 1 FROM ({ORDER_TIMEOUTS_SQL})
    UNION ALL SELECT pay_ts, 'unmatched_payments', 1 FROM ({UNMATCHED_PAYMENTS_SQL})
)
SELECT date_trunc('hour', seen) AS hour_start,
       coalesce(sum(n) FILTER (figure = 'page_views'), 0) AS page_views,
       coalesce(sum(n) FILTER (figure = 'visitors'), 0) AS visitors,
       coalesce(sum(n) FILTER (figure = 'requests'), 0) AS requests,
       coalesce(sum(n) FILTER (figure = 'blocked_clicks'), 0) AS blocked_clicks,
       coalesce(sum(n) FILTER (figure = 'login_alerts'), 0) AS login_alerts,
       coalesce(sum(n) FILTER (figure = 'order_timeouts'), 0) AS order_timeouts,
       coalesce(sum(n) FILTER (figure = 'unmatched_payments'), 0) AS unmatched_payments
FROM figures GROUP BY 1
"""
