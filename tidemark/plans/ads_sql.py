"""Reference SQL (DuckDB dialect) for the ad-click jobs.

Rolling periods are found with a recursive query: each key's first click time is
an anchor, and each anchor's successor is the key's first click at or after
anchor + 86400. A click belongs to the latest anchor at or before it.
"""

_ROLLING_PERIODS = """
WITH RECURSIVE secs AS (
    SELECT DISTINCT user_id, ad_id, ts_s FROM ad_clicks
), anchors(user_id, ad_id, p) AS (
    SELECT user_id, ad_id, min(ts_s) FROM secs GROUP BY user_id, ad_id
    UNION ALL
    SELECT s.user_id, s.ad_id, min(s.ts_s)
    FROM anchors a JOIN secs s ON s.user_id = a.user_id AND s.ad_id = a.ad_id AND s.ts_s >= a.p + 86400
    GROUP BY s.user_id, s.ad_id
), periods AS (
    SELECT c.user_id, c.ad_id, c.province, c.city, c.ts_s,
           (SELECT max(a.p) FROM anchors a WHERE a.user_id = c.user_id AND a.ad_id = c.ad_id AND a.p <= c.ts_s) AS p
    FROM ad_clicks c
)
"""

_CALENDAR_PERIODS = """
WITH periods AS (
    SELECT user_id, ad_id, province, city, ts_s, ts_s - (ts_s % 86400) AS p FROM ad_clicks
)
"""

_NO_RESET_PERIODS = """
WITH periods AS (
    SELECT user_id, ad_id, province, city, ts_s, min(ts_s) OVER (PARTITION BY user_id, ad_id) AS p FROM ad_clicks
)
"""

_NUMBERED = """
, numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, ad_id, p ORDER BY ts_s, province ASC NULLS FIRST, city ASC NULLS FIRST) AS k
    FROM periods
)
"""

_STATUS = """
SELECT user_id, ad_id, province, city, ts_s, make_timestamp(p * 1000000) AS period_start,
       CASE WHEN k <= 100 THEN 'passed' WHEN k = 101 THEN 'warning' ELSE 'dropped' END AS status
FROM numbered
"""

CAP_CLICKS_SQL = _ROLLING_PERIODS + _NUMBERED + _STATUS
CAP_CLICKS_CALENDAR_DAY_SQL = _CALENDAR_PERIODS + _NUMBERED + _STATUS
CAP_CLICKS_NO_RESET_SQL = _NO_RESET_PERIODS + _NUMBERED + _STATUS

BLACKLIST_WARNINGS_SQL = _ROLLING_PERIODS + _NUMBERED + """
SELECT user_id, ad_id, make_timestamp(p * 1000000) AS period_start, make_timestamp(ts_s * 1000000) AS ts,
       'Click over 100 times today.' AS message
FROM numbered WHERE k = 101
"""

AD_CLICKS_BY_PROVINCE_SQL = _ROLLING_PERIODS + _NUMBERED + """
, win AS (
    SELECT trim(province, ' ') AS province, unnest(generate_series(b - 3595, b, 5)) AS ws
    FROM (SELECT province, ts_s - (ts_s % 5) AS b FROM numbered WHERE k <= 100)
), counts AS (
    SELECT ws, province, count(*) AS click_count FROM win GROUP BY ws, province
)
SELECT make_timestamp((ws + 3600) * 1000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY click_count DESC, province ASC NULLS FIRST) AS INTEGER) AS rank,
       province, click_count
FROM counts
"""
