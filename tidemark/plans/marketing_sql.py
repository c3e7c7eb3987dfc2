"""Reference SQL (DuckDB dialect) for the marketing jobs."""

CHANNEL_COUNTS_SQL = """
WITH win AS (
    SELECT behavior, channel, unnest(generate_series(b - 3590000, b, 10000)) AS ws
    FROM (SELECT behavior, channel, ts_ms - (ts_ms % 10000) AS b FROM app_marketing WHERE behavior <> 'uninstall')
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       behavior, channel, count(*) AS event_count
FROM win GROUP BY ws, behavior, channel
"""

CHANNEL_CONVERSION_SQL = """
WITH clicks AS (
    SELECT user_id, min(ts_ms) AS click FROM app_marketing WHERE behavior = 'click' GROUP BY user_id
), named AS (
    SELECT user_id, channel FROM app_marketing WHERE behavior = 'click' AND channel IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, channel) = 1
), downloads AS (
    SELECT user_id, min(ts_ms) AS download FROM app_marketing JOIN clicks USING (user_id)
    WHERE behavior = 'download' AND ts_ms >= click GROUP BY user_id
), installs AS (
    SELECT DISTINCT user_id, true AS installed FROM app_marketing JOIN downloads USING (user_id)
    WHERE behavior = 'install' AND ts_ms >= download
)
SELECT channel, count(*) AS clicked, count(download) AS downloaded, count(installed) AS installed, count(installed) / count(*) AS install_rate
FROM clicks LEFT JOIN named USING (user_id) LEFT JOIN downloads USING (user_id) LEFT JOIN installs USING (user_id)
GROUP BY channel
"""
