"""Reference SQL (DuckDB dialect) for the web access-log jobs."""

# Every line with its fields split on single spaces and its reject reason.
ACCESS_LOG_LINES_SQL = """
WITH parts AS (
    SELECT log_file, line, string_split(line, ' ') AS p FROM access_log
), classified AS (
    SELECT log_file, line, p,
           CASE WHEN regexp_full_match(p[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') END AS ts
    FROM parts
), lines AS (
    SELECT log_file, line, p[1] AS ip, ts, p[6] AS method, p[7] AS url,
           CASE WHEN len(p) < 7 THEN 'too_few_fields'
                WHEN ts IS NULL THEN 'bad_time'
                WHEN p[6] = '' OR p[7] = '' THEN 'empty_field' END AS reason
    FROM classified
)
"""

PARSE_ACCESS_LOG_SQL = ACCESS_LOG_LINES_SQL + """
SELECT log_file, ip, ts, method, url FROM lines WHERE reason IS NULL
"""

ACCESS_LOG_REJECTS_SQL = ACCESS_LOG_LINES_SQL + """
SELECT log_file, line, reason FROM lines WHERE reason IS NOT NULL
"""

URL_VIEW_COUNTS_SQL = ACCESS_LOG_LINES_SQL + """
, win AS (
    SELECT url, unnest(generate_series(b - 595, b, 5)) AS ws
    FROM (SELECT url, e - (e % 5) AS b FROM (SELECT url, epoch(ts)::BIGINT AS e FROM lines WHERE reason IS NULL))
)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 600) * 1000000) AS window_end,
       url, count(*) AS view_count
FROM win GROUP BY ws, url
"""

HOT_URLS_SQL = """
SELECT window_end, CAST(rank AS INTEGER) AS rank, url, view_count FROM (
    SELECT window_end, url, view_count,
           row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, url) AS rank
    FROM (""" + URL_VIEW_COUNTS_SQL + """)
) WHERE rank <= 5
"""

HOURLY_WEB_TRAFFIC_SQL = ACCESS_LOG_LINES_SQL + """
SELECT time_bucket(INTERVAL 1 HOUR, utc) AS window_start, time_bucket(INTERVAL 1 HOUR, utc) + INTERVAL 1 HOUR AS window_end,
       count(*) AS requests, count(DISTINCT ip) AS clients, count(DISTINCT url) AS urls
FROM (SELECT ip, url, (ts AT TIME ZONE 'America/New_York') AT TIME ZONE 'UTC' AS utc FROM lines WHERE reason IS NULL)
GROUP BY 1, 2
"""
