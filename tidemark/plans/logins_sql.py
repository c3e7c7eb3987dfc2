"""Reference SQL (DuckDB dialect) for the login alerts.

Bursts are followed with a recursive query over each user's ordered
fail/success rows: from a burst's first failure, the burst ends at the first row
past the deadline or is cancelled by the first success before that, and the
next burst starts at the first failure after the end or the cancelling success.
"""

_ORDERED = """
WITH RECURSIVE ev AS (
    SELECT user_id, ts_s, trim(event_type, ' ') AS kind FROM login_events
), rows AS (
    SELECT user_id, ts_s, kind = 'fail' AS is_fail,
           row_number() OVER (PARTITION BY user_id ORDER BY ts_s, kind = 'fail') AS r
    FROM ev WHERE kind IN ('fail', 'success')
)
"""

LOGIN_FAIL_BURSTS_SQL = _ORDERED + """
, bursts(user_id, a) AS (
    SELECT user_id, min(r) FROM rows WHERE is_fail GROUP BY user_id
    UNION ALL
    SELECT b.user_id, (
        SELECT min(x.r) FROM rows x
        WHERE x.user_id = b.user_id AND x.is_fail AND x.r > coalesce(
            (SELECT min(s.r) FROM rows s, rows f
             WHERE f.user_id = b.user_id AND f.r = b.a AND s.user_id = b.user_id AND NOT s.is_fail
               AND s.r > b.a AND s.ts_s <= f.ts_s + 2),
            (SELECT max(y.r) FROM rows y, rows f
             WHERE f.user_id = b.user_id AND f.r = b.a AND y.user_id = b.user_id AND y.r >= b.a AND y.ts_s <= f.ts_s + 2)))
    FROM bursts b WHERE b.a IS NOT NULL
), classified AS (
    SELECT b.user_id, f.ts_s AS first_s,
           (SELECT count(*) FROM rows s WHERE s.user_id = b.user_id AND NOT s.is_fail AND s.r > b.a AND s.ts_s <= f.ts_s + 2) AS successes,
           (SELECT count(*) FROM rows x WHERE x.user_id = b.user_id AND x.is_fail AND x.r >= b.a AND x.ts_s <= f.ts_s + 2) AS fails,
           (SELECT max(x.ts_s) FROM rows x WHERE x.user_id = b.user_id AND x.is_fail AND x.r >= b.a AND x.ts_s <= f.ts_s + 2) AS last_s
    FROM bursts b JOIN rows f ON f.user_id = b.user_id AND f.r = b.a
)
SELECT user_id, make_timestamp(first_s * 1000000) AS first_fail_ts, make_timestamp(last_s * 1000000) AS last_fail_ts,
       fails AS fail_count, 'retry times is ' || fails || ' in 2 seconds' AS message
FROM classified WHERE successes = 0 AND fails >= 2
"""

LOGIN_TRAILING_FAILS_SQL = """
WITH ev AS (
    SELECT user_id, ts_s, trim(event_type, ' ') AS kind FROM login_events
), last_ok AS (
    SELECT user_id, max(ts_s) AS s FROM ev WHERE kind = 'success' GROUP BY user_id
), runs AS (
    SELECT e.user_id, min(e.ts_s) AS first_s, max(e.ts_s) AS last_s, count(*) AS n
    FROM ev e LEFT JOIN last_ok l ON l.user_id = e.user_id
    WHERE e.kind = 'fail' AND (l.s IS NULL OR e.ts_s >= l.s)
    GROUP BY e.user_id
)
SELECT user_id, make_timestamp(first_s * 1000000) AS first_fail_ts, make_timestamp(last_s * 1000000) AS last_fail_ts,
       n AS fail_count, 'retry times is ' || n || ' in 2 seconds' AS message
FROM runs WHERE n >= 2
"""

LOGIN_FAIL_PAIRS_SQL = """
WITH ev AS (
    SELECT user_id, ts_s, trim(event_type, ' ') AS kind FROM login_events
), ordered AS (
    SELECT user_id, ts_s, kind,
           lag(kind) OVER w AS prev_kind, lag(ts_s) OVER w AS prev_ts
    FROM ev
    WINDOW w AS (PARTITION BY user_id ORDER BY ts_s,
                 CASE WHEN kind = 'success' THEN 0 WHEN kind = 'fail' THEN 2 ELSE 1 END)
)
SELECT user_id, make_timestamp(prev_ts * 1000000) AS first_fail_ts, make_timestamp(ts_s * 1000000) AS last_fail_ts,
       'fail' AS message
FROM ordered WHERE kind = 'fail' AND prev_kind = 'fail' AND ts_s < prev_ts + 2
"""
