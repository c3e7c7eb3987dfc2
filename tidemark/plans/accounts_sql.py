"""Reference SQL (DuckDB dialect) for linked accounts: everyone that each account can reach."""

LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE used AS (
    SELECT DISTINCT user_id, nullif(trim(ip, ' '), '') AS ip FROM login_events WHERE trim(event_type, ' ') = 'success'
), links AS (
    SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM used a JOIN used b USING (ip)
), reach(a, b) AS (
    SELECT user_id, user_id FROM used
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
)
SELECT a AS user_id, min(b) AS group_id, count(*) AS accounts FROM reach GROUP BY a
"""
