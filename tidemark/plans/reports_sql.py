"""Reference SQL (DuckDB dialect) for the text reports, built on the ranking SQL."""

from tidemark.plans.ads_sql import AD_CLICKS_BY_PROVINCE_SQL
from tidemark.plans.marketing_sql import CHANNEL_COUNTS_SQL
from tidemark.plans.traffic_sql import HOT_ITEMS_SQL, VALID_BEHAVIOR_MESSAGES_SQL
from tidemark.plans.weblogs_sql import HOT_URLS_SQL


def _ranking_report(ranking_sql: str, key_label: str, key_expr: str, count_label: str, count_col: str) -> str:
    return f"""
SELECT window_end,
       'window end: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('No.' || rank || ': {key_label} ' || {key_expr} || ' {count_label} ' || {count_col}, chr(10) ORDER BY rank) AS report,
       CAST(count(*) AS INTEGER) AS lines
FROM ({ranking_sql}) GROUP BY window_end
"""


HOT_ITEMS_REPORT_SQL = _ranking_report(HOT_ITEMS_SQL, "item", "item_id", "views", "view_count")
HOT_URLS_REPORT_SQL = _ranking_report(HOT_URLS_SQL, "url", "url", "views", "view_count")
PROVINCE_CLICKS_REPORT_SQL = _ranking_report(AD_CLICKS_BY_PROVINCE_SQL, "province", "coalesce(province, 'null')", "clicks", "click_count")

CHANNEL_REPORT_SQL = f"""
SELECT window_end,
       'window end: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('behavior ' || behavior || ' channel ' || coalesce(channel, 'null') || ' count ' || event_count, chr(10)
                  ORDER BY behavior, channel NULLS FIRST) AS report,
       CAST(count(*) AS INTEGER) AS lines
FROM ({CHANNEL_COUNTS_SQL}) GROUP BY window_end
"""

TRAFFIC_REPORT_SQL = VALID_BEHAVIOR_MESSAGES_SQL + """
SELECT make_timestamp(h * 3600000000) AS window_start,
       'window ' || strftime(make_timestamp(h * 3600000000), '%Y-%m-%d %H:%M:%S') || ' to ' ||
       strftime(make_timestamp((h + 1) * 3600000000), '%Y-%m-%d %H:%M:%S') ||
       ': pv ' || count(*) || ', uv ' || count(DISTINCT user_id) AS report
FROM (SELECT floor(epoch_s / 3600)::BIGINT AS h, user_id FROM valid WHERE behavior = 'pv')
GROUP BY h
"""
