"""Reference SQL (DuckDB dialect) for the streaming jobs.

Read as one micro-batch, each streaming job returns exactly what its batch form
returns, so the batch statements state their results.
"""

from tidemark.plans.ads_sql import AD_CLICKS_BY_PROVINCE_SQL, BLACKLIST_WARNINGS_SQL, CAP_CLICKS_SQL
from tidemark.plans.logins_sql import LOGIN_FAIL_BURSTS_SQL, LOGIN_FAIL_PAIRS_SQL
from tidemark.plans.marketing_sql import CHANNEL_COUNTS_SQL
from tidemark.plans.orders_sql import ORDER_PAYMENT_STATUS_SQL
from tidemark.plans.payments_sql import MATCH_PAYMENTS_SQL, RECONCILE_PAYMENTS_SQL
from tidemark.plans.traffic_sql import (
    HOT_ITEMS_SQL,
    INVALID_MESSAGE_COUNTS_SQL,
    PAGE_VIEWS_SQL,
    PARSE_BEHAVIOR_SQL,
    UNIQUE_VISITORS_BITMAP_SQL,
    UNIQUE_VISITORS_SQL,
)
from tidemark.plans.visits_sql import USER_PROFILES_SQL
from tidemark.plans.weblogs_sql import HOT_URLS_SQL, URL_VIEW_COUNTS_SQL

STREAM_HOT_ITEMS_SQL = HOT_ITEMS_SQL
STREAM_PAGE_VIEWS_SQL = PAGE_VIEWS_SQL
STREAM_UNIQUE_VISITORS_SQL = UNIQUE_VISITORS_SQL
STREAM_UNIQUE_VISITORS_BITMAP_SQL = UNIQUE_VISITORS_BITMAP_SQL
STREAM_RUNNING_UV_SQL = UNIQUE_VISITORS_BITMAP_SQL
STREAM_HOT_URLS_SQL = HOT_URLS_SQL
STREAM_URL_COUNTS_UPSERT_SQL = URL_VIEW_COUNTS_SQL
STREAM_CHANNEL_COUNTS_SQL = CHANNEL_COUNTS_SQL
STREAM_CAP_CLICKS_SQL = CAP_CLICKS_SQL
STREAM_BLACKLIST_WARNINGS_SQL = BLACKLIST_WARNINGS_SQL
STREAM_AD_CLICKS_BY_PROVINCE_SQL = AD_CLICKS_BY_PROVINCE_SQL
STREAM_LOGIN_BURSTS_SQL = LOGIN_FAIL_BURSTS_SQL
STREAM_LOGIN_PAIRS_SQL = LOGIN_FAIL_PAIRS_SQL
STREAM_ORDER_STATUS_SQL = ORDER_PAYMENT_STATUS_SQL
STREAM_RECONCILE_SQL = RECONCILE_PAYMENTS_SQL
STREAM_MATCH_PAYMENTS_SQL = MATCH_PAYMENTS_SQL
STREAM_USER_PROFILES_SQL = USER_PROFILES_SQL

# The loaded table: every valid message once, with its parsed fields.
INGEST_BEHAVIOR_TOPIC_SQL = f"""
SELECT kafka_partition, kafka_offset, kafka_ts, user_id, item_id, category_id, behavior, ts
FROM ({PARSE_BEHAVIOR_SQL}) WHERE error IS NULL
"""
STREAM_INVALID_MESSAGE_COUNTS_SQL = INVALID_MESSAGE_COUNTS_SQL
