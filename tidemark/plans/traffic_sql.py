"""Reference SQL (DuckDB dialect) for the traffic jobs, over tables registered as views.

Each statement restates a job's rules directly - every view is expanded into
each window that contains it, rather than through panes - and serves as an
independent check of the Spark plan.
"""

# Valid messages of the behaviour topic, one row per (kafka_partition, kafka_offset).
VALID_BEHAVIOR_MESSAGES_SQL = """
WITH msg AS (
    SELECT kafka_partition, kafka_offset, any_value(value) AS value
    FROM behavior_topic GROUP BY kafka_partition, kafka_offset
), parts AS (
    SELECT kafka_partition, kafka_offset, string_split(value, ',') AS p
    FROM msg WHERE value IS NOT NULL
), fields AS (
    SELECT kafka_partition, kafka_offset, len(p) AS nf,
           trim(p[1], ' ') AS f1, trim(p[2], ' ') AS f2, trim(p[3], ' ') AS f3,
           trim(p[4], ' ') AS f4, trim(p[5], ' ') AS f5
    FROM parts
), typed AS (
    SELECT kafka_partition, kafka_offset, nf,
           CASE WHEN regexp_full_match(f1, '-?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(f2, '-?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS item_id,
           CASE WHEN regexp_full_match(f3, '-?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS category_id,
           f4 AS behavior,
           CASE WHEN regexp_full_match(f5, '-?[0-9]+') THEN TRY_CAST(f5 AS BIGINT) END AS epoch_s
    FROM fields
), valid AS (
    SELECT * FROM typed
    WHERE nf >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
      AND epoch_s IS NOT NULL AND behavior <> ''
)
"""

ITEM_VIEW_COUNTS_SQL = VALID_BEHAVIOR_MESSAGES_SQL + """
, win AS (
    SELECT item_id, unnest(generate_series(b - 3300, b, 300)) AS ws
    FROM (SELECT item_id, epoch_s - (epoch_s % 300) AS b FROM valid WHERE behavior = 'pv')
)
SELECT make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + 3600) * 1000000) AS window_end,
       item_id, count(*) AS view_count
FROM win GROUP BY ws, item_id
"""

HOT_ITEMS_SQL = """
SELECT window_end, CAST(rank AS INTEGER) AS rank, item_id, view_count FROM (
    SELECT window_end, item_id, view_count,
           row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) AS rank
    FROM (""" + ITEM_VIEW_COUNTS_SQL + """)
) WHERE rank <= 3
"""

HOT_CATEGORIES_SQL = VALID_BEHAVIOR_MESSAGES_SQL + """
, win AS (
    SELECT category_id, unnest(generate_series(b - 3300, b, 300)) AS ws
    FROM (SELECT category_id, epoch_s - (epoch_s % 300) AS b FROM valid WHERE behavior = 'pv')
), counts AS (
    SELECT ws, category_id, count(*) AS view_count FROM win GROUP BY ws, category_id
)
SELECT make_timestamp((ws + 3600) * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, category_id, view_count FROM (
    SELECT ws, category_id, view_count,
           row_number() OVER (PARTITION BY ws ORDER BY view_count DESC, category_id) AS rank
    FROM counts
) WHERE rank <= 3
"""

PAGE_VIEWS_SQL = VALID_BEHAVIOR_MESSAGES_SQL + """
SELECT make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       count(*) AS pv
FROM (SELECT floor(epoch_s / 3600)::BIGINT AS h FROM valid WHERE behavior = 'pv')
GROUP BY h
"""

UNIQUE_VISITORS_SQL = VALID_BEHAVIOR_MESSAGES_SQL + """
SELECT make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM (SELECT floor(epoch_s / 3600)::BIGINT AS h, user_id FROM valid WHERE behavior = 'pv')
GROUP BY h
"""

# The slot folds the decimal text of a user id: h = h * 61 + code, kept modulo 2**29.
_SLOT_OF_USER = """
list_reduce(
    list_prepend(0::HUGEINT, list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: ascii(c)::HUGEINT)),
    lambda h, c: (h * 61 + c) % 536870912
)::BIGINT
"""

BITMAP_SLOTS_SQL = VALID_BEHAVIOR_MESSAGES_SQL + f"""
SELECT user_id, {_SLOT_OF_USER} AS slot FROM (SELECT DISTINCT user_id FROM valid)
"""

UNIQUE_VISITORS_BITMAP_SQL = VALID_BEHAVIOR_MESSAGES_SQL + f"""
SELECT make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       count(DISTINCT {_SLOT_OF_USER}) AS uv
FROM (SELECT floor(epoch_s / 3600)::BIGINT AS h, user_id FROM valid)
GROUP BY h
"""

UNIQUE_VISITORS_BITMAP_PV_SQL = VALID_BEHAVIOR_MESSAGES_SQL + f"""
SELECT make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       count(DISTINCT {_SLOT_OF_USER}) AS uv
FROM (SELECT floor(epoch_s / 3600)::BIGINT AS h, user_id FROM valid WHERE behavior = 'pv')
GROUP BY h
"""

HOURLY_TRAFFIC_SUMMARY_SQL = VALID_BEHAVIOR_MESSAGES_SQL + f"""
SELECT window_start, window_end, pv, uv, uv_bitmap, uv - uv_bitmap AS undercount FROM (
    SELECT make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
           count(*) AS pv, count(DISTINCT user_id) AS uv, count(DISTINCT {_SLOT_OF_USER}) AS uv_bitmap
    FROM (SELECT floor(epoch_s / 3600)::BIGINT AS h, user_id FROM valid WHERE behavior = 'pv')
    GROUP BY h
)
"""

# Every message with its error reason, as the parser reports it.
PARSE_BEHAVIOR_SQL = """
WITH msg AS (
    SELECT kafka_partition, kafka_offset, any_value(kafka_ts) AS kafka_ts, any_value(value) AS value
    FROM behavior_topic GROUP BY kafka_partition, kafka_offset
), fields AS (
    SELECT kafka_partition, kafka_offset, kafka_ts, value, len(string_split(value, ',')) AS nf,
           trim(string_split(value, ',')[1], ' ') AS f1, trim(string_split(value, ',')[2], ' ') AS f2,
           trim(string_split(value, ',')[3], ' ') AS f3, trim(string_split(value, ',')[4], ' ') AS f4,
           trim(string_split(value, ',')[5], ' ') AS f5
    FROM msg
), typed AS (
    SELECT kafka_partition, kafka_offset, kafka_ts, value, nf,
           CASE WHEN regexp_full_match(f1, '-?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS u,
           CASE WHEN regexp_full_match(f2, '-?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS i,
           CASE WHEN regexp_full_match(f3, '-?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS c,
           f4 AS b,
           CASE WHEN regexp_full_match(f5, '-?[0-9]+') THEN TRY_CAST(f5 AS BIGINT) END AS e
    FROM fields
), classified AS (
    SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                   WHEN nf < 5 THEN 'too_few_fields'
                   WHEN u IS NULL OR i IS NULL OR c IS NULL OR e IS NULL OR b = '' THEN 'bad_field' END AS error
    FROM typed
)
SELECT kafka_partition, kafka_offset, kafka_ts,
       CASE WHEN error IS NULL THEN u END AS user_id,
       CASE WHEN error IS NULL THEN i END AS item_id,
       CASE WHEN error IS NULL THEN c END AS category_id,
       CASE WHEN error IS NULL THEN b END AS behavior,
       CASE WHEN error IS NULL THEN make_timestamp(e * 1000000) END AS ts,
       error
FROM classified
"""

INVALID_MESSAGE_COUNTS_SQL = """
SELECT make_timestamp(h * 3600000000) AS window_start, error, count(*) AS messages FROM (
    SELECT floor(epoch_us(kafka_ts) / 3600000000)::BIGINT AS h, error
    FROM (""" + PARSE_BEHAVIOR_SQL + """) WHERE error IS NOT NULL
) GROUP BY h, error
"""
