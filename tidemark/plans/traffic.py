"""Traffic jobs over the user-behaviour topic archive.

Each message counts once however often it was archived; invalid messages are
skipped. Event time is the message's ``epoch_s`` in UTC.

* hot items: the top 3 viewed items in 1-hour windows sliding by 5 minutes
* hot categories: the same ranking over item categories
* page views and exact unique visitors per hour
* bitmap visitor counts (bounded memory, can only undercount) and a sketch estimate
* an hourly summary comparing the exact and the bitmap visitor counts
* message-quality counts per hour of arrival and error reason
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.slots import bitmap_slot
from tidemark.operators.distinct import distinct_per_window, distinct_summary, estimate_distinct, merge_summaries, sketch_distinct, slot_bitmap_count
from tidemark.operators.ranking import rank_per_window
from tidemark.operators.windows import sliding_window_counts, tumbling_window
from tidemark.session import read_table, run_dir, write_table
from tidemark.sources.topic import invalid_messages, parse_behavior, valid_events

TOPIC_TABLE = "behavior_topic"
PAGE_VIEW = "pv"


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TOPIC_TABLE)


# -- operators over an archive DataFrame -------------------------------------------------


def item_view_counts_of(archive: DataFrame, size="1 hour", slide="5 minutes") -> DataFrame:
    """Views per item and sliding window: ``window_start, window_end, item_id, view_count``."""
    views = valid_events(archive, behavior=PAGE_VIEW, columns=("item_id", "ts"))
    return sliding_window_counts(views, "ts", ["item_id"], size, slide, "view_count")


def hot_items_of(archive: DataFrame, size="1 hour", slide="5 minutes", n: int = 3) -> DataFrame:
    """Top ``n`` items per window: ``window_end, rank, item_id, view_count``."""
    return rank_per_window(item_view_counts_of(archive, size, slide), "item_id", "view_count", n)


def hot_categories_of(archive: DataFrame, size="1 hour", slide="5 minutes", n: int = 3) -> DataFrame:
    """Top ``n`` categories by views per window: ``window_end, rank, category_id, view_count``."""
    views = valid_events(archive, behavior=PAGE_VIEW, columns=("category_id", "ts"))
    counts = sliding_window_counts(views, "ts", ["category_id"], size, slide, "view_count")
    return rank_per_window(counts, "category_id", "view_count", n)


def hourly_page_views_of(archive: DataFrame, size="1 hour") -> DataFrame:
    views = valid_events(archive, behavior=PAGE_VIEW, columns=("ts",))
    return sliding_window_counts(views, "ts", [], size, size, "pv")


def hourly_unique_visitors_of(archive: DataFrame, size="1 hour") -> DataFrame:
    views = tumbling_window(valid_events(archive, behavior=PAGE_VIEW, columns=("user_id", "ts")), "ts", size)
    return distinct_per_window(views, "user_id")


def hourly_bitmap_visitors_of(archive: DataFrame, size="1 hour", behavior: str | None = None, bits: int = 29, multiplier: int = 61) -> DataFrame:
    events = tumbling_window(valid_events(archive, behavior=behavior, columns=("user_id", "ts")), "ts", size)
    return slot_bitmap_count(events, "user_id", bits=bits, multiplier=multiplier)


# -- jobs ----------------------------------------------------------------------------------


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 most viewed items in every 1-hour window sliding by 5 minutes."""
    return hot_items_of(_archive(spark, data_dir))


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """View count of every item in every 1-hour window sliding by 5 minutes."""
    return item_view_counts_of(_archive(spark, data_dir))


def hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 most viewed categories in every 1-hour window sliding by 5 minutes."""
    return hot_categories_of(_archive(spark, data_dir))


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per epoch-aligned hour: ``window_start, window_end, pv``."""
    return hourly_page_views_of(_archive(spark, data_dir))


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct page-viewing users per hour: ``window_start, window_end, uv``."""
    return hourly_unique_visitors_of(_archive(spark, data_dir))


def unique_visitors_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct 29-bit bitmap slots of the users of all behaviours, per hour."""
    return hourly_bitmap_visitors_of(_archive(spark, data_dir))


def unique_visitors_bitmap_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bitmap slots of page-viewing users per hour (comparable with the exact count)."""
    return hourly_bitmap_visitors_of(_archive(spark, data_dir), behavior=PAGE_VIEW)


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of page-viewing users per hour (about 1% relative error)."""
    views = tumbling_window(valid_events(_archive(spark, data_dir), behavior=PAGE_VIEW, columns=("user_id", "ts")), "ts", "1 hour")
    return sketch_distinct(views, "user_id")


def hourly_visitor_summaries(archive: DataFrame) -> DataFrame:
    """A mergeable summary of the page-viewing users of each hour, to be stored."""
    views = valid_events(archive, behavior=PAGE_VIEW, columns=("user_id", "ts"))
    return distinct_summary(views.select("user_id", F.date_trunc("hour", "ts").alias("hour")), "user_id", ["hour"])


def rolling_visitors_of(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """Estimated visitors of every ``hours`` hours, one window an hour, from hourly summaries alone."""
    hour = F.expr("INTERVAL 1 HOUR")
    start = F.explode(F.sequence(F.col("hour") - (hours - 1) * hour, F.col("hour"), hour)).alias("window_start")
    merged = merge_summaries(summaries.select(start, "register", "rank"), ["window_start"])
    found = estimate_distinct(merged, ["window_start"])
    return found.select("window_start", (F.col("window_start") + hours * hour).alias("window_end"), "uv")


def rolling_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated page-viewing users of the last 24 hours, renewed every hour.

    The hours are summarised and stored once; the daily figures read the summaries only.
    """
    stored = write_table(hourly_visitor_summaries(_archive(spark, data_dir)), run_dir(spark, "visitor-summaries"), "hours")
    return rolling_visitors_of(stored)


def bitmap_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bitmap slot of every distinct user id of a valid message: ``user_id, slot``."""
    users = valid_events(_archive(spark, data_dir), columns=("user_id",)).distinct()
    return users.select("user_id", bitmap_slot(F.col("user_id")).alias("slot"))


def hourly_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: page views, exact visitors, bitmap visitors and the bitmap's undercount.

    Page views are first counted per (hour, user) so the exact and bitmap counts
    both work on one row per visitor; the bitmap count of an hour is the number of
    distinct slots among those visitors.
    """
    views = tumbling_window(valid_events(_archive(spark, data_dir), behavior=PAGE_VIEW, columns=("user_id", "ts")), "ts", "1 hour")
    per_user = views.groupBy("window_start", "window_end", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_user = per_user.withColumn("slot", bitmap_slot(F.col("user_id")))
    hourly = per_user.groupBy("window_start", "window_end").agg(
        F.sum("n").cast("bigint").alias("pv"),
        F.count(F.lit(1)).cast("bigint").alias("uv"),
        F.count_distinct("slot").cast("bigint").alias("uv_bitmap"),
    )
    return hourly.withColumn("undercount", F.col("uv") - F.col("uv_bitmap"))


def parse_behavior_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message parsed into typed fields, or null fields and the reason it is invalid."""
    return parse_behavior(_archive(spark, data_dir))


def invalid_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid messages per hour of arrival (``kafka_ts``) and reason."""
    bad = invalid_messages(_archive(spark, data_dir)).select("kafka_ts", "error")
    hours = tumbling_window(bad, "kafka_ts", "1 hour")
    return hours.groupBy("window_start", "error").agg(F.count(F.lit(1)).cast("bigint").alias("messages"))
