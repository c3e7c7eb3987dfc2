"""Text reports of the rankings and counts, one per window, times in UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefmt import utc_text
from tidemark.operators.reports import ranking_report, window_reports
from tidemark.operators.windows import tumbling_window
from tidemark.plans.ads import ad_clicks_by_province_of
from tidemark.plans.marketing import channel_counts_of
from tidemark.plans.traffic import PAGE_VIEW, hot_items_of
from tidemark.plans.weblogs import hot_urls_of
from tidemark.session import read_table
from tidemark.sources.topic import valid_events


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report per window of the hot-item ranking."""
    ranked = hot_items_of(read_table(spark, data_dir, "behavior_topic"))
    return ranking_report(ranked, "item_id", "item", "view_count", "views")


def hot_urls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report per window of the hot-URL ranking."""
    ranked = hot_urls_of(read_table(spark, data_dir, "access_log"))
    return ranking_report(ranked, "url", "url", "view_count", "views")


def province_clicks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report per window of the province ranking of capped clicks; a null province reads ``null``."""
    ranked = ad_clicks_by_province_of(read_table(spark, data_dir, "ad_clicks"))
    return ranking_report(ranked, "province", "province", "click_count", "clicks", F.coalesce(F.col("province"), F.lit("null")))


def channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report per window of the marketing counts, a line per behaviour and channel."""
    counts = channel_counts_of(read_table(spark, data_dir, "app_marketing"))
    line = F.format_string(
        "behavior %s channel %s count %d", F.col("behavior"), F.coalesce(F.col("channel"), F.lit("null")), F.col("event_count")
    )
    return window_reports(counts, [F.col("behavior"), F.col("channel").isNotNull(), F.col("channel")], line)


def traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per hour: ``window S to E: pv P, uv U``."""
    views = tumbling_window(
        valid_events(read_table(spark, data_dir, "behavior_topic"), behavior=PAGE_VIEW, columns=("user_id", "ts")), "ts", "1 hour"
    )
    per_user = views.groupBy("window_start", "window_end", "user_id").agg(F.count(F.lit(1)).alias("n"))
    hourly = per_user.groupBy("window_start", "window_end").agg(F.sum("n").alias("pv"), F.count(F.lit(1)).alias("uv"))
    return hourly.select(
        "window_start",
        F.format_string(
            "window %s to %s: pv %d, uv %d", utc_text(F.col("window_start")), utc_text(F.col("window_end")), F.col("pv"), F.col("uv")
        ).alias("report"),
    )
