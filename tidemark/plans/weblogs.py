"""Web access-log jobs: parsing, the reject quarantine, URL counts and hot URLs.

URL counts use 10-minute windows sliding by 5 seconds (120 windows per request);
requests are counted per URL and 5-second pane before they are spread over the
windows, so a hot URL costs one row per pane, not one per request and window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ranking import rank_per_window
from tidemark.operators.windows import sliding_window_counts, tumbling_window
from tidemark.session import read_table
from tidemark.sources.access_log import parse_access_log as parse_lines
from tidemark.sources.access_log import reject_access_log, requests

LOG_TABLE = "access_log"


def url_view_counts_of(lines: DataFrame, size="10 minutes", slide="5 seconds") -> DataFrame:
    """Requests per URL and sliding window: ``window_start, window_end, url, view_count``."""
    return sliding_window_counts(requests(lines), "ts", ["url"], size, slide, "view_count")


def hot_urls_of(lines: DataFrame, size="10 minutes", slide="5 seconds", n: int = 5) -> DataFrame:
    """Top ``n`` URLs per window: ``window_end, rank, url, view_count``."""
    return rank_per_window(url_view_counts_of(lines, size, slide), "url", "view_count", n)


def hourly_web_traffic_of(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Requests, distinct clients and distinct URLs per UTC hour, of lines written in the time of ``zone``."""
    hours = tumbling_window(parse_lines(lines, zone=zone).select("ip", "url", "ts"), "ts", "1 hour")
    return hours.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("clients"), F.count_distinct("url").alias("urls"))


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid request lines as ``log_file, ip, ts, method, url``."""
    return parse_lines(read_table(spark, data_dir, LOG_TABLE))


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that fail validation, with the reason: ``log_file, line, reason``."""
    return reject_access_log(read_table(spark, data_dir, LOG_TABLE))


def url_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request count of every URL in every 10-minute window sliding by 5 seconds."""
    return url_view_counts_of(read_table(spark, data_dir, LOG_TABLE))


def hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 requested URLs in every 10-minute window sliding by 5 seconds."""
    return hot_urls_of(read_table(spark, data_dir, LOG_TABLE))


def hourly_web_traffic(spark: SparkSession, data_dir: str, zone: str = "America/New_York") -> DataFrame:
    """Requests, clients and URLs per UTC hour, from servers that log in their local time."""
    return hourly_web_traffic_of(read_table(spark, data_dir, LOG_TABLE), zone)
