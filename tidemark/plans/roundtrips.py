"""Sinks and sources end to end: events written as text and read back unchanged.

* topic round trip: order events as unkeyed topic records of text lines, decoded
  back with the order schema
* file round trip: login events as headerless comma-separated text files, read
  back with the login schema
* publish: valid behaviour messages, once each, as canonical text records
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import read_table, run_dir
from tidemark.sources.delimited import LOGIN_COLUMNS, ORDER_COLUMNS, parse_login_lines, parse_order_lines, render_lines
from tidemark.sources.topic import valid_events
from tidemark.sources.topics import read_topic, to_records, write_topic

BEHAVIOR_FIELDS = ("user_id", "item_id", "category_id", "behavior", "epoch_s")


def encode_orders(orders: DataFrame) -> DataFrame:
    """Order events as topic records ``key, value`` with value ``order_id,event_type,tx_id,ts_s``."""
    return to_records(render_lines(orders, ORDER_COLUMNS))


def decode_orders(records: DataFrame) -> DataFrame:
    """Typed order events from records of exactly four comma fields."""
    return parse_order_lines(records, "value", on_error="fail", exact=True)


def write_login_files(logins: DataFrame, path: str) -> None:
    """Login events as headerless text lines ``user_id,ip,event_type,ts_s``."""
    render_lines(logins, LOGIN_COLUMNS).write.mode("overwrite").text(path)


def read_login_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of login lines back with the login schema."""
    return parse_login_lines(spark.read.text(path), "value", on_error="fail", exact=True)


def behavior_records(archive: DataFrame) -> DataFrame:
    """Valid messages, once each, as unkeyed records of canonical text."""
    events = valid_events(archive, columns=BEHAVIOR_FIELDS)
    return to_records(render_lines(events, list(BEHAVIOR_FIELDS)))


def topic_roundtrip(spark: SparkSession, data_dir: str, target=None) -> DataFrame:
    """Encode order events as topic records, write them, read them back and decode them."""
    target = target or run_dir(spark, "order-topic")
    write_topic(encode_orders(read_table(spark, data_dir, "order_events")), target)
    return decode_orders(read_topic(spark, target))


def file_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write login events as headerless text files and read the folder back."""
    path = path or run_dir(spark, "login-files")
    write_login_files(read_table(spark, data_dir, "login_events"), path)
    return read_login_files(spark, path)


def publish_behavior_topic(spark: SparkSession, data_dir: str, target=None) -> DataFrame:
    """Publish valid behaviour messages to a clean topic and return the records written."""
    target = target or run_dir(spark, "behavior-clean")
    write_topic(behavior_records(read_table(spark, data_dir, "behavior_topic")), target)
    return read_topic(spark, target)
