"""Streaming login alerts: bursts after their deadline, adjacent failure pairs.

Events may arrive out of order by up to 6 seconds; each user's events are held
until the watermark passes them and then used in order (see
:class:`tidemark.streaming.stateful.OrderedEvents`). Events more than 6 seconds
behind the newest time of an earlier micro-batch are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.logins import PAIR_MESSAGE, _burst_rows
from tidemark.streaming.replay import END_PANDAS_S, Replay, table_source, with_delay
from tidemark.streaming.sinks import per_batch, read_batches
from tidemark.streaming.stateful import LoginBursts, LoginPairs, key_group, use_rocksdb

LOGIN_SCHEMA = "user_id bigint, ip string, event_type string, ts_s bigint"
# End-of-input event, far in the future: no alert can come from its type.
END_LOGIN = (-1, None, "end", END_PANDAS_S)
DELAY = "6 seconds"


def _events(logins: DataFrame, delay: str) -> DataFrame:
    return with_delay(logins.select("user_id", "event_type", "ts_s", F.timestamp_seconds("ts_s").alias("ts")), "ts", delay)


BURST_SCHEMA = "user_id bigint, first_s bigint, last_s bigint, fail_count bigint"
PAIR_SCHEMA = "user_id bigint, first_s bigint, last_s bigint"


def login_bursts_stream(logins: DataFrame, delay: str = DELAY) -> DataFrame:
    """Reported bursts of a login stream: ``user_id, first_s, last_s, fail_count``."""
    use_rocksdb(logins.sparkSession)
    return _events(logins, delay).withColumn("key_group", key_group("user_id")).groupBy("key_group").transformWithStateInPandas(LoginBursts(), BURST_SCHEMA, "append", "EventTime")


def login_pairs_stream(logins: DataFrame, delay: str = DELAY) -> DataFrame:
    """Adjacent failure pairs of a login stream: ``user_id, first_s, last_s``."""
    use_rocksdb(logins.sparkSession)
    return _events(logins, delay).withColumn("key_group", key_group("user_id")).groupBy("key_group").transformWithStateInPandas(LoginPairs(), PAIR_SCHEMA, "append", "EventTime")


def _run(spark, name, data_dir, max_files, build, finish) -> Replay:
    use_rocksdb(spark)
    replay = Replay(spark, name, {"logins": table_source(data_dir, "login_events", LOGIN_SCHEMA, END_LOGIN, max_files)})

    def start(s):
        out = build(s["logins"])
        return per_batch(out, replay.base, lambda b, _: {"out": finish(b)}, replay.checkpoint)

    replay.run_to_end(start)
    return replay


def stream_login_bursts(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Bursts of two or more failures within 2 seconds, each emitted once after its deadline."""
    replay = _run(spark, "stream-login-bursts", data_dir, max_files, login_bursts_stream, _burst_rows)
    return read_batches(spark, replay.path("out"), "user_id bigint, first_fail_ts timestamp, last_fail_ts timestamp, fail_count bigint, message string")


def stream_login_pairs(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Every two adjacent failures of a user less than 2 seconds apart, each emitted once."""
    def finish(b):
        return b.select(
            "user_id",
            F.timestamp_seconds("first_s").alias("first_fail_ts"),
            F.timestamp_seconds("last_s").alias("last_fail_ts"),
            F.lit(PAIR_MESSAGE).alias("message"),
        )

    replay = _run(spark, "stream-login-pairs", data_dir, max_files, login_pairs_stream, finish)
    return read_batches(spark, replay.path("out"), "user_id bigint, first_fail_ts timestamp, last_fail_ts timestamp, message string")
