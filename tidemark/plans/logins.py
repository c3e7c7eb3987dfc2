"""Login-failure alerts.

Event types are trimmed of spaces with case kept; a failure is exactly ``fail``
and a success exactly ``success``. Per user, events are ordered by ``ts_s``, and
within one second successes come first (then other types, then failures).

* bursts: at least two failures within 2 seconds of the first, not cancelled by a success
* trailing runs: the failures after a user's last success, when there are at least two
* pairs: two adjacent events of a user, both failures, less than 2 seconds apart

Every job first compacts events to one row per (user, second, kind) with a
count, so an account that fails all week costs one row per distinct second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.bursts import compact_logins, fail_bursts
from tidemark.operators.expand import expand_counts
from tidemark.session import read_table

LOGIN_TABLE = "login_events"
# Alert texts: the burst message names its failure count; a pair says "fail".
BURST_MESSAGE = "retry times is %d in 2 seconds"
PAIR_MESSAGE = "fail"


def login_kinds(raw: DataFrame) -> DataFrame:
    """``user_id, ts_s, kind`` with the event type trimmed."""
    return raw.select("user_id", "ts_s", F.trim("event_type").alias("kind"))


def _burst_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "user_id",
        F.timestamp_seconds("first_s").alias("first_fail_ts"),
        F.timestamp_seconds("last_s").alias("last_fail_ts"),
        F.col("fail_count").cast("bigint").alias("fail_count"),
        F.format_string(BURST_MESSAGE, F.col("fail_count")).alias("message"),
    )


def login_fail_bursts_of(raw: DataFrame, within: int | None = 2, min_fails: int = 2) -> DataFrame:
    """``user_id, first_fail_ts, last_fail_ts, fail_count, message`` per reported burst.

    With ``within=None`` a burst has no deadline: it is the run of failures after
    each user's last success (see :func:`login_trailing_fails_of`).
    """
    if within is None:
        return login_trailing_fails_of(raw, min_fails)
    return _burst_rows(fail_bursts(compact_logins(login_kinds(raw)), within, min_fails))


def login_trailing_fails_of(raw: DataFrame, min_fails: int = 2) -> DataFrame:
    """Per user, the run of failures after the last success (all failures if none)."""
    compact = compact_logins(login_kinds(raw))
    last_success = F.max(F.when(~F.col("is_fail"), F.col("ts_s"))).over(Window.partitionBy("user_id"))
    # A failure in the same second as the last success comes after it.
    trailing = compact.withColumn("_last_ok", last_success).where(
        F.col("is_fail") & (F.col("_last_ok").isNull() | (F.col("ts_s") >= F.col("_last_ok")))
    )
    runs = trailing.groupBy("user_id").agg(
        F.min("ts_s").alias("first_s"), F.max("ts_s").alias("last_s"), F.sum("fails").alias("fail_count")
    )
    return _burst_rows(runs.where(F.col("fail_count") >= min_fails))


def login_fail_pairs_of(raw: DataFrame, within: int = 2) -> DataFrame:
    """``user_id, first_fail_ts, last_fail_ts, message`` for each adjacent failure pair.

    Events are compacted to (user, second, class) with class success < other <
    fail. A group of ``n`` failures in one second holds ``n - 1`` adjacent pairs
    of itself, plus one pair with the previous group when that group is
    failures less than ``within`` seconds earlier.
    """
    kinds = login_kinds(raw)
    cls = F.when(F.col("kind") == "success", 0).when(F.col("kind") == "fail", 2).otherwise(1)
    groups = kinds.groupBy("user_id", "ts_s", cls.alias("cls")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("user_id").orderBy("ts_s", "cls")
    with_prev = groups.withColumn("_prev_cls", F.lag("cls").over(w)).withColumn("_prev_ts", F.lag("ts_s").over(w))
    fails = with_prev.where(F.col("cls") == 2)
    inner = fails.select("user_id", F.col("ts_s").alias("a"), F.col("ts_s").alias("b"), (F.col("n") - 1).alias("k"))
    across = fails.where(
        (F.col("_prev_cls") == 2) & (F.col("ts_s") < F.col("_prev_ts") + within)
    ).select("user_id", F.col("_prev_ts").alias("a"), F.col("ts_s").alias("b"), F.lit(1).cast("bigint").alias("k"))
    pairs = expand_counts(inner.unionByName(across), "k")
    return pairs.select(
        "user_id",
        F.timestamp_seconds("a").alias("first_fail_ts"),
        F.timestamp_seconds("b").alias("last_fail_ts"),
        F.lit(PAIR_MESSAGE).alias("message"),
    )


def _logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOGIN_TABLE)


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of at least two failed logins within 2 seconds, unless a success intervenes."""
    return login_fail_bursts_of(_logins(spark, data_dir))


def login_trailing_fails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the run of at least two failures after the last success, over any span."""
    return login_trailing_fails_of(_logins(spark, data_dir))


def login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two adjacent events of a user that are failures less than 2 seconds apart."""
    return login_fail_pairs_of(_logins(spark, data_dir))
