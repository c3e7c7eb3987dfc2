"""What users do on the site: the hourly shopping funnel and visits.

Both read the user-behaviour topic archive; each valid message counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.operators.windows import tumbling_window
from tidemark.session import read_table, run_dir, write_table
from tidemark.sources.topic import valid_events

TOPIC_TABLE = "behavior_topic"
FUNNEL_STEPS = ("pv", "cart", "fav", "buy")
SESSION_GAP_S = 1800


def funnel_of(archive: DataFrame, size: str = "1 hour") -> DataFrame:
    """Distinct users per window and step, and the share of viewers who also bought in it.

    Messages are first reduced to one row per window and user, so the second
    aggregation counts flags and needs no distinct sets.
    """
    events = valid_events(archive, columns=("user_id", "behavior", "ts")).where(F.col("behavior").isin(*FUNNEL_STEPS))
    did = [F.bool_or(F.col("behavior") == step).alias(step) for step in FUNNEL_STEPS]
    users = tumbling_window(events, "ts", size).groupBy("window_start", "window_end", "user_id").agg(*did)
    counts = [F.count_if(F.col(step)).alias(f"{step}_users") for step in FUNNEL_STEPS]
    both = F.count_if(F.col("pv") & F.col("buy"))
    return users.groupBy("window_start", "window_end").agg(*counts, F.try_divide(both, F.count_if("pv")).alias("pv_to_buy"))


def sessions_of(archive: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """One row per visit: a user's messages with at most ``gap_s`` seconds between neighbours.

    Visits are found in two steps, so that a user with very many messages is spread
    over tasks: first within each day of a user, then by joining the parts whose
    distance across midnight is within the gap. Only the parts' bounds, not the
    messages, are put in order over a user's whole history.
    """
    second = F.unix_seconds("ts")
    events = valid_events(archive, columns=("user_id", "item_id", "behavior", "ts"))
    seen = events.groupBy("user_id", "item_id", second.alias("at")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("behavior") == "pv").alias("views"), F.bool_or(F.col("behavior") == "buy").alias("bought"))

    in_day = Window.partitionBy("user_id", F.floor(F.col("at") / 86400)).orderBy("at")
    before = F.lag("at").over(in_day)
    opened = seen.withColumn("opens", F.when(before.isNull() | (F.col("at") - before > gap_s), F.col("at")))
    part_items = opened.withColumn("part", F.max("opens").over(in_day)).groupBy("user_id", "part", "item_id").agg(
        F.max("at").alias("last"), F.sum("events").alias("events"), F.sum("views").alias("views"), F.bool_or("bought").alias("bought"))

    of_user = Window.partitionBy("user_id").orderBy("part")
    parts = part_items.groupBy("user_id", "part").agg(F.max("last").alias("last"))
    earlier = F.lag("last").over(of_user)
    parts = parts.withColumn("opens", F.when(earlier.isNull() | (F.col("part") - earlier > gap_s), F.col("part")))
    parts = parts.select("user_id", "part", F.max("opens").over(of_user).alias("start"))

    visits = part_items.join(parts, ["user_id", "part"]).groupBy("user_id", "start").agg(
        F.max("last").alias("end"), F.sum("events").alias("events"), F.sum("views").alias("views"),
        F.count_distinct("item_id").alias("items"), F.bool_or("bought").alias("bought"))
    return visits.select(
        "user_id", F.timestamp_seconds("start").alias("session_start"), F.timestamp_seconds("end").alias("session_end"),
        "events", "views", "items", "bought")


def behavior_funnel_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who viewed, carted, favoured and bought per hour, and the viewers' share of buyers."""
    return funnel_of(read_table(spark, data_dir, TOPIC_TABLE))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's visits, parted by over 30 minutes of silence, stored as a table and read from it."""
    sessions = sessions_of(read_table(spark, data_dir, TOPIC_TABLE))
    return write_table(sessions, run_dir(spark, "user-sessions"), "sessions")


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first seen on a day, how many are active on each later day.

    Active is who sent any valid message. The day itself has ``days_after`` 0.
    """
    events = valid_events(read_table(spark, data_dir, "behavior_topic"), columns=("user_id", "ts"))
    days = events.select("user_id", F.to_date("ts").alias("day")).distinct()
    # Each user's days are few, so they are kept in one row instead of being shuffled again.
    users = days.groupBy("user_id").agg(F.min("day").alias("cohort_day"), F.collect_list("day").alias("days"))
    active = users.select("cohort_day", F.explode("days").alias("day")).groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after"))
    counts = active.agg(F.count(F.lit(1)).alias("active_users"))
    whole = F.max(F.when(F.col("days_after") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_users", whole).select(
        "cohort_day", "days_after", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )
