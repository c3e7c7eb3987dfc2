"""One hourly row for the whole shop, from the jobs that watch its parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.ads import capped_compact
from tidemark.plans.logins import login_fail_bursts_of
from tidemark.plans.orders import order_timeouts_of
from tidemark.plans.payments import pays_of, receipts_of, unmatched_pays
from tidemark.session import read_table, run_dir, write_table
from tidemark.sources.access_log import parse_access_log
from tidemark.sources.topic import valid_events

FIGURES = ("page_views", "visitors", "requests", "blocked_clicks", "login_alerts", "order_timeouts", "unmatched_payments")


def _hour(at: Column) -> Column:
    return F.floor(F.unix_seconds(at) / 3600).alias("hour")


def _hourly(rows: DataFrame, at: str, figure: str) -> DataFrame:
    return rows.groupBy(_hour(F.col(at))).agg(F.count(F.lit(1)).alias(figure))


def operations_summary_of(behavior: DataFrame, log: DataFrame, clicks: DataFrame, logins: DataFrame, orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """``hour_start`` and the ``FIGURES`` of that UTC hour; a figure without rows is 0.

    Each figure follows its own job: page views and their distinct users, parsed web
    requests, clicks over the cap of 100 in 24 hours, bursts of failed logins (by first
    failure), orders unpaid after 15 minutes (by creation) and payments without a
    receipt within 5 seconds. Every figure is counted per hour before they are put
    together, so only a few rows an hour meet. Hours in which nothing happened are left out.
    """
    viewers = valid_events(behavior, behavior="pv", columns=("user_id", "ts")).groupBy(_hour(F.col("ts")), "user_id").agg(F.count(F.lit(1)).alias("n"))
    blocked = capped_compact(clicks).select(F.floor(F.col("ts_s") / 3600).alias("hour"), (F.col("warning") + F.col("dropped")).alias("n"))
    parts = [
        viewers.groupBy("hour").agg(F.sum("n").alias("page_views"), F.count(F.lit(1)).alias("visitors")),
        _hourly(parse_access_log(log), "ts", "requests"),
        blocked.where("n > 0").groupBy("hour").agg(F.sum("n").alias("blocked_clicks")),
        _hourly(login_fail_bursts_of(logins), "first_fail_ts", "login_alerts"),
        _hourly(order_timeouts_of(orders), "create_ts", "order_timeouts"),
        _hourly(unmatched_pays(pays_of(orders), receipts_of(receipts)), "pay_ts", "unmatched_payments"),
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    totals = together.groupBy("hour").agg(*[F.coalesce(F.sum(f), F.lit(0)).alias(f) for f in FIGURES])
    return totals.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), *FIGURES)


def operations_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop's hourly summary, stored as a table and read from it."""
    tables = [read_table(spark, data_dir, t) for t in ("behavior_topic", "access_log", "ad_clicks", "login_events", "order_events", "pay_receipts")]
    return write_table(operations_summary_of(*tables), run_dir(spark, "operations-summary"), "hours")
