"""Stored visitor summaries, counts across stretches of time, and click state that goes away."""

from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.operators.distinct import distinct_summary, estimate_distinct, merge_summaries, sketch_distinct
from tidemark.operators.windows import sliding_window_counts
from tidemark.plans import traffic

from .test_streaming import same, write_batches

SIZES = [1, 2, 9, 70, 600, 5000, 9000, 20_000, 60_000]


def test_estimates_of_stored_summaries(spark):
    users = spark.createDataFrame([(n,) for n in SIZES], "w long").selectExpr("w", "explode(sequence(1L, w)) AS i").selectExpr("w", "i * 7919 + w AS user", "i % 3 AS hour")
    hours = distinct_summary(users.union(users.limit(500)), "user", ["w", "hour"])
    got = {r.w: r.uv for r in estimate_distinct(merge_summaries(hours, ["w"]), ["w"]).collect()}
    assert set(got) == set(SIZES) and all(abs(got[n] - n) <= 0.05 * n + (n > 40) for n in SIZES)
    whole = estimate_distinct(distinct_summary(users.repartition(7), "user", ["w"]), ["w"])
    assert {r.w: r.uv for r in whole.collect()} == got  # whatever the partitions and parts
    assert estimate_distinct(hours.limit(0), ["w"]).count() == 0


def test_sketches_of_many_windows_stay_within_five_percent(spark):
    users = spark.range(2000).selectExpr("id AS w", "explode(sequence(id * 100000, id * 100000 + 1999)) AS user")
    assert sketch_distinct(users, "user", windows=["w"]).where("abs(uv - 2000) > 100").count() == 0


def test_rolling_windows_count_each_view_in_a_day(spark):
    at = lambda i, user, hours: (0, i, datetime(2025, 3, 3), f"{user},1,1,pv,{1740960000 + int(hours * 3600)}")
    data = write_batches(spark, "behavior_topic", "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string",
                         [[at(1, 5, 0), at(2, 5, 3), at(3, 6, 23.99), at(4, 7, 24), (0, 5, datetime(2025, 3, 3), "bad")]])
    got = {r.window_start: r.uv for r in traffic.rolling_daily_visitors(spark, data).collect()}
    start = datetime(2025, 3, 3)
    assert len(got) == 24 + 24 and got[start] == 2 and got[start + timedelta(hours=1)] == 3 and got[start + timedelta(hours=4)] == 2
    assert got[start - timedelta(hours=23)] == got[start + timedelta(hours=24)] == 1


def test_few_keys_are_counted_in_stretches(spark):
    rows = spark.range(4000).select((F.col("id") % 2).alias("k"), F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(400_000))).alias("ts"))
    for size, slide in (("1 hour", "5 minutes"), ("50 seconds", "20 seconds"), ("7 hours", "1 hour")):
        count = lambda method: sliding_window_counts(rows, "ts", ["k"], size, slide, method=method)
        same(count("segments"), count("panes"))
