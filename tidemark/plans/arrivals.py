"""How late messages of the user-behaviour topic arrive.

A streaming job waits a fixed delay for late messages. This report says, per hour of
arrival, how many messages a delay would have lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.running import highest_before
from tidemark.session import read_table
from tidemark.sources.topic import valid_events

#: Seconds that the streaming hot-item job waits for late messages.
DELAY_S = 1


def arrival_disorder_of(archive: DataFrame, delay_s: int = DELAY_S) -> DataFrame:
    """``hour_start, messages, late_messages, p99_lag_s, max_lag_s`` per hour of arrival.

    A message's lag is how far its event time is behind the newest event time that
    arrived before it, in any partition. Lags are counted per hour and value, so the
    exact percentile needs no sorted list of messages.
    """
    arrived = valid_events(archive, columns=("kafka_ts", "epoch_s")).select(F.unix_micros("kafka_ts").alias("at"), "epoch_s")
    behind = F.greatest(F.coalesce(F.col("newest") - F.col("epoch_s"), F.lit(0)), F.lit(0))
    lags = highest_before(arrived, "at", "epoch_s", "newest").select(F.floor(F.col("at") / 3_600_000_000).alias("hour"), behind.alias("lag"))
    counted = lags.groupBy("hour", "lag").agg(F.count(F.lit(1)).alias("n"))
    of_hour = Window.partitionBy("hour")
    reached = F.sum("n").over(of_hour.orderBy("lag")) * 100 >= F.sum("n").over(of_hour) * 99
    return counted.withColumn("reached", reached).groupBy("hour").agg(
        F.sum("n").alias("messages"),
        F.coalesce(F.sum(F.when(F.col("lag") > delay_s, F.col("n"))), F.lit(0)).alias("late_messages"),
        F.min(F.when(F.col("reached"), F.col("lag"))).alias("p99_lag_s"),
        F.max("lag").alias("max_lag_s"),
    ).select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "messages", "late_messages", "p99_lag_s", "max_lag_s")


def arrival_disorder_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far messages arrive behind the newest event time, per hour of arrival."""
    return arrival_disorder_of(read_table(spark, data_dir, "behavior_topic"))
