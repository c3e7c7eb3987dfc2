"""One current profile per user, updated as behaviour messages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.topic import MESSAGE_KEY, keep_rows, parse_stage
from tidemark.streaming.merged_table import MergedTable
from tidemark.streaming.replay import Replay
from tidemark.streaming.sinks import per_batch
from tidemark.streaming.traffic import topic_source

COUNTED = {"views": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}
PROFILE_SCHEMA = (
    "user_id bigint, first_seen timestamp, last_seen timestamp, views bigint, carts bigint, favs bigint, buys bigint, "
    "last_view struct<ts: timestamp, item_id: bigint>"
)


def merge_profiles(parts: DataFrame) -> DataFrame:
    """One profile per user from those of parts of their messages, in any order."""
    return parts.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        *(F.sum(c).alias(c) for c in COUNTED), F.max("last_view").alias("last_view"),
    )


def message_profiles(events: DataFrame) -> DataFrame:
    """Each message as the profile of a user who sent nothing else."""
    counts = [(F.col("behavior") == behavior).cast("bigint").alias(c) for c, behavior in COUNTED.items()]
    view = F.when(F.col("behavior") == "pv", F.struct("ts", "item_id"))
    return events.select("user_id", F.col("ts").alias("first_seen"), F.col("ts").alias("last_seen"), *counts, view.alias("last_view"))


def stream_user_profiles(
    spark: SparkSession, data_dir: str, max_files: int | None = None, base: str = "", trigger: dict | None = None, every: int = 10
) -> DataFrame:
    """The profile table after the available messages: when each user was seen, what they did, their last viewed item.

    No message is too late to count, and copies count once whenever they come, so the
    query keeps the partition and offset of every valid message as its state. A run with the
    ``base`` folder of an earlier one goes on where that stopped. The table is compacted
    after ``every`` micro-batches.
    """
    replay = Replay(spark, "stream-user-profiles", {"topic": topic_source(data_dir, max_files)._replace_end(None)}, base=base)
    table = MergedTable(spark, replay.path("profiles"), PROFILE_SCHEMA, merge_profiles, every)

    def start(s):
        parsed = parse_stage(s["topic"].select(*MESSAGE_KEY, "value"))
        valid = keep_rows(parsed, F.col("error").isNull(), [*MESSAGE_KEY, "user_id", "item_id", "behavior", "ts"]).dropDuplicates(MESSAGE_KEY)

        def finish(batch, batch_id):
            table.add(message_profiles(batch), batch_id)
            return {}

        return per_batch(valid, replay.base, finish, replay.checkpoint, trigger=trigger)

    replay.run(start)
    return table.read().select("user_id", "first_seen", "last_seen", *COUNTED, F.col("last_view.item_id").alias("last_item"))
