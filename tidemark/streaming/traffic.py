"""Streaming traffic jobs over the user-behaviour topic.

Messages are de-duplicated by ``(kafka_partition, kafka_offset)`` within the
watermark: copies are identical, so a copy is either caught or is itself too late
to be counted. Window results are final when the watermark passes the window's
end; rankings and distinct counts of a window are finished in the micro-batch in
which its counts become final (all of them arrive together in append mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.slots import bitmap_slot
from tidemark.operators.ranking import rank_per_window
from tidemark.sources.topic import ARCHIVE_SCHEMA, MESSAGE_KEY, keep_rows, parse_stage
from tidemark.streaming.pane_windows import PaneWindows
from tidemark.streaming.replay import END_EPOCH_S, END_TS, Replay, append_to_parquet, before_end, table_source, with_delay
from tidemark.streaming.sinks import latest_by_key, per_batch, read_batches
from tidemark.streaming.stateful import use_rocksdb

# End-of-input message: a valid page view far in the future, on no real partition.
END_MESSAGE = (-1, -1, None, f"0,0,0,pv,{END_EPOCH_S}")

# The same for streams of invalid messages, which go by the time of arrival.
END_INVALID = (-1, -1, END_TS, None)

WINDOW_COUNT_SCHEMA = "window_start timestamp, window_end timestamp, {key} {type}, {count} bigint"


def topic_source(data_dir: str, max_files: int | None = None):
    return table_source(data_dir, "behavior_topic", ARCHIVE_SCHEMA, END_MESSAGE, max_files)


def stream_valid_events(archive: DataFrame, behavior: str | None, columns, delay: str) -> DataFrame:
    """Valid messages of a streaming archive, once each, with a watermark on ``ts``."""
    parsed = parse_stage(archive.select(*MESSAGE_KEY, "value"))
    ok = F.col("error").isNull()
    keep = ok if behavior is None else ok & (F.col("behavior") == behavior)
    cols = list(dict.fromkeys([*columns, "ts"]))
    kept = keep_rows(parsed, keep, [*MESSAGE_KEY, *cols])
    return with_delay(kept, "ts", delay).dropDuplicatesWithinWatermark(MESSAGE_KEY).drop(*MESSAGE_KEY)


def _replay(spark: SparkSession, name: str, data_dir: str, max_files) -> Replay:
    return Replay(spark, name, {"topic": topic_source(data_dir, max_files)})


def page_views_stream(archive: DataFrame, delay: str = "1 second") -> DataFrame:
    views = stream_valid_events(archive, "pv", ("ts",), delay)
    hourly = views.groupBy(F.window("ts", "1 hour")).agg(F.count(F.lit(1)).alias("pv"))
    return hourly.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "pv")


def stream_page_views(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Hourly page views from the topic as a stream, each hour emitted once when complete."""
    replay = _replay(spark, "stream-page-views", data_dir, max_files)
    out = replay.path("out")
    replay.run_to_end(lambda s: append_to_parquet(page_views_stream(s["topic"]), out, replay.checkpoint))
    return before_end(spark.read.parquet(out))


def hourly_pairs_stream(archive: DataFrame, behavior: str | None, value, delay: str = "1 second") -> DataFrame:
    """(hour, value) pairs of a streaming archive, each emitted once when its hour is final."""
    events = stream_valid_events(archive, behavior, ("user_id", "ts"), delay)
    return events.groupBy(F.window("ts", "1 hour"), value.alias("v")).agg(F.count(F.lit(1)).alias("_n"))


def count_hourly_pairs(batch: DataFrame) -> DataFrame:
    """Distinct values per hour from the final pairs of a micro-batch."""
    uv = batch.groupBy("window").agg(F.count(F.lit(1)).cast("bigint").alias("uv"))
    return uv.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "uv")


def _hourly_distinct(spark, name, data_dir, max_files, behavior, value) -> DataFrame:
    """Distinct values per hour: (hour, value) pairs are final at the hour's end and counted then."""
    replay = _replay(spark, name, data_dir, max_files)

    def start(s):
        pairs = hourly_pairs_stream(s["topic"], behavior, value)
        return per_batch(pairs, replay.base, lambda b, _: {"out": count_hourly_pairs(b)}, replay.checkpoint)

    replay.run_to_end(start)
    return before_end(read_batches(spark, replay.path("out"), "window_start timestamp, window_end timestamp, uv bigint"))


def stream_unique_visitors(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Exact hourly unique visitors from the topic as a stream, each hour emitted once."""
    return _hourly_distinct(spark, "stream-unique-visitors", data_dir, max_files, "pv", F.col("user_id"))


def stream_unique_visitors_bitmap(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Hourly bitmap visitor count over all behaviours as a stream, every hour emitted once."""
    return _hourly_distinct(spark, "stream-uv-bitmap", data_dir, max_files, None, bitmap_slot(F.col("user_id")))


def stream_running_uv(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Current bitmap visitor count of every hour, upserted after each micro-batch.

    Each micro-batch reports the (hour, slot) pairs it touched (update mode). The
    sink appends them to a log partitioned by hour and recounts only the touched
    hours, reading just their partitions, and writes one row per touched hour;
    the table is the latest row of each hour. Counts never decrease, since the
    log only grows.
    """
    replay = _replay(spark, "stream-running-uv", data_dir, max_files)
    pairs_path = replay.path("slots")

    def start(s):
        pairs = hourly_pairs_stream(s["topic"], None, bitmap_slot(F.col("user_id"))).withColumnRenamed("v", "slot")

        def finish(batch, batch_id):
            touched = batch.select(
                F.floor(F.unix_seconds(F.col("window.start")) / 3600).cast("bigint").alias("hour"),
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                "slot",
            )
            # The log holds each (hour, slot) pair at least once; a re-run batch may
            # append a pair again, which a distinct count ignores.
            touched.write.mode("append").partitionBy("hour").parquet(pairs_path)
            hours = [r.hour for r in touched.select("hour").distinct().collect()]  # the hours this batch touched
            logged = batch.sparkSession.read.parquet(pairs_path).where(F.col("hour").isin(hours))
            uv = logged.groupBy("window_start", "window_end").agg(F.count_distinct("slot").cast("bigint").alias("uv"))
            return {"table": uv}

        return per_batch(pairs, replay.base, finish, replay.checkpoint, mode="update", reused=True)

    replay.run_to_end(start)
    table = read_batches(spark, replay.path("table"), "window_start timestamp, window_end timestamp, uv bigint", keep_batch=True)
    return before_end(latest_by_key(table, ["window_start"]))


def stream_hot_items(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Top 3 viewed items per sliding hour from the topic as a stream, each window emitted once."""
    use_rocksdb(spark)  # the keys of messages seen within the delay needn't fit in memory
    replay = _replay(spark, "stream-hot-items", data_dir, max_files)
    windows = PaneWindows(replay.base, ["item_id"], "1 hour", "5 minutes", "1 second", "view_count")

    def start(s):
        views = stream_valid_events(s["topic"], "pv", ("item_id", "ts"), "1 second")
        rank = lambda batch, batch_id: {"out": rank_per_window(windows.final(batch, batch_id), "item_id", "view_count", 3)}
        return per_batch(views, replay.base, rank, replay.checkpoint)

    replay.run_to_end(start)
    return before_end(read_batches(spark, replay.path("out"), "window_end timestamp, rank int, item_id bigint, view_count bigint"))


def invalid_counts_stream(archive: DataFrame, delay: str = "1 second") -> DataFrame:
    """Invalid messages of a streaming archive per hour of arrival and reason."""
    parsed = parse_stage(archive)
    bad = keep_rows(parsed, F.col("error").isNotNull(), [*MESSAGE_KEY, "kafka_ts", "error"])
    once = with_delay(bad, "kafka_ts", delay).dropDuplicatesWithinWatermark(MESSAGE_KEY)
    hourly = once.groupBy(F.window("kafka_ts", "1 hour"), "error").agg(F.count(F.lit(1)).alias("messages"))
    return hourly.select(F.col("window.start").alias("window_start"), "error", "messages")


def stream_invalid_message_counts(spark: SparkSession, data_dir: str, max_files: int | None = None, base: str = "") -> DataFrame:
    """Hourly counts of invalid messages by reason, each hour emitted once it has passed.

    With ``base``, the folder of a run that was stopped, it goes on where that run was.
    """
    source = table_source(data_dir, "behavior_topic", ARCHIVE_SCHEMA, END_INVALID, max_files)
    replay = Replay(spark, "stream-invalid-messages", {"topic": source}, base=base)
    out = replay.path("out")
    replay.run_to_end(lambda s: append_to_parquet(invalid_counts_stream(s["topic"]), out, replay.checkpoint))
    return before_end(spark.read.parquet(out), "window_start")


def ingest_behavior_topic(spark: SparkSession, data_dir: str, max_files: int | None = None, base: str = "") -> DataFrame:
    """Load the topic as a stream into a typed table, quarantining invalid messages.

    No message is dropped in the stream, however far its partition lags behind. The
    table and the quarantine are keyed by partition and offset and read as one row per
    key, so a copy adds nothing, whenever it comes. With ``base``, the folder of an
    earlier run, the load goes on where that run stopped.
    """
    replay = Replay(spark, "ingest-behavior-topic", {"topic": topic_source(data_dir, max_files)._replace_end(None)}, base=base)

    def start(s):
        parsed = parse_stage(s["topic"])

        def finish(batch, _):
            valid = batch.where(F.col("error").isNull()).select(
                *MESSAGE_KEY, "kafka_ts", "user_id", "item_id", "category_id", "behavior", "ts"
            )
            bad = batch.where(F.col("error").isNotNull()).select(*MESSAGE_KEY, "kafka_ts", "value", F.col("error").alias("reason"))
            return {"table": valid, "quarantine": bad}

        return per_batch(parsed, replay.base, finish, replay.checkpoint)

    replay.run(start)
    table = read_batches(
        spark,
        replay.path("table"),
        "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, user_id bigint, item_id bigint, category_id int, behavior string, ts timestamp",
    )
    return table.dropDuplicates(MESSAGE_KEY)


def quarantined_messages(spark: SparkSession, base: str) -> DataFrame:
    """The invalid messages of an ``ingest_behavior_topic`` run in ``base``, each once."""
    schema = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string, reason string"
    return read_batches(spark, f"{base}/quarantine", schema).dropDuplicates(MESSAGE_KEY)
