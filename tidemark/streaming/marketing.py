"""Streaming marketing counts per behaviour and channel in sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.marketing import marketing_events
from tidemark.streaming.pane_windows import PaneWindows
from tidemark.streaming.replay import END_EPOCH_S, Replay, before_end, table_source
from tidemark.streaming.sinks import per_batch, read_batches

MARKETING_SCHEMA = "user_id string, behavior string, channel string, ts_ms bigint"
# End-of-input event: a behaviour no job excludes, far in the future.
END_EVENT = ("_end", "_end", "_end", END_EPOCH_S * 1000)


def stream_channel_counts(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Marketing events per behaviour and channel in sliding hours, each window emitted once."""
    replay = Replay(spark, "stream-channel-counts", {"events": table_source(data_dir, "app_marketing", MARKETING_SCHEMA, END_EVENT, max_files)})
    windows = PaneWindows(replay.base, ["behavior", "channel"], "1 hour", "10 seconds", "1 second", "event_count")
    count = lambda batch, batch_id: {"out": windows.final(batch, batch_id)}
    replay.run_to_end(lambda s: per_batch(marketing_events(s["events"]), replay.base, count, replay.checkpoint))
    schema = "window_start timestamp, window_end timestamp, behavior string, channel string, event_count bigint"
    return before_end(read_batches(spark, replay.path("out"), schema))
