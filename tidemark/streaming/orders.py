"""Streaming order check: success when a create is paid within 15 minutes, timeout
once 15 minutes pass unpaid. Events may arrive up to 5 seconds out of order;
timeouts also go to a table of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming.replay import END_PANDAS_S, Replay, table_source, with_delay
from tidemark.streaming.sinks import per_batch, read_batches
from tidemark.streaming.stateful import OrderStatus, key_group, use_rocksdb

ORDER_SCHEMA = "order_id bigint, event_type string, tx_id string, ts_s bigint"
# End-of-input event, far in the future: neither a create nor a pay.
END_ORDER = (-1, "end", "", END_PANDAS_S)
DELAY = "5 seconds"
RESULT_SCHEMA = "order_id bigint, create_ts timestamp, pay_ts timestamp, status string"


def order_status_stream(orders: DataFrame, delay: str = DELAY) -> DataFrame:
    """Each create's result from a stream of order events: ``order_id, create_s, pay_s, status``."""
    use_rocksdb(orders.sparkSession)
    events = with_delay(orders.select("order_id", "event_type", "ts_s", F.timestamp_seconds("ts_s").alias("ts")), "ts", delay)
    return events.withColumn("key_group", key_group("order_id")).groupBy("key_group").transformWithStateInPandas(
        OrderStatus(), "order_id bigint, create_s bigint, pay_s bigint, status string", "append", "EventTime"
    )


def stream_order_status(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Each create's result, emitted once: success with its pay, or timeout."""
    use_rocksdb(spark)
    replay = Replay(spark, "stream-order-status", {"orders": table_source(data_dir, "order_events", ORDER_SCHEMA, END_ORDER, max_files)})

    def start(s):
        decided = order_status_stream(s["orders"])

        def finish(b, _):
            rows = b.select(
                "order_id", F.timestamp_seconds("create_s").alias("create_ts"), F.timestamp_seconds("pay_s").alias("pay_ts"), "status"
            )
            timeouts = rows.where(F.col("status") == "timeout").select(
                "order_id", "create_ts", (F.col("create_ts") + F.expr("INTERVAL 15 MINUTES")).alias("deadline_ts")
            )
            return {"out": rows, "timeouts": timeouts}

        return per_batch(decided, replay.base, finish, replay.checkpoint)

    replay.run_to_end(start)
    return read_batches(spark, replay.path("out"), RESULT_SCHEMA)
