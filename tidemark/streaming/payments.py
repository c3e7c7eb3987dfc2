"""Streaming payment matching: pays and receipts as two streams.

Both sides carry a watermark; the join condition bounds how far apart matching
rows can be, so Spark drops each side's state once no match can still come. The
outer join reports a row as unmatched only then.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.payments import MATCH_WINDOW, TOLERANCE, pays_of, receipts_of
from tidemark.streaming.replay import END_EPOCH_S, END_PANDAS_S, Replay, table_source, with_delay
from tidemark.streaming.sinks import per_batch, read_batches
from tidemark.streaming.stateful import OneToOne, key_group, use_rocksdb

ORDER_SCHEMA = "order_id bigint, event_type string, tx_id string, ts_s bigint"
RECEIPT_SCHEMA = "tx_id string, pay_channel string, ts_s bigint"
# End-of-input rows: a pay and a receipt of an id no real payment has, far in the future.
END_PAY = (-1, "pay", "_end", END_EPOCH_S)
END_RECEIPT = ("_end", "_end", END_EPOCH_S)
DELAY = "1 second"

STATUSES = ("matched", "unmatched_pay", "unmatched_receipt")
RESULT_SCHEMA = "tx_id string, order_id bigint, pay_ts timestamp, pay_channel string, receipt_ts timestamp, status string"


def _sides(streams: dict[str, DataFrame]):
    pays = pays_of(streams["orders"]).select("tx_id", "order_id", F.timestamp_seconds("pay_s").alias("pay_ts"))
    receipts = receipts_of(streams["receipts"]).select("tx_id", "pay_channel", F.timestamp_seconds("receipt_s").alias("receipt_ts"))
    return with_delay(pays, "pay_ts", DELAY).alias("p"), with_delay(receipts, "receipt_ts", DELAY).alias("r")


def _condition(p: DataFrame, r: DataFrame, seconds: int):
    return (p["tx_id"] == r["tx_id"]) & (
        r["receipt_ts"].between(p["pay_ts"] - F.expr(f"INTERVAL {seconds} SECONDS"), p["pay_ts"] + F.expr(f"INTERVAL {seconds} SECONDS"))
    )


def matched_payments_stream(orders: DataFrame, receipts: DataFrame, window: int = MATCH_WINDOW) -> DataFrame:
    """Pay and receipt pairs of one id within ``window`` seconds, from two streams."""
    p, r = _sides({"orders": orders, "receipts": receipts})
    return p.join(r, _condition(p, r, window), "inner").select(
        F.col("p.tx_id").alias("tx_id"), "order_id", "pay_ts", "pay_channel", "receipt_ts"
    )


def reconcile_stream(orders: DataFrame, receipts: DataFrame, tolerance: int = TOLERANCE) -> DataFrame:
    """Matched pairs and, once final, unmatched rows of two streams, with ``status``."""
    p, r = _sides({"orders": orders, "receipts": receipts})
    j = p.join(r, _condition(p, r, tolerance), "full_outer")
    status = (
        F.when(F.col("p.tx_id").isNull(), "unmatched_receipt").when(F.col("r.tx_id").isNull(), "unmatched_pay").otherwise("matched")
    )
    return j.select(
        F.coalesce(F.col("p.tx_id"), F.col("r.tx_id")).alias("tx_id"), "order_id", "pay_ts", "pay_channel", "receipt_ts", status.alias("status")
    )


def reconcile_one_to_one_stream(orders: DataFrame, receipts: DataFrame, tolerance: int = TOLERANCE, delay: str = DELAY) -> DataFrame:
    """Pays and receipts of two streams matched one to one per transaction id, with ``status``.

    Rows may come up to ``delay`` out of order within their stream; later ones are left
    out. The slower of the two streams sets the pace. See
    :class:`tidemark.streaming.stateful.OneToOne`.
    """
    use_rocksdb(orders.sparkSession)
    pays = pays_of(orders).select("tx_id", F.lit(0).cast("long").alias("side"), F.col("order_id").cast("string").alias("detail"), F.col("pay_s").alias("ts_s"))
    paid = receipts_of(receipts).select("tx_id", F.lit(1).cast("long").alias("side"), F.col("pay_channel").alias("detail"), F.col("receipt_s").alias("ts_s"))
    timed = [with_delay(side.withColumn("ts", F.timestamp_seconds("ts_s")), "ts", delay) for side in (pays, paid)]
    found = timed[0].union(timed[1]).withColumn("key_group", key_group("tx_id")).groupBy("key_group").transformWithStateInPandas(
        OneToOne(tolerance), "tx_id string, order_id string, pay_s bigint, pay_channel string, receipt_s bigint", "append", "EventTime"
    )
    status = F.when(F.col("pay_s").isNull(), "unmatched_receipt").when(F.col("receipt_s").isNull(), "unmatched_pay").otherwise("matched")
    return found.select(
        "tx_id", F.col("order_id").cast("bigint").alias("order_id"), F.timestamp_seconds("pay_s").alias("pay_ts"),
        "pay_channel", F.timestamp_seconds("receipt_s").alias("receipt_ts"), status.alias("status"),
    )


def _replay(spark, name, data_dir, max_files, base: str = "", end_s: int = END_EPOCH_S) -> Replay:
    end_pay, end_receipt = (*END_PAY[:-1], end_s), (*END_RECEIPT[:-1], end_s)
    return Replay(
        spark,
        name,
        {
            "orders": table_source(data_dir, "order_events", ORDER_SCHEMA, end_pay, max_files),
            "receipts": table_source(data_dir, "pay_receipts", RECEIPT_SCHEMA, end_receipt, max_files),
        },
        base=base,
    )


def _not_end(df: DataFrame, end_s: int = END_EPOCH_S) -> DataFrame:
    return df.where(F.unix_seconds(F.coalesce("pay_ts", "receipt_ts")) != end_s)


def stream_match_payments(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Interval join of pay and receipt streams: same id, within 30 seconds either side."""
    replay = _replay(spark, "stream-match-payments", data_dir, max_files)

    def start(s):
        j = matched_payments_stream(s["orders"], s["receipts"])
        return per_batch(j, replay.base, lambda b, _: {"out": b}, replay.checkpoint)

    replay.run_to_end(start)
    return _not_end(read_batches(spark, replay.path("out"), "tx_id string, order_id bigint, pay_ts timestamp, pay_channel string, receipt_ts timestamp"))


def _by_status(rows: DataFrame, _batch_id: int) -> dict[str, DataFrame]:
    return {st: rows.where(F.col("status") == st) for st in STATUSES}


def _read_statuses(spark: SparkSession, replay: Replay) -> DataFrame:
    return reduce(DataFrame.unionByName, (read_batches(spark, replay.path(st), RESULT_SCHEMA) for st in STATUSES))


def stream_reconcile(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Full outer interval join of the two streams: matched pairs, then leftovers once final.

    Matched pairs, unmatched pays and unmatched receipts are written to three tables.
    """
    replay = _replay(spark, "stream-reconcile", data_dir, max_files)

    def start(s):
        return per_batch(reconcile_stream(s["orders"], s["receipts"]), replay.base, _by_status, replay.checkpoint)

    replay.run_to_end(start)
    return _not_end(_read_statuses(spark, replay))


def stream_reconcile_one_to_one(
    spark: SparkSession, data_dir: str, max_files: int | None = None, base: str = "", trigger: dict | None = None, delay: str = DELAY, ended: bool = True
) -> DataFrame:
    """Pays and receipts as two streams, matched one to one within 5 seconds.

    Matched pairs go to one table, unmatched pays and unmatched receipts to two others, each
    row once its time has passed. ``base`` is the folder of the checkpoint and the tables: a
    run in the folder of one that was stopped goes on from there. With ``ended=False`` rows
    that still wait for a match are left for such a run. ``trigger`` holds the arguments of
    Spark's ``trigger``.
    """
    use_rocksdb(spark)
    replay = _replay(spark, "stream-one-to-one", data_dir, max_files, base, END_PANDAS_S)

    def start(s):
        rows = reconcile_one_to_one_stream(s["orders"], s["receipts"], delay=delay)
        return per_batch(rows, replay.base, _by_status, replay.checkpoint, trigger=trigger)

    replay.run_to_end(start, ended)
    return _not_end(_read_statuses(spark, replay), END_PANDAS_S)
