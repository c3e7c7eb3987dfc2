"""Order payment checks.

Event types are trimmed with case kept; only ``create`` and ``pay`` matter. Per
order, events are ordered by ``ts_s`` with creates before pays in the same
second. Each create's pay is the first pay after it: ``success`` when it comes
less than 15 minutes after the create, otherwise ``timeout``. Pays without an
earlier create give nothing, and several creates may share one pay.

The first later pay is a forward as-of lookup: a running minimum of pay times
over the frame from each row to the end of its order. Events are compacted to
one row per (order, second) first, so even an order with very many events costs
one row per distinct second; creates are expanded back at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.fields import empty_to_null
from tidemark.operators.expand import expand_counts
from tidemark.operators.joins import earliest_within
from tidemark.session import read_table

ORDER_TABLE = "order_events"
RECEIPT_TABLE = "pay_receipts"
TIMEOUT_SECONDS = 900


def order_status_compact(raw: DataFrame, timeout: int = TIMEOUT_SECONDS) -> DataFrame:
    """Per (order, second) holding creates: ``order_id, ts_s, creates, pay_s, pay_tx, status``."""
    kind = F.trim("event_type")
    events = raw.select("order_id", "ts_s", kind.alias("kind"), empty_to_null(F.trim("tx_id")).alias("tx"))
    events = events.where(F.col("kind").isin("create", "pay"))
    per_second = events.groupBy("order_id", "ts_s").agg(
        F.sum(F.when(F.col("kind") == "create", 1).otherwise(0)).cast("bigint").alias("creates"),
        F.max(F.col("kind") == "pay").alias("has_pay"),
        # Two pays in one second: the smallest transaction id stands for them.
        F.min(F.when(F.col("kind") == "pay", F.col("tx"))).alias("pay_tx"),
    )
    # From the last second backwards, the pay seen last is the next one in time.
    backwards = Window.partitionBy("order_id").orderBy(F.desc("ts_s")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_pay = F.last(F.when(F.col("has_pay"), F.struct("ts_s", "pay_tx")), ignorenulls=True).over(backwards)
    looked = per_second.withColumn("_pay", first_pay).where(F.col("creates") > 0)
    in_time = F.col("_pay.ts_s") < F.col("ts_s") + timeout
    return looked.select(
        "order_id",
        "ts_s",
        "creates",
        F.when(in_time, F.col("_pay.ts_s")).alias("pay_s"),
        F.when(in_time, F.col("_pay.pay_tx")).alias("pay_tx"),
        F.when(in_time, "success").otherwise("timeout").alias("status"),
    )


def order_payment_status_of(raw: DataFrame, timeout: int = TIMEOUT_SECONDS) -> DataFrame:
    """``order_id, create_ts, pay_ts, status`` per create."""
    c = order_status_compact(raw, timeout)
    rows = c.select(
        "order_id",
        F.timestamp_seconds("ts_s").alias("create_ts"),
        F.timestamp_seconds("pay_s").alias("pay_ts"),
        "status",
        "creates",
    )
    return expand_counts(rows, "creates")


def order_timeouts_of(raw: DataFrame, timeout: int = TIMEOUT_SECONDS) -> DataFrame:
    """``order_id, create_ts, deadline_ts`` per create not paid in time."""
    c = order_status_compact(raw, timeout).where(F.col("status") == "timeout")
    rows = c.select(
        "order_id",
        F.timestamp_seconds("ts_s").alias("create_ts"),
        F.timestamp_seconds(F.col("ts_s") + timeout).alias("deadline_ts"),
        "creates",
    )
    return expand_counts(rows, "creates")


def order_lifecycle_of(raw: DataFrame, receipts: DataFrame, timeout: int = TIMEOUT_SECONDS, tolerance: int = 5) -> DataFrame:
    """Per create: status, the pay and its transaction, and the earliest receipt within ``tolerance``."""
    c = order_status_compact(raw, timeout)
    rec = receipts.select(F.trim("tx_id").alias("tx"), F.col("ts_s").alias("r_s"))
    paid = c.where(F.col("pay_tx").isNotNull()).select("order_id", "ts_s", "pay_s", "pay_tx").distinct()
    found = earliest_within(paid, rec, "pay_tx", "tx", "pay_s", "r_s", tolerance, "receipt_s")
    joined = c.join(found.hint("shuffle_merge"), ["order_id", "ts_s", "pay_s", "pay_tx"], "left")
    rows = joined.select(
        "order_id",
        F.timestamp_seconds("ts_s").alias("create_ts"),
        "status",
        F.timestamp_seconds("pay_s").alias("pay_ts"),
        F.col("pay_tx").alias("tx_id"),
        F.timestamp_seconds("receipt_s").alias("receipt_ts"),
        F.col("receipt_s").isNotNull().alias("reconciled"),
        "creates",
    )
    return expand_counts(rows, "creates")


def order_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each created order: paid within 15 minutes (success) or not (timeout)."""
    return order_payment_status_of(read_table(spark, data_dir, ORDER_TABLE))


def order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Created orders not paid within 15 minutes, with their deadline."""
    return order_timeouts_of(read_table(spark, data_dir, ORDER_TABLE))


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per created order: paid in time or not, and whether the pay has a receipt within 5 seconds."""
    return order_lifecycle_of(read_table(spark, data_dir, ORDER_TABLE), read_table(spark, data_dir, RECEIPT_TABLE))
