"""Payment reconciliation: order pays against payment-provider receipts.

Pays are order events whose trimmed type is ``pay`` with a non-empty trimmed
transaction id; receipts are all receipt rows. Transaction ids are compared
after trimming, case kept, and repeated rows count separately.

* reconcile: a pay and a receipt match when their ids are equal and their times
  at most 5 seconds apart; every matching pair is reported, and every row with
  no match is reported as unmatched on its side
* reconcile by id: the same on transaction id alone
* one to one: per id, rows in time order (pays first in a second), at most one
  row pending; a row matches the pending row of the other side within 5 seconds
* match payments: every pay and receipt of one id at most 30 seconds apart
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import read_table

ORDER_TABLE = "order_events"
RECEIPT_TABLE = "pay_receipts"
TOLERANCE = 5
MATCH_WINDOW = 30
#: Seconds of one id that are compared in one task, or more if rows further apart can match.
STRETCH = 3600

RESULT_COLUMNS = ["tx_id", "order_id", "pay_ts", "pay_channel", "receipt_ts", "status"]


def pays_of(orders: DataFrame) -> DataFrame:
    """``tx_id, order_id, pay_s`` of the pay events that carry a transaction id."""
    tx = F.trim("tx_id")
    return orders.where((F.trim("event_type") == "pay") & tx.isNotNull() & (tx != "")).select(
        tx.alias("tx_id"), "order_id", F.col("ts_s").alias("pay_s")
    )


def receipts_of(receipts: DataFrame) -> DataFrame:
    """``tx_id, pay_channel, receipt_s`` with the id trimmed."""
    return receipts.select(F.trim("tx_id").alias("tx_id"), "pay_channel", F.col("ts_s").alias("receipt_s"))


def _shuffled(df: DataFrame) -> DataFrame:
    """Both sides of a payment join grow with the data, so neither is broadcast."""
    return df.hint("shuffle_merge")


def _beside(pays: DataFrame, receipts: DataFrame, seconds: int) -> DataFrame:
    """Every pay with its receipts at most ``seconds`` away, and every receipt without a pay.

    Both sides are shuffled once, together, by transaction id and stretch of time. A row
    close to the end of a stretch is also shown to the next one, so an id with many rows
    is spread over tasks. The rows of one id and second are put together before they are
    compared with the seconds around, so that an id with very many rows costs memory in
    proportion to them. Columns: ``tx_id, side`` (0: pay), ``t, order_id, pay_channel`` and
    ``near`` (a pay's receipts, null for a receipt).
    """
    rows = pays.select("tx_id", F.lit(0).alias("side"), F.col("pay_s").alias("t"), "order_id", F.lit(None).cast("string").alias("pay_channel"))
    rows = rows.unionByName(receipts.select("tx_id", F.lit(1).alias("side"), F.col("receipt_s").alias("t"), F.lit(None).cast("bigint").alias("order_id"), "pay_channel"))
    stretch = lambda shift: F.floor((F.col("t") + shift) / max(STRETCH, seconds))
    rows = rows.withColumn("stretch", F.explode(F.array_distinct(F.array(stretch(0), stretch(-seconds), stretch(seconds)))))
    row = F.struct("side", "order_id", "pay_channel")
    each = rows.repartition("tx_id", "stretch").groupBy("tx_id", "stretch", "t").agg(
        F.collect_list(F.when(F.col("side") == 0, row)).alias("pays"), F.collect_list(F.when(F.col("side") == 1, row)).alias("receipts")
    )
    around = Window.partitionBy("tx_id", "stretch").orderBy("t").rangeBetween(-seconds, seconds)
    paid, own = F.max(F.size("pays")).over(around) > 0, F.size("pays") > 0
    found = F.collect_list(F.when(F.size("receipts") > 0, F.struct("t", "receipts"))).over(around)
    compared = each.select("*", paid.alias("paid"), found.alias("found")).where(F.col("stretch") == stretch(0))
    near = F.flatten(F.transform("found", lambda s: F.transform(s["receipts"], lambda r: F.named_struct(F.lit("pay_channel"), r["pay_channel"], F.lit("receipt_s"), s["t"]))))
    kept = F.when(F.col("paid"), F.col("pays")).otherwise(F.col("receipts"))
    # The lists are made before the rows are parted again, or each row would carry those it was compared with.
    parted = compared.select("tx_id", "t", F.when(own, near).alias("near"), kept.alias("rows")).select("tx_id", "t", "near", F.explode("rows").alias("row"))
    return parted.select("tx_id", "row.side", "t", "row.order_id", "row.pay_channel", "near")


def reconcile(pays: DataFrame, receipts: DataFrame, tolerance: int | None = TOLERANCE) -> DataFrame:
    """Matched pairs and unmatched rows of both sides, with ``status``.

    Without a ``tolerance``, every pay of an id matches every receipt of it.
    """
    if tolerance is None:
        return _reconcile_ids(pays, receipts)
    rows = _beside(pays, receipts, tolerance)
    rows = rows.select("tx_id", "side", "t", "order_id", "pay_channel", F.explode_outer("near").alias("receipt"))
    pay = F.col("side") == 0
    return rows.select(
        "tx_id",
        "order_id",
        F.timestamp_seconds(F.when(pay, F.col("t"))).alias("pay_ts"),
        F.when(pay, F.col("receipt.pay_channel")).otherwise(F.col("pay_channel")).alias("pay_channel"),
        F.timestamp_seconds(F.when(pay, F.col("receipt.receipt_s")).otherwise(F.col("t"))).alias("receipt_ts"),
        F.when(~pay, "unmatched_receipt").when(F.col("receipt").isNull(), "unmatched_pay").otherwise("matched").alias("status"),
    )


def _reconcile_ids(pays: DataFrame, receipts: DataFrame) -> DataFrame:
    """All pairs of one id and the rows of each side whose id the other lacks.

    Written as an inner and two anti joins: adaptive execution can split an id with many
    rows in each of them, which it cannot in a full outer join.
    """
    p, r = pays.alias("p"), _shuffled(receipts).alias("r")
    matched = p.join(r, "tx_id").select(
        "tx_id", "order_id", F.timestamp_seconds("pay_s").alias("pay_ts"), "pay_channel", F.timestamp_seconds("receipt_s").alias("receipt_ts"), F.lit("matched").alias("status")
    )
    lone_pays = p.join(_shuffled(receipts.select("tx_id").distinct()), "tx_id", "left_anti").select(
        "tx_id", "order_id", F.timestamp_seconds("pay_s").alias("pay_ts"), F.lit("unmatched_pay").alias("status")
    )
    lone_receipts = receipts.join(_shuffled(pays.select("tx_id").distinct()), "tx_id", "left_anti").select(
        "tx_id", "pay_channel", F.timestamp_seconds("receipt_s").alias("receipt_ts"), F.lit("unmatched_receipt").alias("status")
    )
    return matched.unionByName(lone_pays, allowMissingColumns=True).unionByName(lone_receipts, allowMissingColumns=True)


def unmatched_pays(pays: DataFrame, receipts: DataFrame, tolerance: int = TOLERANCE) -> DataFrame:
    left = _beside(pays, receipts, tolerance).where((F.col("side") == 0) & (F.size("near") == 0))
    return left.select("tx_id", "order_id", F.timestamp_seconds("t").alias("pay_ts"))


def unmatched_receipts_of(pays: DataFrame, receipts: DataFrame, tolerance: int = TOLERANCE) -> DataFrame:
    left = _beside(pays, receipts, tolerance).where(F.col("side") == 1)
    return left.select("tx_id", "pay_channel", F.timestamp_seconds("t").alias("receipt_ts"))


def match_within(pays: DataFrame, receipts: DataFrame, window: int = MATCH_WINDOW) -> DataFrame:
    """Every pay/receipt pair of one id with the receipt within ``window`` seconds either side."""
    pairs = _beside(pays, receipts, window).where("side = 0").select("tx_id", "order_id", "t", F.explode("near").alias("receipt"))
    return pairs.select(
        "tx_id", "order_id", F.timestamp_seconds("t").alias("pay_ts"), "receipt.pay_channel", F.timestamp_seconds("receipt.receipt_s").alias("receipt_ts")
    )


def reconcile_one_to_one_of(pays: DataFrame, receipts: DataFrame, tolerance: int = TOLERANCE) -> DataFrame:
    """One-to-one reconciliation per transaction id.

    With at most one pending row at any time, a row matches exactly when the
    previous row of its id is of the other side, at most ``tolerance`` seconds
    older, and still pending - that is, not itself matched with the row before.
    So within each run of consecutive "could match the previous row" rows, the
    1st, 3rd, 5th... match; this is computed with window functions per id.
    Unmatched rows are those neither matching the previous row nor matched by
    the next.
    """
    rows = pays.select(
        "tx_id", F.lit(0).alias("side"), F.col("pay_s").alias("t"), "order_id", F.lit(None).cast("string").alias("pay_channel")
    ).unionByName(
        receipts.select(
            "tx_id", F.lit(1).alias("side"), F.col("receipt_s").alias("t"), F.lit(None).cast("bigint").alias("order_id"), "pay_channel"
        )
    )
    # Rows are numbered once; equal rows keep their places in all later windows.
    in_time = Window.partitionBy("tx_id").orderBy("t", "side", F.col("order_id").asc_nulls_first(), F.col("pay_channel").asc_nulls_first())
    rows = rows.withColumn("n", F.row_number().over(in_time))
    w = Window.partitionBy("tx_id").orderBy("n")
    prev = {c: F.lag(c).over(w) for c in ("side", "t", "order_id", "pay_channel")}
    chained = rows.select(
        "*",
        *(v.alias(f"prev_{c}") for c, v in prev.items()),
    ).withColumn(
        "can", F.coalesce((F.col("prev_side") != F.col("side")) & (F.col("t") - F.col("prev_t") <= tolerance), F.lit(False))
    )
    chained = chained.withColumn(
        "run", F.sum(F.when(F.col("can"), 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    run_w = Window.partitionBy("tx_id", "run").orderBy("n")
    marked = chained.withColumn("m", F.col("can") & (F.pmod(F.row_number().over(run_w) - 1, F.lit(2)) == 1))
    marked = marked.withColumn("next_m", F.coalesce(F.lead("m").over(w), F.lit(False)))

    matched = marked.where("m").select(
        "tx_id",
        F.when(F.col("side") == 0, F.col("order_id")).otherwise(F.col("prev_order_id")).alias("order_id"),
        F.timestamp_seconds(F.when(F.col("side") == 0, F.col("t")).otherwise(F.col("prev_t"))).alias("pay_ts"),
        F.when(F.col("side") == 1, F.col("pay_channel")).otherwise(F.col("prev_pay_channel")).alias("pay_channel"),
        F.timestamp_seconds(F.when(F.col("side") == 1, F.col("t")).otherwise(F.col("prev_t"))).alias("receipt_ts"),
        F.lit("matched").alias("status"),
    )
    alone = marked.where(~F.col("m") & ~F.col("next_m")).select(
        "tx_id",
        "order_id",
        F.timestamp_seconds(F.when(F.col("side") == 0, F.col("t"))).alias("pay_ts"),
        "pay_channel",
        F.timestamp_seconds(F.when(F.col("side") == 1, F.col("t"))).alias("receipt_ts"),
        F.when(F.col("side") == 0, "unmatched_pay").otherwise("unmatched_receipt").alias("status"),
    )
    return matched.unionByName(alone)


def _sides(spark: SparkSession, data_dir: str):
    return pays_of(read_table(spark, data_dir, ORDER_TABLE)), receipts_of(read_table(spark, data_dir, RECEIPT_TABLE))


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pays and receipts matched by transaction id within 5 seconds, with the leftovers of both sides."""
    return reconcile(*_sides(spark, data_dir), tolerance=TOLERANCE)


def reconcile_by_tx_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pays and receipts matched by transaction id alone, whatever the time between them."""
    return reconcile(*_sides(spark, data_dir), tolerance=None)


def reconcile_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pays and receipts matched one to one per transaction id within 5 seconds."""
    return reconcile_one_to_one_of(*_sides(spark, data_dir))


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pays without a receipt of the same id within 5 seconds."""
    return unmatched_pays(*_sides(spark, data_dir))


def unmatched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts without a pay of the same id within 5 seconds."""
    return unmatched_receipts_of(*_sides(spark, data_dir))


def match_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pay joined with every receipt of its id within 30 seconds either side."""
    return match_within(*_sides(spark, data_dir))
