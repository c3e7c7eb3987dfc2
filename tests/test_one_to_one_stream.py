"""Streaming one-to-one reconciliation: over micro-batches, at odd rows and across a stop."""

import os
import random

from tidemark.plans import payments
from tidemark.session import run_dir
from tidemark.streaming import payments as stream_payments

from .test_streaming import ORDERS, RECEIPTS, same, write_batches

BASE = 1740960000


def _folder(spark, pays, receipts, batches):
    """Both tables with one file per micro-batch; every file lies wholly after the one before it."""
    cut = lambda rows: [[r for r in rows if lo <= r[-1] < hi] for lo, hi in zip(batches, [*batches[1:], 1 << 40])]
    root = write_batches(spark, "order_events", ORDERS, cut(pays))
    other = write_batches(spark, "pay_receipts", RECEIPTS, cut(receipts))
    os.rename(os.path.join(other, "pay_receipts.parquet"), os.path.join(root, "pay_receipts.parquet"))
    return root


def _rows(seed=4):
    rng = random.Random(seed)
    pays = [(rng.choice([None, 9, 10, 11]), "pay", f" t{i % 9} ", BASE + rng.randint(0, 90)) for i in range(120)]
    receipts = [(f"t{rng.randint(0, 9)}", rng.choice([None, "card", "Card", "wallet"]), BASE + rng.randint(0, 90)) for _ in range(120)]
    return pays + pays[:5], receipts + receipts[:5]


def test_equals_the_batch_result_over_micro_batches(spark):
    pays, receipts = _rows()
    data = _folder(spark, pays, receipts, [0, BASE + 30, BASE + 60])
    got = stream_payments.stream_reconcile_one_to_one(spark, data, max_files=1)
    same(got, payments.reconcile_one_to_one(spark, data))


def test_goes_on_after_a_stop(spark):
    pays, receipts = _rows(5)
    data = _folder(spark, pays, receipts, [0])
    early = _folder(spark, [p for p in pays if p[-1] < BASE + 45], [r for r in receipts if r[-1] < BASE + 45], [0])
    late = _folder(spark, [p for p in pays if p[-1] >= BASE + 45], [r for r in receipts if r[-1] >= BASE + 45], [0])
    base = run_dir(spark, "test-one-to-one")
    first = stream_payments.stream_reconcile_one_to_one(spark, early, base=base, ended=False)
    open_rows = payments.reconcile_one_to_one(spark, early).count() - first.count()
    assert open_rows > 0  # pending rows wait for the next run
    for table in ("order_events", "pay_receipts"):
        for name in os.listdir(f"{late}/{table}.parquet"):
            if name.endswith(".parquet") and not name.startswith("."):
                os.rename(f"{late}/{table}.parquet/{name}", f"{early}/{table}.parquet/late-{name}")
    same(stream_payments.stream_reconcile_one_to_one(spark, early, base=base), payments.reconcile_one_to_one(spark, data))
