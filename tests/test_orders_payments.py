import random

import pytest

from tidemark.plans.orders import order_lifecycle_of, order_payment_status_of, order_timeouts_of
from tidemark.plans.payments import match_within, pays_of, receipts_of, reconcile, reconcile_one_to_one_of

ORDER_SCHEMA = "order_id bigint, event_type string, tx_id string, ts_s bigint"
RECEIPT_SCHEMA = "tx_id string, pay_channel string, ts_s bigint"


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def _secs(ts):
    return None if ts is None else int(ts.timestamp())


@pytest.mark.parametrize(
    "events,expected",
    [
        ([("create", 0), ("pay", 899)], [("success", 899)]),
        ([("create", 0), ("pay", 900)], [("timeout", None)]),
        ([("create", 0)], [("timeout", None)]),
        ([("pay", 0)], []),
        ([("create", 0), ("pay", 0)], [("success", 0)]),
        ([("create", 0), ("cancel", 5), ("pay", 10), ("pay", 20)], [("success", 10)]),
        ([("create", 0), ("create", 5), ("pay", 10)], [("success", 10), ("success", 10)]),
        ([("create", 0), ("PAY", 10)], [("timeout", None)]),
        ([("create ", 0), (" pay", 10)], [("success", 10)]),
    ],
)
def test_order_status_cases(spark, events, expected):
    df = _orders(spark, [(1, k, "tx" if "pay" in k else "", t) for k, t in events])
    got = sorted((r.status, _secs(r.pay_ts)) for r in order_payment_status_of(df).collect())
    assert got == sorted(expected)


def test_timeouts_have_deadline(spark):
    got = order_timeouts_of(_orders(spark, [(1, "create", "", 100)])).collect()
    assert [(_secs(r.create_ts), _secs(r.deadline_ts)) for r in got] == [(100, 1000)]


def test_lifecycle_receipt_lookup(spark):
    orders = _orders(spark, [(1, "create", "", 0), (1, "pay", " t1 ", 10), (2, "create", "", 0), (2, "pay", "t2", 10)])
    receipts = spark.createDataFrame([("t1", "card", 16), ("t1", "card", 14), ("t2", "card", 16)], RECEIPT_SCHEMA)
    got = {r.order_id: (r.tx_id, _secs(r.receipt_ts), r.reconciled) for r in order_lifecycle_of(orders, receipts).collect()}
    assert got == {1: ("t1", 14, True), 2: ("t2", None, False)}


def _sides(spark, pays, receipts):
    orders = _orders(spark, [(i, "pay", tx, t) for i, (tx, t) in enumerate(pays)])
    rec = spark.createDataFrame([(tx, "card", t) for tx, t in receipts], RECEIPT_SCHEMA)
    return pays_of(orders), receipts_of(rec)


@pytest.mark.parametrize("receipt,statuses", [(5, ["matched"]), (15, ["matched"]), (16, ["unmatched_pay", "unmatched_receipt"])])
def test_reconcile_tolerance(spark, receipt, statuses):
    p, r = _sides(spark, [("t", 10)], [("t", receipt)])
    assert sorted(x.status for x in reconcile(p, r).collect()) == statuses


def test_reconcile_many_and_by_id(spark):
    p, r = _sides(spark, [("t", 0), ("t", 1)], [("t", 2), ("u", 50)])
    assert sorted(x.status for x in reconcile(p, r).collect()) == ["matched", "matched", "unmatched_receipt"]
    assert sorted(x.status for x in reconcile(p, r, tolerance=None).collect()) == ["matched", "matched", "unmatched_receipt"]


def test_one_to_one_example(spark):
    p, r = _sides(spark, [("t", 0), ("t", 1)], [("t", 2)])
    got = sorted((x.status, _secs(x.pay_ts)) for x in reconcile_one_to_one_of(p, r).collect())
    assert got == [("matched", 1), ("unmatched_pay", 0)]


def test_match_window_bounds(spark):
    p, r = _sides(spark, [("t", 100)], [("t", 69), ("t", 70), ("t", 130), ("t", 131)])
    assert sorted(_secs(x.receipt_ts) for x in match_within(p, r).collect()) == [70, 130]


def test_matches_many_hours_apart(spark):
    p, r = _sides(spark, [("t", 50_000)], [("t", s) for s in (29_999, 30_000, 42_000, 58_000, 70_000, 70_001)])
    assert sorted(_secs(x.receipt_ts) for x in match_within(p, r, 20_000).collect()) == [30_000, 42_000, 58_000, 70_000]
    assert sorted(x.status for x in reconcile(p, r, 20_000).collect()) == ["matched"] * 4 + ["unmatched_receipt"] * 2


def brute_one_to_one(rows, tolerance=5):
    """Sequential reference over (ts, side, payload) rows of one id, pays (side 0) first in a second."""
    out, pending = [], None
    for t, side, payload in sorted(rows, key=lambda x: (x[0], x[1], x[2])):
        if pending is not None and t - pending[0] > tolerance:
            out.append(("unmatched", pending))
            pending = None
        if pending is not None and pending[1] != side:
            pay, rec = (pending, (t, side, payload)) if side == 1 else ((t, side, payload), pending)
            out.append(("matched", pay, rec))
            pending = None
        else:
            if pending is not None:
                out.append(("unmatched", pending))
            pending = (t, side, payload)
    if pending is not None:
        out.append(("unmatched", pending))
    return out


def test_one_to_one_equals_sequential_reference(spark):
    rng = random.Random(2)
    pays, receipts = [], []
    for tx in range(30):
        t = 0
        for _ in range(rng.randrange(1, 8)):
            t += rng.choice([0, 1, 3, 5, 6, 9])
            (pays if rng.random() < 0.5 else receipts).append((f"t{tx}", t))
    orders = _orders(spark, [(i, "pay", tx, t) for i, (tx, t) in enumerate(pays)])
    rec = spark.createDataFrame([(tx, f"c{i}", t) for i, (tx, t) in enumerate(receipts)], RECEIPT_SCHEMA)
    got = sorted(
        (x.tx_id, x.status, x.order_id, _secs(x.pay_ts), x.pay_channel, _secs(x.receipt_ts))
        for x in reconcile_one_to_one_of(pays_of(orders), receipts_of(rec)).collect()
    )
    expected = []
    for tx in {p[0] for p in pays} | {r[0] for r in receipts}:
        rows = [(t, 0, i) for i, (x, t) in enumerate(pays) if x == tx] + [(t, 1, i) for i, (x, t) in enumerate(receipts) if x == tx]
        for item in brute_one_to_one(rows):
            if item[0] == "matched":
                (pt, _, pi), (rt, _, ri) = item[1], item[2]
                expected.append((tx, "matched", pi, pt, f"c{ri}", rt))
            else:
                t, side, i = item[1]
                if side == 0:
                    expected.append((tx, "unmatched_pay", i, t, None, None))
                else:
                    expected.append((tx, "unmatched_receipt", None, None, f"c{i}", t))
    key = lambda x: tuple("" if v is None else str(v) for v in x)
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_reconciliation_shuffles_its_input_once(spark, sf001):
    import re

    from tidemark.plans import payments

    plan = payments.reconcile_payments(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_one_id_with_very_many_receipts(spark):
    """An id whose 300,000 receipts share a few seconds: only real pairs are made."""
    receipts = receipts_of(spark.range(300_000).selectExpr("'t' AS tx_id", "'card' AS pay_channel", "id % 3 + 1000 AS ts_s"))
    pays = pays_of(spark.createDataFrame([(1, "pay", "t", 995), (2, "pay", "t", 900)], ORDER_SCHEMA))
    assert match_within(pays, receipts, 5).count() == 100_000
    counts = {r.status: r["count"] for r in reconcile(pays, receipts).groupBy("status").count().collect()}
    assert counts == {"matched": 100_000, "unmatched_pay": 1, "unmatched_receipt": 200_000}
