import random

import numpy as np
import pytest

from tidemark.operators.periods import anchor_starts, assign_anchored_periods

SCHEMA = "user_id bigint, ad_id bigint, province string, city string, ts_s bigint"


def _clicks(spark, times, user=1, ad=7):
    return spark.createDataFrame([(user, ad, "p", "c", t) for t in times], SCHEMA)


def _statuses(df):
    return [r.status for r in df.orderBy("ts_s").collect()]


def brute_periods(times, length):
    out, p = [], None
    for t in times:
        if p is None or t >= p + length:
            p = t
        out.append(p)
    return out


def test_anchor_scan_with_carry_equals_brute_force():
    rng = random.Random(3)
    keys = np.repeat(np.arange(6), 50)
    t = np.concatenate([np.sort(rng.choices(range(0, 500), k=50)) for _ in range(6)]).astype(np.int64)
    expected = np.concatenate([brute_periods(list(t[k * 50:(k + 1) * 50]), 37) for k in range(6)])
    for cut in (1, 17, 50, 123, 299):
        carry, parts = None, []
        for lo, hi in ((0, cut), (cut, len(t))):
            p, carry = anchor_starts([keys[lo:hi]], t[lo:hi], 37, carry)
            parts.append(p)
        assert np.array_equal(np.concatenate(parts), expected), cut


def test_anchored_periods_across_small_batches(spark):
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rng = random.Random(5)
        rows = [(k, 1, t) for k in range(5) for t in rng.choices(range(0, 400_000), k=60)]
        df = spark.createDataFrame(rows, "user_id bigint, ad_id bigint, ts_s bigint")
        got = assign_anchored_periods(df, ["user_id", "ad_id"], "ts_s", 86400).collect()
        for k in range(5):
            times = sorted(r.ts_s for r in got if r.user_id == k)
            mine = sorted((r.ts_s, r.period_start) for r in got if r.user_id == k)
            assert [p for _, p in mine] == brute_periods(times, 86400)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def test_numbering_scan_with_carry_equals_brute_force():
    from tidemark.operators.periods import number_in_periods

    rng = random.Random(9)
    keys = np.repeat(np.arange(4), 40)
    t = np.concatenate([np.sort(rng.choices(range(0, 300), k=40)) for _ in range(4)]).astype(np.int64)
    n = np.array(rng.choices([1, 2, 5], k=len(t)), dtype=np.int64)
    exp_p, exp_b = [], []
    for k in range(4):
        tk, nk = t[k * 40:(k + 1) * 40], n[k * 40:(k + 1) * 40]
        p = brute_periods(list(tk), 50)
        acc = {}
        for pi, ni in zip(p, nk):
            exp_b.append(acc.get(pi, 0))
            acc[pi] = acc.get(pi, 0) + ni
        exp_p += p
    for cut in (1, 39, 40, 77, 159):
        carry, ps, bs = None, [], []
        for lo, hi in ((0, cut), (cut, len(t))):
            p, b, carry = number_in_periods([keys[lo:hi]], t[lo:hi], n[lo:hi], 50, carry)
            ps.append(p)
            bs.append(b)
        assert list(np.concatenate(ps)) == exp_p, cut
        assert list(np.concatenate(bs)) == exp_b, cut
