import random

import pandas as pd
import pytest

from tidemark.plans.logins import login_fail_bursts_of, login_fail_pairs_of, login_trailing_fails_of

SCHEMA = "user_id bigint, ip string, event_type string, ts_s bigint"

CASES = [
    ("f0 f1 f2", [(0, 2, 3)], [(0, 2, 3)], [(0, 1), (1, 2)]),
    ("f0 s1 f2", [], [], []),
    ("f0 f2", [(0, 2, 2)], [(0, 2, 2)], []),
    ("f0 f1 s2", [], [], [(0, 1)]),
    ("f0 f1 s3", [(0, 1, 2)], [], [(0, 1)]),
    ("f0 f3 f4", [(3, 4, 2)], [(0, 4, 3)], [(3, 4)]),
]


def _events(spark, text, user=1):
    kinds = {"f": "fail", "s": "success", "o": "logout"}
    rows = [(user, "10.0.0.1", kinds[tok[0]], int(tok[1:])) for tok in text.split()]
    return spark.createDataFrame(rows, SCHEMA)


def _secs(ts):
    return int(ts.timestamp())


@pytest.mark.parametrize("text,bursts,trailing,pairs", CASES)
def test_boundary_cases(spark, text, bursts, trailing, pairs):
    df = _events(spark, text)
    got_b = sorted((_secs(r.first_fail_ts), _secs(r.last_fail_ts), r.fail_count) for r in login_fail_bursts_of(df).collect())
    got_t = sorted((_secs(r.first_fail_ts), _secs(r.last_fail_ts), r.fail_count) for r in login_trailing_fails_of(df).collect())
    got_p = sorted((_secs(r.first_fail_ts), _secs(r.last_fail_ts)) for r in login_fail_pairs_of(df).collect())
    assert got_b == bursts
    assert got_t == trailing
    assert got_p == pairs


def test_bursts_without_deadline_are_trailing_runs(spark):
    df = _events(spark, "f0 f3 f4")
    got = [(_secs(r.first_fail_ts), _secs(r.last_fail_ts), r.fail_count) for r in login_fail_bursts_of(df, within=None).collect()]
    assert got == [(0, 4, 3)]


def test_messages(spark):
    b = login_fail_bursts_of(_events(spark, "f0 f1 f2")).first()
    assert b.message == "retry times is 3 in 2 seconds"
    assert login_fail_pairs_of(_events(spark, "f0 f1")).first().message == "fail"


def test_repeated_failure_pairs_with_copy(spark):
    got = login_fail_pairs_of(_events(spark, "f5 f5 f5")).count()
    assert got == 2


def test_other_types_break_pairs_but_not_bursts(spark):
    df = _events(spark, "f0 o1 f1")
    assert login_fail_pairs_of(df).count() == 0
    assert [r.fail_count for r in login_fail_bursts_of(df).collect()] == [2]


def brute_bursts(events, within=2, min_fails=2):
    """Sequential reference: events (ts, kind) of one user."""
    order = sorted(events, key=lambda e: (e[0], e[1] == "fail"))
    out, burst = [], None
    for t, kind in order:
        if kind not in ("fail", "success"):
            continue
        if burst is not None and t > burst[0] + within:
            if burst[2] >= min_fails:
                out.append(tuple(burst))
            burst = None
        if kind == "success":
            burst = None
        elif burst is None:
            burst = [t, t, 1]
        else:
            burst[1], burst[2] = t, burst[2] + 1
    if burst is not None and burst[2] >= min_fails:
        out.append(tuple(burst))
    return out


def test_bursts_equal_sequential_scan_across_batches(spark):
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        rng = random.Random(11)
        rows = []
        for user in range(8):
            t = 0
            for _ in range(80):
                t += rng.choice([0, 0, 1, 1, 2, 3, 5])
                rows.append((user, None, rng.choice(["fail", "fail", "fail", "success", "logout", "FAIL", "fail "]), t))
        df = spark.createDataFrame(rows, SCHEMA)
        got = sorted((r.user_id, _secs(r.first_fail_ts), _secs(r.last_fail_ts), r.fail_count) for r in login_fail_bursts_of(df).collect())
        expected = []
        for user in range(8):
            ev = [(t, k.strip()) for u, _, k, t in rows if u == user]
            expected += [(user, *b) for b in brute_bursts(ev)]
        assert got == sorted(expected)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
