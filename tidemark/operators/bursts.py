"""Failure bursts: a failure opens a burst when none is open, with deadline
``t + within``; failures up to and including the deadline join it; a success at
or before the deadline cancels it; at the deadline it closes and is reported if
it holds at least ``min_fails`` failures.

Each burst's start depends on how the previous one ended, so this is a scan, not
a window frame. Rows are hash-partitioned by user and sorted within partitions;
a vectorised scan follows burst-to-burst pointers found by binary search, one
numpy step per burst and none per row. The open burst at the end of an Arrow
batch (rows within ``within`` of its start, so a handful) is carried into the
next batch; nothing else is kept between batches.

Input rows are compacted: one row per (user, second, kind) with the number of
failures, kinds ordered success before fail within a second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import ship_package

BURST_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("first_s", T.LongType(), False),
        T.StructField("last_s", T.LongType(), False),
        T.StructField("fail_count", T.LongType(), False),
    ]
)


def _next_index(marks: np.ndarray, start: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each start position, the first marked index >= start in the same group, else -1."""
    pos = np.flatnonzero(marks)
    k = np.searchsorted(pos, start, side="left")
    out = np.full(len(start), -1, dtype=np.int64)
    ok = k < len(pos)
    cand = pos[np.minimum(k, len(pos) - 1)] if len(pos) else np.zeros(len(start), dtype=np.int64)
    ok &= cand >= 0
    if len(pos):
        same = np.zeros(len(start), dtype=bool)
        same[ok] = group[cand[ok]] == group[np.minimum(start[ok], len(group) - 1)]
        ok &= same
        out[ok] = cand[ok]
    return out


def scan_bursts(user: np.ndarray, t: np.ndarray, is_fail: np.ndarray, fails: np.ndarray, within: int, min_fails: int, final: bool, close_before: float | None = None):
    """Bursts of one sorted batch, and the indexes at which bursts start that stay open.

    The last key's last burst stays open (its rows must be carried) unless ``final``. With
    ``close_before``, every key's last burst stays open unless its deadline lies before
    that time, when no later row can still join it.
    """
    n = len(t)
    new = np.zeros(n, dtype=bool)
    new[0] = True
    new[1:] = user[1:] != user[:-1]
    g = np.cumsum(new) - 1
    group_end = np.append(np.flatnonzero(new)[1:], n)[g]  # exclusive end of each row's group
    lo = int(t.min())
    span = int(t.max()) - lo + within + 2
    if (int(g[-1]) + 1) * span >= (1 << 62):
        raise OverflowError("batch time span too large for the burst scan")
    v = g.astype(np.int64) * span + (t.astype(np.int64) - lo)
    csum = np.concatenate(([0], np.cumsum(np.where(is_fail, fails, 0))))
    is_success = ~is_fail
    last_group = g[-1]

    out_user, out_first, out_last, out_count = [], [], [], []
    open_from = [np.zeros(0, dtype=np.int64)]
    cur = _next_index(is_fail, np.flatnonzero(new), g)
    cur = cur[cur >= 0]
    while cur.size:
        end = np.searchsorted(v, v[cur] + within, side="right")
        end = np.minimum(end, group_end[cur])
        nxt_ok = cur + 1 < group_end[cur]
        succ = np.full(cur.size, -1, dtype=np.int64)
        if nxt_ok.any():
            succ[nxt_ok] = _next_index(is_success, cur[nxt_ok] + 1, g)
        cancelled = (succ >= 0) & (succ < end)
        if close_before is None:
            open_at_end = ~cancelled & (end == n) & (g[cur] == last_group) & (not final)
        else:
            open_at_end = ~cancelled & (end == group_end[cur]) & (t[cur] + within >= close_before)
        closed = ~cancelled & ~open_at_end
        count = csum[end] - csum[cur]
        emit = closed & (count >= min_fails)
        if emit.any():
            e = cur[emit]
            out_user.append(user[e])
            out_first.append(t[e])
            out_last.append(t[end[emit] - 1])
            out_count.append(count[emit])
        open_from.append(cur[open_at_end])
        resume = np.where(cancelled, succ + 1, end)
        go = ~open_at_end & (resume < group_end[cur])
        nxt = np.full(cur.size, -1, dtype=np.int64)
        if go.any():
            nxt[go] = _next_index(is_fail, resume[go], g)
        cur = nxt[nxt >= 0]
    if out_user:
        res = (np.concatenate(out_user), np.concatenate(out_first), np.concatenate(out_last), np.concatenate(out_count))
    else:
        empty = np.zeros(0, dtype=np.int64)
        res = (empty, empty, empty, empty)
    return res, np.concatenate(open_from)


def fail_bursts(events: DataFrame, within: int = 2, min_fails: int = 2) -> DataFrame:
    """Bursts from ``user_id, ts_s, is_fail, fails`` rows: ``user_id, first_s, last_s, fail_count``.

    Rows must be compacted: one per (user, ts_s, is_fail), ``fails`` counting the
    failures of a fail row.
    """

    def run(pdf: pd.DataFrame, final: bool):
        (u, f, last, c), open_from = scan_bursts(
            pdf["user_id"].to_numpy(dtype=np.int64),
            pdf["ts_s"].to_numpy(dtype=np.int64),
            pdf["is_fail"].to_numpy(dtype=bool),
            pdf["fails"].to_numpy(dtype=np.int64),
            within,
            min_fails,
            final,
        )
        out = pd.DataFrame({"user_id": u, "first_s": f, "last_s": last, "fail_count": c})
        rest = pdf.iloc[open_from[0]:] if len(open_from) else None
        return out, rest

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = None
        for pdf in batches:
            if pdf.empty:
                continue
            if carried is not None:
                pdf = pd.concat([carried, pdf], ignore_index=True)
            out, carried = run(pdf.reset_index(drop=True), final=False)
            if len(out):
                yield out
        if carried is not None and len(carried):
            out, _ = run(carried.reset_index(drop=True), final=True)
            if len(out):
                yield out

    ship_package(events.sparkSession)
    ordered = (
        events.select("user_id", "ts_s", "is_fail", "fails")
        .repartition("user_id")
        .sortWithinPartitions("user_id", "ts_s", "is_fail")
    )
    return ordered.mapInPandas(scan, BURST_SCHEMA)


def compact_logins(events: DataFrame) -> DataFrame:
    """One row per (user, second, kind) for ``fail``/``success`` events, with the failure count."""
    kinds = events.where(F.col("kind").isin("fail", "success"))
    return kinds.groupBy("user_id", "ts_s", (F.col("kind") == "fail").alias("is_fail")).agg(
        F.sum(F.when(F.col("kind") == "fail", 1).otherwise(0)).cast("bigint").alias("fails")
    )
