"""Anchored periods: the first row of a key opens a period ``[p, p + length)``, and
the first row at or after its end opens the next one, and so on.

Each period start depends on the previous one, so no window frame expresses it.
The rows are hash-partitioned by key and sorted within partitions, and a
vectorised scan runs over each partition's Arrow batches in order: it follows
"next anchor" pointers found by binary search, so its cost per batch is
``O(rows * log rows)`` plus one numpy step per period, never a Python step per
row. A key that spans batches is continued from a small carried state (its key
and open period start); no key's rows are ever gathered in memory.

Callers should pass compacted rows (one per key and distinct time) so that even
the largest key costs at most one row per distinct second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.session import ship_package


def _key_change(keys: list[np.ndarray]) -> np.ndarray:
    n = len(keys[0])
    new = np.zeros(n, dtype=bool)
    new[0] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return new


def anchor_starts(
    keys: list[np.ndarray], t: np.ndarray, length: int, carry: tuple | None
) -> tuple[np.ndarray, tuple]:
    """Period start of every row of one sorted batch, and the state to carry on.

    ``keys`` are the key columns and ``t`` the integer times, sorted by key then
    time. ``carry`` is ``(key tuple, open period start)`` of the last key of the
    previous batch, or None.
    """
    n = len(t)
    new = _key_change(keys)
    g = np.cumsum(new) - 1
    continues = carry is not None and all(k[0] == c for k, c in zip(keys, carry[0]))
    tmin = int(t.min())
    lo = min(tmin, int(carry[1])) if continues else tmin
    span = int(t.max()) - lo + length + 1
    if (int(g[-1]) + 1) * span >= (1 << 62):
        raise OverflowError("batch time span too large for the anchored scan")
    v = g.astype(np.int64) * span + (t.astype(np.int64) - lo)
    # jump[i]: first row of the same key at or after t[i] + length, else -1
    j = np.searchsorted(v, v + length, side="left")
    jump = np.full(n, -1, dtype=np.int64)
    ok = j < n
    ok[ok] = g[j[ok]] == g[ok]
    jump[ok] = j[ok]

    starts = np.flatnonzero(new)
    carried_start = None
    if continues:
        carried_start = int(carry[1])
        first = int(np.searchsorted(v, (carried_start - lo) + length, side="left"))
        starts = starts[1:]
        if first < n and g[first] == 0:
            starts = np.concatenate(([first], starts))
    is_anchor = np.zeros(n, dtype=bool)
    cur = starts
    while cur.size:
        is_anchor[cur] = True
        nxt = jump[cur]
        cur = nxt[nxt >= 0]
    idx = np.where(is_anchor, np.arange(n), -1)
    np.maximum.accumulate(idx, out=idx)
    period = np.where(idx >= 0, t[np.maximum(idx, 0)], carried_start if carried_start is not None else 0)
    last_key = tuple(k[-1] for k in keys)
    return period.astype(np.int64), (last_key, int(period[-1]))


def number_in_periods(
    keys: list[np.ndarray], t: np.ndarray, n: np.ndarray, length: int, carry: tuple | None
) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Anchored period of every row and the weight ``n`` before it in its period.

    ``carry`` is ``(key tuple, open period start, weight so far in it)`` of the
    last key of the previous batch, or None; the new carry is returned.
    """
    anchor_carry = (carry[0], carry[1]) if carry is not None else None
    period, (last_key, last_start) = anchor_starts(keys, t, length, anchor_carry)
    rows = len(t)
    new = _key_change(keys) | np.concatenate(([True], period[1:] != period[:-1]))
    continues = carry is not None and all(k[0] == c for k, c in zip(keys, carry[0])) and period[0] == carry[1]
    if continues:
        new[0] = False
    upto = np.cumsum(n) - n  # weight before each row in the batch
    first = np.maximum.accumulate(np.where(new, np.arange(rows), -1))
    before = np.where(first >= 0, upto - upto[np.maximum(first, 0)], upto + (carry[2] if continues else 0))
    return period, before.astype(np.int64), (last_key, last_start, int(before[-1] + n[-1]))


def number_anchored_periods(
    df: DataFrame, keys: list[str], time_col: str, weight_col: str, length: int, order_cols=(), period_col: str = "period_start", before_col: str = "before"
) -> DataFrame:
    """Add the anchored period of each row and the total ``weight_col`` before it in its period.

    Rows of a key are taken in ``time_col`` then ``order_cols`` order (nulls first).
    """
    out_schema = T.StructType(
        df.schema.fields + [T.StructField(period_col, T.LongType(), False), T.StructField(before_col, T.LongType(), False)]
    )

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if pdf.empty:
                continue
            key_arrays = [pdf[k].to_numpy() for k in keys]
            t = pdf[time_col].to_numpy(dtype=np.int64)
            w = pdf[weight_col].to_numpy(dtype=np.int64)
            period, before, carry = number_in_periods(key_arrays, t, w, length, carry)
            yield pdf.assign(**{period_col: period, before_col: before})

    ship_package(df.sparkSession)
    ordered = df.repartition(*keys).sortWithinPartitions(*keys, time_col, *order_cols)
    return ordered.mapInPandas(scan, out_schema)


def assign_anchored_periods(
    df: DataFrame, keys: list[str], time_col: str, length: int, out_col: str = "period_start", order_cols=()
) -> DataFrame:
    """Add ``out_col``: the start of the anchored period of each row's key.

    ``time_col`` holds integers (e.g. epoch seconds) and ``length`` is in the same
    unit. ``order_cols`` only make the row order inside a period deterministic.
    """
    out_schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.LongType(), False)])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if pdf.empty:
                continue
            key_arrays = [pdf[k].to_numpy() for k in keys]
            t = pdf[time_col].to_numpy(dtype=np.int64)
            periods, carry = anchor_starts(key_arrays, t, length, carry)
            yield pdf.assign(**{out_col: periods})

    ship_package(df.sparkSession)
    ordered = df.repartition(*keys).sortWithinPartitions(*keys, time_col, *order_cols)
    return ordered.mapInPandas(scan, out_schema)
