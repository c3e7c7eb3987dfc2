"""Event-time window aggregations.

Windows are aligned to the epoch and half-open, ``[start, start + size)``, with a
new window every ``slide``; windows without rows produce nothing.

Sliding counts are computed through *panes*: rows are first counted per key and
pane of ``gcd(size, slide)`` (with map-side partial aggregation, so a hot key
collapses to one row per pane and task before any shuffle). Pane counts are then
turned into window counts by change points per key, which emits each output
row once however many windows overlap (1-hour windows sliding by 5 seconds put
every row in 720 windows); without keys, each pane count is added to the
``size / slide`` windows that contain it. All window arithmetic is done on integer microseconds, so
boundaries are exact.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.durations import to_micros
from tidemark.session import shuffle_partitions

#: Window sizes in a stretch of time that is counted on its own.
STRETCH_SIZES = 6
#: Parts into which the keys of a stretch are dealt.
SHARES = 16


def _floor_to(x: Column, step: int) -> Column:
    return x - F.pmod(x, F.lit(step))


def _ceil_to(x: Column, step: int) -> Column:
    return x + F.pmod(-x, F.lit(step))


def _count_expr(weight: str | None) -> Column:
    return F.count(F.lit(1)) if weight is None else F.sum(weight)


def _pane_counts(df: DataFrame, ts_col: str, keys: list[str], pane_us: int, weight: str | None) -> DataFrame:
    t = F.unix_micros(F.col(ts_col))
    return df.where(F.col(ts_col).isNotNull()).groupBy(_floor_to(t, pane_us).alias("_pane"), *keys).agg(
        _count_expr(weight).alias("_n")
    )


def _by_segments(panes: DataFrame, keys: list[str], size_us: int, slide_us: int, pane_us: int, count_col: str, tasks: int | None) -> DataFrame:
    """Window counts from pane counts by change points.

    A pane adds its count to every window start from the first window holding it
    up to (excluding) the first start past it. Per key, the +n / -n change points
    are summed in start order; between two consecutive change points the count is
    constant, and one row is emitted per window start there. No row is produced
    and then re-aggregated, so the work is proportional to the output, and the
    shuffle carries one or two rows per pane however many windows overlap.

    Time is cut into stretches of ``STRETCH_SIZES`` window sizes, and the counts of a key
    are built in each of them on its own: a pane whose windows reach into the next stretch
    goes to both. So the history of a frequent key is spread over as many tasks as there are
    stretches. The keys of a stretch are dealt out in ``SHARES``. A task thus has few
    windows at a time, of which a ranking keeps few rows, and its share of the rows gets no
    larger where Spark would merge small shuffle partitions: what it sorts is many times
    what it reads, as each row lies in many windows.
    """
    pane = F.col("_pane")
    enter = _ceil_to(pane + F.lit(pane_us - size_us), slide_us)
    leave = _floor_to(pane, slide_us) + F.lit(slide_us)
    length = -(-STRETCH_SIZES * size_us // slide_us) * slide_us
    stretches = F.sequence(_floor_to(enter, length), _floor_to(leave - F.lit(slide_us), length), F.lit(length))
    share = F.pmod(F.xxhash64(*keys), F.lit(SHARES)).cast("int")
    dealt = panes.select(*keys, "_pane", "_n", share.alias("_share"), F.explode(stretches).alias("_stretch"))
    dealt = dealt.repartition(tasks or shuffle_partitions(panes.sparkSession), "_stretch", "_share")
    change = lambda at, n: F.struct(at.alias("_at"), n.alias("_d"))
    border = F.col("_stretch") + F.lit(length)
    ends = F.array(change(F.greatest(enter, "_stretch"), F.col("_n")), change(F.least(leave, border), -F.col("_n")))
    changes = dealt.select(*keys, "_share", "_stretch", F.inline(ends))
    w = Window.partitionBy(*keys, "_share", "_stretch").orderBy("_at")
    level = changes.select(
        *keys,
        "_at",
        F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_level"),
        F.lead("_at").over(w).alias("_next"),
    )
    spans = level.where((F.col("_level") > 0) & (F.col("_next") > F.col("_at")))
    return spans.select(
        F.explode(F.sequence(F.col("_at"), F.col("_next") - F.lit(slide_us), F.lit(slide_us))).alias("_start"),
        *keys,
        F.col("_level").alias(count_col),
    )


def sliding_window_counts(
    df: DataFrame,
    ts_col: str,
    keys: list[str],
    size,
    slide,
    count_col: str = "count",
    weight: str | None = None,
    method: str = "auto",
    tasks: int | None = None,
    counted: bool = False,
) -> DataFrame:
    """Number of rows (or sum of ``weight``) per key and sliding window.

    Returns ``window_start, window_end, *keys, <count_col>`` for every window and
    key with at least one row. ``method`` is ``"panes"`` (spread pane counts over
    their windows and re-aggregate), ``"segments"`` (change points per key, see
    :func:`_by_segments`) or ``"auto"``: segments when there are keys and more
    than one window per row, panes otherwise. The segments are counted by ``tasks`` tasks,
    by default as many as the session has shuffle partitions. ``counted`` says that rows are
    counts of panes already: they go to their segments as they are, without a shuffle to
    count them first.
    """
    size_us, slide_us = to_micros(size), to_micros(slide)
    if size_us <= 0 or slide_us <= 0:
        raise ValueError("size and slide must be positive")
    if slide_us > size_us:
        raise ValueError("a slide longer than the window would leave rows uncounted")
    fanout = -(-size_us // slide_us)
    if method == "auto":
        method = "segments" if keys and fanout > 1 else "panes"
    if slide_us == size_us:
        # Tumbling: each row lies in exactly one window.
        t = F.unix_micros(F.col(ts_col))
        grouped = df.where(F.col(ts_col).isNotNull()).groupBy(
            _floor_to(t, slide_us).alias("_start"), *keys
        ).agg(_count_expr(weight).alias(count_col))
    else:
        pane_us = gcd(size_us, slide_us)
        if counted and method == "segments":
            pane = _floor_to(F.unix_micros(F.col(ts_col)), pane_us)
            panes = df.where(F.col(ts_col).isNotNull()).select(pane.alias("_pane"), *keys, F.col(weight).alias("_n"))
        else:
            panes = _pane_counts(df, ts_col, keys, pane_us, weight)
        if method == "segments":
            if not keys:
                raise ValueError("the segments method needs at least one key")
            grouped = _by_segments(panes, keys, size_us, slide_us, pane_us, count_col, tasks)
        elif method == "panes":
            pane = F.col("_pane")
            first = _ceil_to(pane + F.lit(pane_us - size_us), slide_us)
            last = _floor_to(pane, slide_us)
            exploded = panes.select(F.explode(F.sequence(first, last, F.lit(slide_us))).alias("_start"), *keys, "_n")
            grouped = exploded.groupBy("_start", *keys).agg(F.sum("_n").alias(count_col))
        else:
            raise ValueError(f"unknown method {method!r}")
    return grouped.select(
        F.timestamp_micros(F.col("_start")).alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(size_us)).alias("window_end"),
        *keys,
        F.col(count_col).cast("bigint").alias(count_col),
    )


def tumbling_window(df: DataFrame, ts_col: str, size) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window of each row."""
    size_us = to_micros(size)
    start = _floor_to(F.unix_micros(F.col(ts_col)), size_us)
    return df.withColumn("window_start", F.timestamp_micros(start)).withColumn(
        "window_end", F.timestamp_micros(start + F.lit(size_us))
    )


def tumbling_counts(df: DataFrame, ts_col: str, size, keys=(), count_col: str = "count") -> DataFrame:
    """Rows per tumbling window (and keys): ``window_start, window_end, *keys, count``."""
    return sliding_window_counts(df, ts_col, list(keys), size, size, count_col)
