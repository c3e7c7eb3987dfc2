import random
from datetime import datetime, timezone

from pyspark.sql import functions as F
from tidemark.operators.windows import sliding_window_counts


def _ts(s):
    return datetime.fromtimestamp(s, tz=timezone.utc).replace(tzinfo=None)


def brute_windows(events, size, slide):
    """Count per (window_start, key) by checking every candidate window of every event."""
    out = {}
    for t, k in events:
        start = (t // slide) * slide
        while start > t - size:
            out[(start, k)] = out.get((start, k), 0) + 1
            start -= slide
    return out


def test_one_view_lies_in_twelve_windows(spark):
    df = spark.createDataFrame([(_ts(0), 1)], "ts timestamp, item_id bigint")
    got = sliding_window_counts(df, "ts", ["item_id"], "1 hour", "5 minutes", "n").collect()
    ends = sorted(int(r.window_end.replace(tzinfo=timezone.utc).timestamp()) for r in got)
    assert ends == list(range(300, 3601, 300))


def test_panes_equal_brute_force(spark):
    rng = random.Random(7)
    for size, slide, direct in [(3600, 300, "panes"), (600, 5, "segments"), (3600, 300, "segments"), (60, 25, "panes"), (60, 25, "segments"), (20, 20, "auto"), (600, 5, "auto")]:
        events = [(rng.randrange(-5000, 20000), rng.randrange(4)) for _ in range(400)]
        df = spark.createDataFrame([(_ts(t), k) for t, k in events], "ts timestamp, k int")
        got = sliding_window_counts(df, "ts", ["k"], size, slide, "n", method=direct).collect()
        got_map = {(int(r.window_start.replace(tzinfo=timezone.utc).timestamp()), r.k): r.n for r in got}
        assert got_map == brute_windows(events, size, slide), (size, slide, direct)


def test_weighted_counts(spark):
    df = spark.createDataFrame([(_ts(1), "a", 3), (_ts(2), "a", 4)], "ts timestamp, k string, w bigint")
    got = sliding_window_counts(df, "ts", ["k"], 10, 5, "n", weight="w").collect()
    assert {r.n for r in got} == {7}
    assert len(got) == 2


def test_bitmap_methods_agree(spark):
    from tidemark.operators.distinct import slot_bitmap_count

    rows = [(_ts(0), _ts(3600), u) for u in [1, 9, 17, 123456, 7, 7, None]]
    df = spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, user_id bigint")
    a = slot_bitmap_count(df, "user_id", bits=3).first().uv
    b = slot_bitmap_count(df, "user_id", bits=3, method="bitmap").first().uv
    assert a == b
    slots = set()
    for u in [1, 9, 17, 123456, 7]:
        h = 0
        for ch in str(u):
            h = (h * 61 + ord(ch)) % 8
        slots.add(h)
    assert a == len(slots)


def test_windows_of_a_task_stay_few(spark):
    """Small partitions are not merged: each row read becomes many, which are sorted together when ranked."""
    df = spark.range(20_000).select((F.col("id") % 500).alias("k"), F.timestamp_seconds(F.col("id") * 30).alias("ts"))
    counts = sliding_window_counts(df, "ts", ["k"], "1 hour", "5 minutes", "n")
    tasks = counts.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) == 8
    assert max(r["count"] for r in tasks) < sum(r["count"] for r in tasks) / 4
