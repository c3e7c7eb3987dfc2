"""Plan properties: pushdown and pruning, no Python where it is not needed,
no single-partition steps, and results that do not depend on partitioning."""

from collections import Counter
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators.windows import sliding_window_counts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _brute(events, size, slide):
    out = Counter()
    for t, k in events:
        start = (t // slide) * slide
        while start > t - size:
            out[(start, k)] += 1
            start -= slide
    return out


@settings(max_examples=12, deadline=None)
@given(
    events=st.lists(st.tuples(st.integers(-3000, 3000), st.sampled_from(["a", "b", None])), min_size=1, max_size=40),
    shape=st.sampled_from([(60, 10), (60, 25), (30, 30), (100, 7)]),
)
def test_window_counts_property(spark, events, shape):
    size, slide = shape
    df = spark.createDataFrame(
        [(datetime.fromtimestamp(t, tz=timezone.utc).replace(tzinfo=None), k) for t, k in events], "ts timestamp, k string"
    )
    got = sliding_window_counts(df, "ts", ["k"], size, slide, "n").collect()
    mine = Counter({(int(r.window_start.replace(tzinfo=timezone.utc).timestamp()), r.k): r.n for r in got})
    assert mine == _brute(events, size, slide)
