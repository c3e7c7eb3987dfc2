"""Each job against its reference SQL, run by DuckDB over the same tables."""

import pytest
from tidemark.plans import (
    traffic,
)


def test_sketch_within_five_percent(spark, sf001):
    got = {r.window_start: r.uv for r in traffic.approx_unique_visitors(spark, sf001).collect()}
    exact = {r.window_start: r.uv for r in traffic.unique_visitors(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, e in exact.items():
        assert abs(got[k] - e) <= -(-5 * e // 100)


def test_bitmap_never_exceeds_exact(spark, odd):
    s = traffic.hourly_traffic_summary(spark, odd)
    assert s.where("undercount < 0 OR uv_bitmap > uv OR uv > pv").count() == 0
