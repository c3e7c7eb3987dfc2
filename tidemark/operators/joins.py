"""Time-bounded equi-joins of two event tables.

Both sides are joined on their key with a range condition on time, which Spark
plans as a sort-merge join on the key with the range as a residual filter: each
side is shuffled once by key, and a key's rows are matched in one merge pass.
Adaptive execution splits skewed keys of inner and one-sided joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def within(left_ts, right_ts, lower: int, upper: int):
    """``left_ts + lower <= right_ts <= left_ts + upper`` (inclusive bounds)."""
    return (right_ts >= left_ts + lower) & (right_ts <= left_ts + upper)


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_ts: str, right_ts: str, lower: int, upper: int) -> DataFrame:
    """Every pair with equal keys and ``right_ts`` within ``[left_ts + lower, left_ts + upper]``."""
    cond = (left[left_key] == right[right_key]) & within(left[left_ts], right[right_ts], lower, upper)
    return left.join(right.hint("shuffle_merge"), cond, "inner")


def earliest_within(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_ts: str, right_ts: str, tolerance: int, out_col: str) -> DataFrame:
    """Distinct ``left`` rows with the earliest ``right_ts`` within ``tolerance`` of them."""
    cond = (left[left_key] == right[right_key]) & within(left[left_ts], right[right_ts], -tolerance, tolerance)
    joined = left.join(right.hint("shuffle_merge"), cond, "inner")
    return joined.groupBy(*[left[c] for c in left.columns]).agg(F.min(right[right_ts]).alias(out_col))
