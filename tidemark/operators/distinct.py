"""Distinct counts per window: exact, bitmap and sketch.

* Exact: distinct ``(window, user)`` pairs are counted, which Spark computes as a
  two-level aggregation with map-side de-duplication.
* Bitmap: users are hashed to slots of a ``2**bits`` bitmap (see
  :func:`tidemark.functions.bitmap_slot`); the count is the number of set slots,
  so it can only undercount. By default the distinct ``(window, slot)`` pairs are
  counted (a two-level aggregation spread over the cluster by slot). For very
  dense windows, ``method="bitmap"`` builds Spark's fixed-size bitmap chunks per
  ``(window, bucket)`` and merges them with OR instead: memory per window is then
  bounded by the bitmap size (``2**bits`` bits) however many users there are.
* Sketch: a mergeable HyperLogLog sketch per window, independent of partitioning.
* Summary: the registers of such a sketch as rows of a table, so that windows can be
  put together from stored hours without the events.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.slots import DEFAULT_BITS, DEFAULT_MULTIPLIER, bitmap_slot


def distinct_per_window(df: DataFrame, value_col: str, out_col: str = "uv", windows=("window_start", "window_end")) -> DataFrame:
    """Exact number of distinct non-null values per window."""
    return df.groupBy(*windows).agg(F.count_distinct(value_col).alias(out_col))


def slot_bitmap_count(
    df: DataFrame,
    value_col: str,
    out_col: str = "uv",
    windows=("window_start", "window_end"),
    bits: int = DEFAULT_BITS,
    multiplier: int = DEFAULT_MULTIPLIER,
    method: str = "pairs",
) -> DataFrame:
    """Number of distinct bitmap slots of the values per window."""
    users = df.where(F.col(value_col).isNotNull()).select(*windows, value_col).distinct()
    slot = bitmap_slot(F.col(value_col), bits, multiplier)
    if method == "pairs":
        return users.groupBy(*windows).agg(F.count_distinct(slot).cast("bigint").alias(out_col))
    if method != "bitmap":
        raise ValueError(f"unknown method {method!r}")
    pos = slot + 1  # bitmap positions start at 1
    chunks = (
        users.select(*windows, pos.alias("_pos"))
        .groupBy(*windows, F.bitmap_bucket_number("_pos").alias("_bucket"))
        .agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("_pos"))).alias("_set"))
    )
    return chunks.groupBy(*windows).agg(F.sum("_set").cast("bigint").alias(out_col))


def sketch_distinct(df: DataFrame, value_col: str, out_col: str = "uv", windows=("window_start", "window_end"), error: float = 0.01) -> DataFrame:
    """Estimate of distinct values per window, within about ``error`` (relative standard deviation).

    The sketch keeps maxima only, so the estimate does not depend on how rows are partitioned.
    """
    return df.groupBy(*windows).agg(F.approx_count_distinct(value_col, error).cast("bigint").alias(out_col))


#: Values are hashed to ``2 ** SUMMARY_BITS`` registers; the error is about 1.2 %.
SUMMARY_BITS = 13


def distinct_summary(df: DataFrame, value_col: str, windows: list[str], bits: int = SUMMARY_BITS) -> DataFrame:
    """A mergeable summary of the distinct values per window: ``*windows, register, rank``.

    A value's hash names a register and has a rank, the place of its first set bit; a
    register keeps the highest one. There are at most ``2 ** bits`` rows for a window,
    however many values it has. Summaries are merged by taking the highest rank again.
    """
    hashed = F.xxhash64(value_col)
    rest = F.shiftrightunsigned(hashed, bits)
    rank = F.when(rest == 0, 65 - bits).otherwise(65 - bits - F.length(F.bin(rest)))
    ranked = df.where(F.col(value_col).isNotNull()).select(*windows, hashed.bitwiseAND((1 << bits) - 1).cast("int").alias("register"), rank.cast("int").alias("rank"))
    return merge_summaries(ranked, windows)


def merge_summaries(summaries: DataFrame, windows: list[str]) -> DataFrame:
    """One summary per window from those of its parts."""
    return summaries.groupBy(*windows, "register").agg(F.max("rank").alias("rank"))


def estimate_distinct(summary: DataFrame, windows: list[str], out_col: str = "uv", bits: int = SUMMARY_BITS) -> DataFrame:
    """The number of distinct values of each window's summary.

    Ertl's estimator, which needs no correction for small or middling numbers. Ranks are
    added as whole numbers, so the result doesn't depend on their order.
    """
    m = 1 << bits
    used = summary.groupBy(*windows, "rank").agg(F.count(F.lit(1)).alias("n"))
    by_rank = used.groupBy(*windows).agg(F.sum("n").alias("used"), F.map_from_entries(F.collect_list(F.struct("rank", "n"))).alias("ranks"))
    weights = sum((F.coalesce(F.try_element_at("ranks", F.lit(r)), F.lit(0)) * 2.0**-r for r in range(1, 66 - bits)), F.lit(0.0))
    empty: Column = 1 - F.col("used") / m
    unused = sum((F.pow(empty, F.lit(2.0**k)) * 2.0 ** (k - 1) for k in range(1, bits + 8)), empty)
    return by_rank.select(*windows, F.round(m * m / (2 * log(2)) / (m * unused + weights)).cast("bigint").alias(out_col))
