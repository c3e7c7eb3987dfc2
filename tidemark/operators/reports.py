"""Text reports, one per window: a time header, then one line per ranked entry.

Lines are gathered per window with ``collect_list`` and put in order with
``sort_array``; a window holds at most one line per ranked key (top-n) or per
value of a small dimension (provinces, behaviour and channel pairs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timefmt import utc_text

HEADER_PREFIX = "window end: "


def window_reports(lines: DataFrame, order: list[Column], line: Column, window_col: str = "window_end") -> DataFrame:
    """``window_end, report, lines`` from one row per report line.

    ``order`` are the sort keys of a line within its window and ``line`` its text.
    """
    entries = lines.select(window_col, F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], line.alias("text")).alias("e"))
    grouped = entries.groupBy(window_col).agg(F.sort_array(F.collect_list("e")).alias("es"))
    header = F.concat(F.lit(HEADER_PREFIX), utc_text(F.col(window_col)))
    body = F.transform(F.col("es"), lambda e: e["text"])
    return grouped.select(
        window_col,
        F.array_join(F.concat(F.array(header), body), "\n").alias("report"),
        F.size("es").cast("int").alias("lines"),
    )


def ranking_report(ranked: DataFrame, key_col: str, key_label: str, count_col: str, count_label: str, key_text: Column | None = None) -> DataFrame:
    """Report of a ranking: ``No.R: <key_label> K <count_label> C`` per rank ascending."""
    text = key_text if key_text is not None else F.col(key_col).cast("string")
    line = F.format_string(f"No.%d: {key_label} %s {count_label} %d", F.col("rank"), text, F.col(count_col))
    return window_reports(ranked, [F.col("rank")], line)
