"""Turn counted rows back into one row per original row.

Compacting identical rows to ``(row, count)`` lets per-key scans and window
functions work on bounded data; expanding restores the rows. Counts are split
into chunks first, so no single array is larger than the chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 4096


def expand_counts(df: DataFrame, count_col: str, chunk: int = CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times and drop the count column."""
    cols = [c for c in df.columns if c != count_col]
    chunks = df.where(F.col(count_col) > 0).select(
        *cols,
        F.col(count_col),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(count_col) - 1) / chunk).cast("bigint"))).alias("_chunk"),
    )
    sized = chunks.select(*cols, F.least(F.lit(chunk).cast("bigint"), F.col(count_col) - F.col("_chunk") * chunk).alias("_k"))
    return sized.select(*cols, F.explode(F.array_repeat(F.lit(True), F.col("_k").cast("int"))).alias("_x")).drop("_x")
