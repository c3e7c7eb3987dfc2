"""Spans found in texts, and their digest columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ``start`` and ``end`` count code points; the end is exclusive.
SPANS = "array<struct<kind:string,start:long,end:long>>"


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest(found: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    """``doc_id``, a count ``n_<kind>`` of each base kind, a hash of the base spans and all spans as text.

    The base spans are the column ``base`` of ``found``, or without one all ``spans`` of the base kinds.
    """
    base = F.col("base") if "base" in found.columns else F.filter("spans", lambda s: s["kind"].isin(*base_kinds))
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, base_kinds), F.sha2(as_text(base), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))
