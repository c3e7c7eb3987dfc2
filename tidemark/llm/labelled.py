"""Labelled documents for fitting: a bounded sample, without those held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The most labelled documents that a model is fitted on.
MAX_LABELLED = 20_000


def held_out() -> Column:
    """A fixed quarter of the documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most: int = MAX_LABELLED) -> DataFrame:
    """``doc_id, text, label`` of at most ``most`` labelled documents, not held out.

    They are drawn by a hash of the id, so reruns agree. The bound on their number
    makes the draw small enough to broadcast to the documents' scan.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    drawn = usable.select(F.col("doc_id").alias("drawn_id"), F.col(label).cast("double").alias("label")).orderBy(F.xxhash64("drawn_id"), "drawn_id").limit(most)
    return docs.join(F.broadcast(drawn), F.col("doc_id") == F.col("drawn_id")).select("doc_id", F.col("text").cast("string").alias("text"), "label")
