"""A quality score for documents: boosted trees over statistics of the text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.boosting import Trees, fit_trees
from tidemark.llm.labelled import MAX_LABELLED, held_out, training_texts
from tidemark.session import add_package

GOOD_FROM = 0.7

#: Groups of bytes whose share of the text is a feature; the last is that of other scripts.
BYTE_GROUPS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b"#*$%&<>", b"|", b"!?", b".,;:'\"()-", bytes(range(128, 256))]
_GROUP_OF = np.zeros((256, len(BYTE_GROUPS)))
for _i, _group in enumerate(BYTE_GROUPS):
    _GROUP_OF[list(_group), _i] = 1


def statistics(texts: list[bytes]) -> np.ndarray:
    """One row of features per text; zeros for an empty one.

    The shares of ``BYTE_GROUPS``, then: the logarithm of the number of words, their
    mean length, the share of different words, the share of repeated lines, the mean
    number of words in a line, and the share of repeated pairs of words.
    """
    rows = np.zeros((len(texts), len(BYTE_GROUPS) + 6))
    for i, text in enumerate(texts):
        words = text.split()
        if not words:
            continue
        n, lines = len(words), [x for x in text.split(b"\n") if x.strip()]
        rows[i, : len(BYTE_GROUPS)] = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _GROUP_OF / len(text)
        pairs = len(set(zip(words, words[1:])))
        rows[i, len(BYTE_GROUPS) :] = np.log(n), len(text) / n, len(set(words)) / n, 1 - len(set(lines)) / len(lines), n / len(lines), 1 - pairs / max(1, n - 1)
    return rows


def fit(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> Trees:
    """Fit the trees on at most ``most`` labelled documents that are not held out."""
    add_package(docs.sparkSession)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = statistics([(t or "").encode("utf-8", "replace") for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(list(x), pa.list_(pa.float64()))], names=["doc_id", "label", "x"])

    rows = training_texts(docs, labels, "quality", most).mapInArrow(features, "doc_id long, label double, x array<double>").toArrow().sort_by("doc_id")
    x = np.array(rows["x"].to_pylist()).reshape(rows.num_rows, len(BYTE_GROUPS) + 6)
    return fit_trees(x, rows["label"].to_numpy())


def score(docs: DataFrame, model: Trees) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``score`` runs from 0 to 1, higher for likelier good texts; null and empty texts
    get that of a text without words. ``predicted`` is 1 from ``GOOD_FROM`` on.
    """
    add_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(statistics([(t or "").encode("utf-8", "replace") for t in batch.column(1).to_pylist()]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
