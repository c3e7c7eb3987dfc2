"""The language of documents: the nearest of several centroids for each language.

A text becomes a vector of its letter sequences, weighted by how few of the learned
documents hold them (TF-IDF) and scaled to length 1. The vectors of each language are
clustered by their angle, so a language with several kinds of text gets several
centroids. A document is given the language of the nearest one; it counts as rejected
if it lies farther from it than nearly all the documents that the centroid was made of.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.session import add_package, run_dir, write_table

#: The most documents that are learned from, in all and of one language.
MAX_LEARNED = 12_000
MAX_OF_LANGUAGE = 1_000
CENTROIDS = 4
#: The share of a language's learned documents that lie within its distance limit.
WITHIN = 0.995

#: Sequences of one to three characters are counted in ``2 ** BIN_BITS`` bins, by a hash.
BIN_BITS = 13
BINS = 1 << BIN_BITS
#: Characters looked at together, so that a long text takes no more memory than this.
PIECE = 1 << 20
#: Texts whose vectors are held at once.
GROUP = 256

NO_LANGUAGE = "und"

_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """Each code point itself if it is a letter, else 0."""
    if not _LETTERS:
        is_letter = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
        _LETTERS.append(np.arange(0x110000, dtype=np.uint64) * is_letter)
    return _LETTERS[0]


def count_sequences(text: str) -> np.ndarray:
    """How often each bin's letter sequences occur in ``text``, whatever their case.

    Everything but letters counts as a space. A sequence lies in one word: it may begin or
    end with the space beside it, but has none within and isn't spaces alone.
    """
    counts = np.zeros(BINS, np.int64)
    for at in range(0, len(text), PIECE):
        known = min(at, 2)  # the last characters of the piece before, already counted
        piece = f"{' ' * (at == 0)}{text[at - known : at + PIECE]}{' ' * (at + PIECE >= len(text))}"
        one = _letters()[np.frombuffer(piece.lower().encode("utf-32-le", "replace"), "<u4")]
        two = one[:-1] << np.uint64(21) | one[1:]
        three = two[:-1] << np.uint64(21) | one[2:]
        keys = np.concatenate([one[known:][one[known:] > 0], two[max(0, known - 1) :][two[max(0, known - 1) :] > 0], three[one[1:-1] > 0]])
        bins = (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BIN_BITS)
        counts += np.bincount(bins.astype(np.int64), minlength=BINS)
    return counts


def vectors(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1, one per row of ``counts``; zeros for a text without letters."""
    weighted = np.log1p(counts, dtype=np.float32) * rarity
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def cluster(x: np.ndarray, k: int, steps: int = 20) -> np.ndarray:
    """Up to ``k`` centroids of length 1 of the rows of ``x``, by their cosine."""
    centroids = x[:1]
    while len(centroids) < min(k, len(x)):  # start from the row that is farthest from all so far
        centroids = np.vstack([centroids, x[np.argmin((x @ centroids.T).max(axis=1))]])
    for _ in range(steps):
        nearest = (x @ centroids.T).argmax(axis=1)
        sums = np.stack([x[nearest == i].sum(axis=0) for i in np.unique(nearest)])
        moved = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        if moved.shape == centroids.shape and np.allclose(moved, centroids):
            break
        centroids = moved
    return centroids


@dataclass
class Languages:
    """Centroids, row by row with the language and distance limit of each."""

    names: list[str]
    centroids: np.ndarray
    limits: np.ndarray
    rarity: np.ndarray

    def nearest(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language of each text, the cosine to its centroid, and whether it is too far from it."""
        counts = np.stack([count_sequences(t) for t in texts])
        if not self.names:
            return [NO_LANGUAGE] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        cosines = vectors(counts, self.rarity) @ self.centroids.T
        best, letters = cosines.argmax(axis=1), counts.any(axis=1)
        score = np.where(letters, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float)
        return [self.names[b] if some else NO_LANGUAGE for b, some in zip(best, letters)], score, ~letters | (1 - score > self.limits[best])


def held_out() -> Column:
    """A fixed third of the documents, by id, that is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _sample(docs: DataFrame, most: int, of_language: int) -> DataFrame:
    """``lang, place, text`` of at most ``most`` documents, as many of each language as there are.

    They are drawn by a hash of the id: first about twice the number needed, so that a
    language with most of the documents is not sorted in one task, then the exact number.
    Both the languages' shares and the drawn ids are bounded, so they can be broadcast.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    known = known.select(F.col("doc_id").alias("drawn_id"), F.col("lang").alias("of"), F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)).alias("lot"))
    shares = known.groupBy("of").count().orderBy(F.desc("count"), "of").limit(most)
    shares = shares.select(F.col("of").alias("large"), ((1 << 30) * (2.0 * of_language + 100) / F.col("count")).alias("highest"))
    few = known.join(F.broadcast(shares), (F.col("of") == F.col("large")) & (F.col("lot") <= F.col("highest")))
    order = Window.partitionBy("of").orderBy("lot", "drawn_id")
    drawn = few.withColumn("place", F.row_number().over(order)).where(F.col("place") <= of_language).orderBy("place", "of").limit(most)
    drawn = drawn.select("drawn_id", "of", "place").dropDuplicates(["drawn_id", "of"])
    return docs.join(F.broadcast(drawn), (F.col("doc_id") == F.col("drawn_id")) & (F.col("lang") == F.col("of"))).select("lang", "place", F.col("text").cast("string").alias("text"))


def _bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [count_sequences(t) for t in batch.column(2).to_pylist()]
        used = [np.flatnonzero(c) for c in counts]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(used, pa.list_(pa.int64())), pa.array([c[u] for c, u in zip(counts, used)], pa.list_(pa.int64()))],
                                         names=["lang", "place", "bins", "counts"])


def fit(docs: DataFrame, most: int = MAX_LEARNED, of_language: int = MAX_OF_LANGUAGE, k: int = CENTROIDS) -> Languages:
    """Learn the languages of ``docs`` (``doc_id, text, lang``) from those that are not held out.

    ``most`` and ``of_language`` bound the documents learned from. Each language is
    clustered in a task of its own. Rows without a language, text or id teach nothing; a
    repeated row counts as often as it occurs. Without any usable row nothing is learned.
    """
    spark = docs.sparkSession
    add_package(spark)
    sample = _sample(docs, most, of_language).mapInArrow(_bins, "lang string, place int, bins array<long>, counts array<long>")
    sample = write_table(sample, run_dir(spark, "languages"), "sample")
    n = sample.count()
    holders = sample.select(F.explode("bins").alias("bin")).groupBy("bin").count().toPandas()
    held_by = np.bincount(holders["bin"].astype(int), holders["count"], BINS)
    rarity = (np.log((n + 1) / (held_by + 1)) + 1).astype(np.float32)

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((len(rows), BINS), np.float32)
        for i, (bins, found) in enumerate(zip(*(rows.sort_values("place")[c] for c in ("bins", "counts")))):
            counts[i, bins] = found
        x = vectors(counts[counts.any(axis=1)], rarity)
        if not len(x):
            return pd.DataFrame({"lang": [], "centroid": [], "limit": []})
        found = cluster(x, k)
        limit = np.quantile(1 - (x @ found.T).max(axis=1), WITHIN)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(found), "limit": float(limit)})

    learned = sample.groupBy("lang").applyInPandas(centroids, "lang string, centroid array<float>, limit double").toPandas().sort_values("lang", kind="stable")
    return Languages(learned["lang"].tolist(), np.array(learned["centroid"].tolist(), np.float32).reshape(-1, BINS), learned["limit"].to_numpy(float), rarity)


def detect(text: Column, languages: Languages) -> Column:
    """The language of a text, as ``struct<lang, score, rejected>``.

    ``score`` is the cosine to the nearest centroid, 0 to 1. ``rejected`` says that the
    text lies farther from it than the language's documents do; ``lang`` is the nearest
    language all the same. A text that is null or has no letter is ``und``, with score 0
    and rejected. Texts are read whole, whatever their length.
    """

    @F.arrow_udf("lang string, score double, rejected boolean")
    def nearest(texts: pa.Array) -> pa.Array:
        found: tuple[list, list, list] = ([], [], [])
        for at in range(0, len(texts), GROUP):
            for all_rows, rows in zip(found, languages.nearest([t or "" for t in texts[at : at + GROUP].to_pylist()])):
                all_rows.extend(rows)
        return pa.StructArray.from_arrays([pa.array(found[0], pa.string()), pa.array(found[1], pa.float64()), pa.array(found[2], pa.bool_())], ["lang", "score", "rejected"])

    return nearest(text.cast("string"))
