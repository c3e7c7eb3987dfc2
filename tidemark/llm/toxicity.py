"""A toxicity score for documents: boosted trees over insults and how they are put.

The lexicon is learned first, from labelled documents: words, and beginnings of words
for languages that build them from stems, which toxic documents use far more often than
others. Each has a weight, the logarithm of how many times more often. A text's
features are how dense such words are in it, how strong, how many stand near a
second-person word or are hidden by look-alike characters, and its rates of capitals,
punctuation and disguised words. Isotonic calibration turns the trees' scores into
probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.boosting import Steps, Trees, fit_isotonic, fit_trees, out_of_fold
from tidemark.llm.labelled import MAX_LABELLED, held_out, training_texts
from tidemark.session import add_package

TOXIC_FROM = 0.3
#: A term joins the lexicon if its log-likelihood ratio between toxic and other documents
#: is above this: about one chance in ten million for a term that does not differ.
MIN_RATIO = 28.0
MIN_STEM = 5
MAX_STEM = 10
STRONG = 2.0
NEAR_WORDS = 5
SECOND_PERSON = frozenset(w.encode() for w in "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos ti tú usted ustedes vosotros".split())

_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_TO_SPACE = bytes.maketrans(_MARKS, b" " * len(_MARKS))
#: Characters that stand in for letters, and the letters.
_LOOKALIKE = bytes.maketrans(b"013457@$!", b"oieastasi")
_DISGUISED = re.compile(rb"[A-Za-z][0-9@$!*][A-Za-z]")
_CAPITALS = re.compile(rb"[A-Z]")
N_FEATURES = 11


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().translate(_TO_SPACE).split()


def terms_of(word: bytes) -> list[bytes]:
    """The word, marked by a space at its end, and its beginnings, longest first."""
    return [word + b" ", *(word[:k] for k in range(min(len(word) - 1, MAX_STEM), MIN_STEM - 1, -1))]


class Lexicon(dict):
    """Weights of words; that of a new word is its longest term's, 0 without one."""

    def __init__(self, terms: dict[bytes, float]):
        super().__init__()
        self.terms = terms

    def __missing__(self, word: bytes) -> float:
        if len(self) > 500_000:
            self.clear()
        self[word] = weight = next((self.terms[t] for t in terms_of(word) if t in self.terms), 0.0)
        return weight

    def __reduce__(self):
        return Lexicon, (self.terms,)


def features(texts: list[bytes], lexicon: Lexicon) -> np.ndarray:
    """One row per text; zeros for an empty one."""
    rows = np.zeros((len(texts), N_FEATURES))
    for i, text in enumerate(texts):
        words = words_of(text)
        if not words:
            continue
        n, hidden = len(words), 0
        weights = list(map(lexicon.__getitem__, words))
        at = [k for k, w in enumerate(weights) if w > STRONG] if max(weights) > STRONG else []
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, k - NEAR_WORDS) : k + NEAR_WORDS + 1]) for k in at)
        disguised = len(_DISGUISED.findall(text))
        if disguised:
            hidden = sum(lexicon[w] > STRONG for w in words_of(text.lower().translate(_LOOKALIKE))) - len(at)
        marks = len(text) - len(text.translate(None, _MARKS))
        capitals = len(_CAPITALS.findall(text))
        rows[i] = (len(at) / n, len(at), len({words[k] for k in at}), max(weights), sum(weights) / n, near / n, max(0, hidden),
                   disguised / n, capitals / len(text), marks / len(text), np.log(n))
    return rows


def _count(texts: DataFrame, terms_in: Callable[[set[bytes]], set[bytes]]) -> DataFrame:
    """``term, toxic, other``: in how many toxic and other texts of the sample each term occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter[bytes], Counter[bytes]] = Counter(), Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[int(label)].update(terms_in(set(words_of((text or "").encode("utf-8", "replace")))))
            for label, n in enumerate(counts):
                columns = [pa.array(list(n), pa.binary()), pa.array([label] * len(n), pa.int32()), pa.array(list(n.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["term", "label", "n"])

    of = lambda label: F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0))
    counted = texts.select("text", "label").mapInArrow(run, "term binary, label int, n long")
    return counted.groupBy("term").agg(of(1).alias("toxic"), of(0).alias("other"))


def learn_lexicon(texts: DataFrame) -> Lexicon:
    """Weights of the terms that set toxic documents apart, from a sample ``text, label``.

    A word that begins like a toxic term but is no more common in toxic documents than
    elsewhere gets its own, lower weight.
    """
    n_of = {bool(r["label"]): r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, other = n_of.get(True, 0), n_of.get(False, 0)
    if not toxic or not other:
        return Lexicon({})
    weight = lambda x, y: float(np.log((x + 0.5) / (toxic + 1) * (other + 1) / (y + 0.5)))
    weights = lambda df: {bytes(r["term"]): weight(r["toxic"], r["other"]) for r in df.collect()}
    x, y = F.col("toxic"), F.col("other")
    expected = (x + y) * (toxic / (toxic + other))
    ratio = 2 * (x * F.log(x / expected) + F.when(y > 0, y * F.log(y / (x + y - expected))).otherwise(0.0))
    found = weights(_count(texts, lambda words: {t for w in words for t in terms_of(w)}).where((x > expected) & (ratio >= MIN_RATIO)))
    alike = lambda words: {w + b" " for w in words if not found.keys().isdisjoint(terms_of(w))}
    return Lexicon(weights(_count(texts, alike).where(y >= 3)) | found)


def fit(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> tuple[Lexicon, Trees, Steps]:
    """Learn lexicon, trees and calibration from at most ``most`` labelled documents."""
    add_package(docs.sparkSession)
    texts = training_texts(docs, labels, "toxic", most).persist()
    lexicon = learn_lexicon(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features([(t or "").encode("utf-8", "replace") for t in batch.column(1).to_pylist()], lexicon)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(list(x), pa.list_(pa.float64()))], names=["doc_id", "label", "x"])

    rows = texts.mapInArrow(run, "doc_id long, label double, x array<double>").toArrow().sort_by("doc_id")
    texts.unpersist()
    x, y = np.array(rows["x"].to_pylist()).reshape(rows.num_rows, N_FEATURES), rows["label"].to_numpy()
    return lexicon, fit_trees(x, y), fit_isotonic(out_of_fold(x, y), y)


def score(docs: DataFrame, model: tuple[Lexicon, Trees, Steps]) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``score`` is the calibrated probability that the text is toxic; null and empty
    texts get that of a text without words. ``predicted`` is 1 from ``TOXIC_FROM`` on.
    """
    add_package(docs.sparkSession)
    lexicon, trees, steps = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features([(t or "").encode("utf-8", "replace") for t in batch.column(1).to_pylist()], lexicon)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(steps.apply(trees.score(x)))], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
