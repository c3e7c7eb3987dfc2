"""Text rearrangement, language and whitening against plain versions of themselves."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import jobs, language, middle, whitening

# All texts and vectors are made up for the tests.
TEXTS = [None, "", "a", "é", "中文😀x", "a<P>b", "<S", "x<", "P>y", "퟿\n\t ", "naïve Σίσυφος 😀😀 " * 7, "ab😀" * 100_000]


def _rearranged(doc_id, text):
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    text = text or ""
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_rearranged_texts(spark):
    texts = [t for t in TEXTS for _ in range(12)]
    rows = [(i if i else None, t, "old", 1) for i, t in enumerate(texts)] + [(5, TEXTS[4], "old", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, example string, cuts int")
    made = middle.rearrange(docs)
    assert made.columns == ["doc_id", "text", "cuts", "example"]
    got = made.withColumn("back", middle.restore(F.col("example.form"), F.col("example.output"))).collect()
    assert len(got) == len(rows) and {r.example.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert tuple(r.example) == _rearranged(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert middle.rearrange(docs.limit(0)).count() == 0


def test_character_ends_in_every_place():
    text = "a😀é中" * 5
    data = np.frombuffer(text.encode(), np.uint8)
    for start in range(4):  # every position within a 64-bit number
        characters = middle.Characters(data[: len(data) - [0, 3, 5, 9][start]])
        whole = text[: len(text) - start]
        ends = np.cumsum([len(c.encode()) for c in whole])
        assert characters.after(np.arange(len(whole) + 1)).tolist() == [0, *ends]
        assert characters.before(np.array([0, *ends])).tolist() == list(range(len(whole) + 1))


def _speech(letters, rng, n):
    words = ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(30)]
    return [" ".join(rng.choices(words, k=rng.randint(5, 60))) for _ in range(n)]


def test_languages_of_held_out_documents(spark):
    rng = random.Random(5)
    texts = [("xx", t) for _ in range(2) for t in _speech("abcdefg", rng, 150)] + [("yy", t) for t in _speech("efghijk", rng, 300)] + [("中", t) for t in _speech("中文字符号", rng, 60)]
    rows = [(i, t, lang) for i, (lang, t) in enumerate(texts)]
    odd = [(9000, None, "xx"), (9001, "", None), (9002, "12 345 !", "yy"), (None, rows[0][1], "xx"), (0, rows[0][1], "xx"), (9003, "Ωμέγα ψυχή", None), (9004, rows[1][1].upper() * 3000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    languages = language.fit(docs)
    assert set(languages.names) == {"xx", "yy", "中"} and languages.names.count("xx") > 1
    got = docs.select("doc_id", "lang", language.held_out().alias("held"), language.detect(F.col("text"), languages).alias("found")).collect()
    held = [r for r in got if r.held and r.lang and r.doc_id < 9000]
    assert len(held) > 150 and np.mean([r.found.lang == r.lang for r in held]) > 0.97
    assert all(0 <= r.found.score <= 1 for r in got) and len(got) == len(rows) + len(odd)
    found = {r.doc_id: r.found for r in got}
    assert all(tuple(found[i]) == ("und", 0.0, True) for i in (9000, 9001, 9002))
    assert found[9003].rejected and found[9003].lang in languages.names
    assert found[9004].lang == "xx" and found[None].lang == "xx"
    nothing = language.fit(docs.limit(0))
    assert {r[0].lang for r in docs.select(language.detect(F.col("text"), nothing)).collect()} == {"und"}


def test_sequences_of_long_texts_are_counted_once(monkeypatch):
    text = "Ab cd, efg 中é " * 20
    whole = language.count_sequences(text)
    monkeypatch.setattr(language, "PIECE", 7)
    assert (language.count_sequences(text) == whole).all()
    assert whole.sum() == 20 * (9 + 13 + 9)  # letters; pairs and triples, which include the spaces beside a word


def _white(x, k):
    """Deviations, whitened values and shares by numpy's own eigenvectors."""
    n, sums = len(x), x.sum(axis=0)
    centred = (x * n - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    return ((x * n - sums) ** 2).sum(axis=1), centred @ vectors / np.sqrt(values), values


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 12)) * np.linspace(0.2, 3, 12) + 5
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(7, x[7].tolist(), "x")]
    bad = [(500, None, "x"), (501, [math.nan] * 12, "x"), (502, [None] + [1.0] * 11, "x"), (503, [math.inf] + [1.0] * 11, "x"), (504, [1.0], "x"), (505, [], "x")]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, white string").repartition(5)
    model = whitening.fit(table, 6)
    got = sorted(whitening.whiten(table, model).collect(), key=lambda r: r.vec_id)
    kept = sorted(rows)
    assert [r.vec_id for r in got] == [r[0] for r in kept]
    longs = np.floor(64 * np.array([r[1] for r in kept], np.float32).astype(float)).astype(np.int64) + 1_000_000
    deviation, white, values = _white(longs, 6)
    assert [r.white.deviation for r in got] == deviation.tolist()
    assert np.allclose(np.abs([r.white.components for r in got]), np.abs(white), atol=1e-9)
    assert np.allclose(model.values, values, rtol=1e-12) and model.identity_error < 1e-10
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<double>")
    assert [r.white.components for r in whitening.whiten(same, whitening.fit(same)).collect()] == [[]] * 3
    assert whitening.whiten(table.limit(0), whitening.fit(table.limit(0))).count() == 0


@pytest.mark.parametrize("values", [np.linspace(1, 9, 40), np.repeat([9.0, 5.0, 5.0 - 1e-13, 1.0], 10), np.r_[np.zeros(30), 1e-6, np.arange(1, 10)], np.ones(40)])
def test_strongest_eigenvectors(values):
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(40, 40)))[0]
    v = (q * values) @ q.T
    v = (v + v.T) / 2
    found, vectors = whitening.strongest(v, 16)
    expected = np.sort(values[values > 0])[::-1][:16]
    assert np.allclose(found, expected, atol=1e-12)
    assert np.abs(v @ vectors - vectors * found).max() < 1e-11
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-13


def test_job_columns(spark, sf001):
    made = jobs.middle_examples(spark, sf001)
    assert made.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    assert {r.doc_id: r.restored_sha256 for r in made.collect()} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}
    white = jobs.white_components(spark, sf001)
    assert dict(white.dtypes) == {"vec_id": "bigint", "component": "int", "n": "bigint", "deviation": "bigint", "whitened": "double", "explained": "double", "identity_error": "double"}
    first = white.where("vec_id = (SELECT 0L)").orderBy("component").collect()
    assert [r.component for r in first] == list(range(1, 33)) and first[0].explained >= first[1].explained > 0
    assert document_columns(jobs.document_languages(spark, sf001)) == len(texts)


def document_columns(found):
    assert found.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    return found.count()
