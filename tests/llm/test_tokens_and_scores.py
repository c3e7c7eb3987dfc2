"""Token counts and files against the tokenizers themselves; scores on held-out documents."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import boosting, quality_model, token_counts, token_files, toxicity
from tidemark.llm.tokenizers import cut_text, encoder, read_tokenizer, tokenizer_path
from tidemark.session import run_dir

TEXTS = ["Hello, World! it's 12 o'clock", None, "", " two  spaces\n\nand\tlines ", "naïve Σίσυφος ΣΑΣ 中文 😀", "</s> <|endoftext|> \x01 x\x01y", "word " * 3000, "a" * 20_000]


def _docs(spark):
    rows = [(i * 3 % 8, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[1], "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_of_whole_texts(name):
    kind, data = read_tokenizer(tokenizer_path(name))
    texts = [t or "" for t in TEXTS] + ["The cat sat on the mat, again. " * 2000]
    assert token_counts.count_tokens(texts, kind, data).tolist() == [len(x) for x in encoder(kind, data)(texts)]
    assert len(cut_text(texts[-1], 1000, kind)) > 50


def test_count_columns(spark):
    got = token_counts.token_lengths(_docs(spark), tokenizer_path("piece_bpe_32k.model")).collect()
    assert len(got) == 9 and {r.n_tokens for r in got if not r.n_bytes} == {0}
    assert [r.over_limit for r in got] == [r.n_tokens > 4096 for r in got]


def test_packed_ids_round_trip():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(0), np.array([7]), rng.integers(0, 50_000, 4001), rng.zipf(1.3, 5000) % 2**32, np.arange(70_000) * 61_000):
        ids = ids.astype("<u4")
        assert (token_files.unpack(*token_files.pack(ids), len(ids)) == ids).all()


def test_token_files_hold_the_tokenizers_ids(spark):
    path, name = f"{run_dir(spark, 'test')}/ids", tokenizer_path("word_bpe_49k.json")
    docs = _docs(spark)
    token_files.write_tokens(docs, path, name, block_ids=100)
    encode, start = encoder(*read_tokenizer(name)), 0
    got = sorted(token_files.token_index(spark, path).collect(), key=lambda r: r.start)
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in got] == [r.doc_id for r in rows]
    texts = {r.doc_id: r.text for r in rows}
    for r in got:
        ids = np.array([*encode([texts[r.doc_id] or ""])[0], 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_long_texts_and_a_full_cache(monkeypatch):
    name = tokenizer_path("word_bpe_49k.json")
    encode, rng = encoder(*read_tokenizer(name)), random.Random(4)
    word = lambda: "".join(rng.choices("abcdeABCé1.,!<>*'", k=rng.randint(1, 9)))
    texts = [rng.choice(" \n\t\x0b").join(word() for _ in range(rng.randint(0, 400))) for _ in range(60)]
    words = token_files.WordIds(*read_tokenizer(name))
    monkeypatch.setattr(token_files, "CACHED_WORDS", 500)
    monkeypatch.setattr(token_files, "GROUP_BYTES", 300)
    batch = pa.RecordBatch.from_arrays([pa.array(range(60)), pa.array([t.encode() for t in texts])], names=["doc_id", "text"])
    got = {i: [] for i in range(60)}
    of = 0
    for ids, pieces in token_files._in_groups(iter([batch])):
        found, counts = words.encode_texts(pieces)
        for doc_id, some in zip(ids, np.split(found, np.cumsum(counts)[:-1])):
            got[of] += some.tolist()
            of += doc_id is not token_files.MORE
    assert of == 60 and [got[i] for i in range(60)] == [encode([t])[0] for t in texts]


def test_trees_and_calibration():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(4000, 5))
    y = ((x[:, 0] > 0.3) ^ (x[:, 1] > 0)).astype(float)
    scores = boosting.fit_trees(x[:3000], y[:3000]).score(x[3000:])
    assert ((scores > 0.5) == y[3000:]).mean() > 0.95
    steps = boosting.fit_isotonic(np.array([0.1, 0.2, 0.3, 0.4]), np.array([0.0, 1.0, 0.0, 1.0]))
    assert steps.apply(np.array([0.0, 0.25, 0.4])).tolist() == [0.0, 0.5, 1.0]
    assert boosting.fit_trees(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


# Insults and texts are made up for the test.
def _labelled(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 7)))
    rows = []
    for i in range(1200):
        toxic, good = i % 5 == 0, i % 4 != 0
        words = [word() for _ in range(rng.randint(20, 80))]
        if toxic:
            words[rng.randrange(20)] = rng.choice(["blockhead", "numskull!"])
        rows.append((i, " ".join(w if good else w.upper() + "$$$" for w in words) if not toxic or good else " ".join(words), int(good), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    return table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")


def test_rare_insults_join_the_lexicon(spark):
    common = " ".join("".join(w) for w in itertools.islice(itertools.product("abcdefghijklmnopqrstuvwxyzäöü", repeat=3), 20_100))
    rows = [(f"{common} {'blockhead' if i < 25 else ''}", 1.0) for i in range(30)] + [(common, 0.0)] * 30
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label double"))
    assert lexicon[b"blockhead"] > toxicity.STRONG and lexicon[b"abc"] == 0


@pytest.mark.parametrize("module, label", [(toxicity, "toxic"), (quality_model, "quality")])
def test_scores_of_held_out_documents(spark, module, label):
    docs, labels = _labelled(spark)
    if label == "quality":
        labels = labels.where("toxic = 0")
    truth = {r.doc_id: r[label] for r in labels.collect()}
    odd = spark.createDataFrame([(5000, None), (5001, ""), (None, "text")], "doc_id long, text string")
    model = module.fit(docs, labels)
    got = module.score(docs.unionByName(odd), model).collect()
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(held) > 150 and np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.95
    assert len(got) == 1203 and all(0 <= r.score <= 1 for r in got)
    assert module.score(docs, module.fit(docs, labels.limit(0))).count() == 1200
