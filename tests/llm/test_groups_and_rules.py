"""Near-duplicate groups, quality rules and source mixing against brute force."""

import math
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import mixing, quality_rules, simhash
from tidemark.operators.components import connected_components
from tidemark.session import run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _find(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


def _groups(nodes, linked):
    parent = {n: n for n in nodes}
    for a, b in linked:
        a, b = _find(parent, a), _find(parent, b)
        parent[max(a, b)] = min(a, b)
    return {n: _find(parent, n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(40)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), run_dir(spark, "test"))
    truth = _groups({x for e in edges for x in e}, edges)
    alone = {a for a, b in edges if a == b} - {x for a, b in edges if a != b for x in (a, b)}
    assert {r.node: r.component for r in got.collect()} == {n: c for n, c in truth.items() if n not in alone}
    assert connected_components(spark.createDataFrame([], "a long, b long"), run_dir(spark, "test")).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "The quick brown Fox jumps over the lazy dog the quick brown fox".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint("The quick\tbrown Fox jumps over the lazy dog the\n quick brown fox ") == expected
    assert simhash.fingerprint("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_linked_fingerprints_equal_all_pairs(spark):
    rng = random.Random(6)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for p in list(prints):
        for bits in (1, 2, 3, 4):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), bits)))
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    got = simhash.linked_prints(spark.createDataFrame([(p,) for p in prints], "print long"))
    near = {(a, b) for i, a in enumerate(prints) for b in prints[i + 1 :] if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert {(min(r), max(r)) for r in got.collect()} == near
    with pytest.raises(ValueError):
        simhash.linked_prints(got, 4)


def test_growing_tables_are_not_broadcast(spark, tmp_path):
    spark.range(100).select("id", F.xxhash64("id").alias("print")).write.parquet(f"{tmp_path}/prints")
    stored = spark.read.parquet(f"{tmp_path}/prints")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan(simhash.linked_prints(stored.select("print")))
    assert "Broadcast" not in plan(simhash.near_duplicates(stored.select(F.col("id").alias("doc_id"), F.col("print").cast("string").alias("text"))))


def test_groups_of_odd_rows(spark):
    rows = [(5, "a b c d", 1), (3, "A b  c d", 2), (3, "A b  c d", 2), (9, None, 3), (8, "", 4), (7, "something else here now", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_id int")
    got = Counter((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == Counter([(5, 3), (3, 3), (3, 3), (9, 8), (8, 8), (7, 7)])
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 7, 8]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_every_group_keeps_a_row_whatever_its_ids(spark):
    rows = [(None, "only here and nowhere else"), (None, "twice without an id"), (None, "twice without an id"), (None, "also with an id"), (4, "also with an id")]
    rows += [(5, "one text of this id"), (5, "quite another text here"), (6, "quite another text here"), (7, "one text of this id")]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(None, "only here and nowhere else"), (None, "twice without an id"), (4, "also with an id"), (5, "one text of this id"), (5, "quite another text here")]
    assert Counter(map(tuple, kept.collect())) == Counter(expected)


def test_counts_of_the_quality_rules(spark):
    rng = random.Random(7)
    parts = ["a", "b", "c", "Dé", "é#", " ", "  ", "\n", "\t", "|", "$$$", "\x0b", "\x1c", "x y z"]
    texts = ["".join(f"{rng.choice(parts)}{rng.choice([' ', '', chr(10)])}" for _ in range(rng.randint(0, 60))) for _ in range(400)] + [None, "", " ", "a b", "a a a a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_rules.measure(docs, "m").collect():
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.m.n_words, r.m.word_chars, r.m.n_symbols, r.m.n_dup_lines, r.m.n_repeat_words) == expected, text


def test_binomial_bound_is_exact(spark):
    cases = [(0, 50, 0.02), (3, 400, 0.02), (10, 1000, 0.02), (900, 50_000, 0.02), (5, 5, 0.9), (30, 100, 0.02)]
    for k, n, p in cases:
        exact = sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log(1 - p)) for i in range(k + 1))
        row = spark.createDataFrame([(k, n)], "k long, n long").select(quality_rules.binomial_cdf(F.col("k"), F.col("n"), p)).first()
        assert row[0] == pytest.approx(exact if k < n * p else 1.0, rel=1e-6)


def test_rules_reject_junk_only_where_labels_prove_it_safe(spark):
    rng = random.Random(8)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80))
    junk = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) + "$$$" for _ in range(80))
    rows = [(i, prose(), "en", "x") for i in range(400)] + [(1000 + i, junk(), lang, None) for i in range(20) for lang in ("en", None)]
    rows += [(5000, None, None, None), (5001, "", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, rule_level string")
    labels = spark.createDataFrame([(i, 1) for i in range(400)] + [(1000, 0), (7777, None)], "doc_id long, quality int")
    got = quality_rules.apply_rules(docs, labels).collect()
    kept = Counter((r.lang, r.doc_id >= 1000, r.quality.kept) for r in got if r.text)
    assert kept == {("en", False, True): 400, ("en", True, False): 20, (None, True, True): 20}
    assert [r.quality.kept for r in got if not r.text] == [False, False]
    assert quality_rules.apply_rules(docs, labels.limit(0)).where("quality.kept").count() == 440
    assert quality_rules.apply_rules(docs.limit(0), labels).count() == 0


def test_targets_share_the_excess_by_weight(spark):
    sizes = {"a": 10, "b": 1000, "c": 5, "d": 400, None: 3}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    weight = dict(zip(["a", "b", "c", "d", None], (5, 2, 1, 5, 2)))
    full: dict = {}
    while True:
        rest = [s for s in sizes if s not in full]
        left = sum(sizes.values()) - sum(full.values())
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] > 3 * sizes[s]]
        if not over:
            break
        full |= {s: 3.0 * sizes[s] for s in over}
    assert got == pytest.approx(full | share)


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(["w"] * rng.randint(1, 30)), rng.choice(["a", "a", "a", "b", None]), 0) for i in range(3000)] + [(9000, None, "b", 0), (9001, "", "z", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, plan_copy int")
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    for source in ("a", "b", None, "z"):
        own = [r for r in got if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 30
        assert max(r.copies for r in own) <= 3
    again = mixing.repeat_documents(docs)
    assert again.columns == docs.columns
    assert Counter(r.doc_id for r in again.collect()) == Counter({r.doc_id: r.copies for r in got if r.copies})
    assert mixing.mix(docs.limit(0)).count() == 0
