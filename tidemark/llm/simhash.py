"""Groups of near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint is the majority vote, bit by bit, of the hashes of the text's word
shingles. Two documents are linked if their fingerprints differ in at most three
bits; a group is what links connect.

Candidates come from deletion variants. Of a fingerprint's two 32-bit halves, one
differs in at most one bit whenever the whole differs in at most three. So each half
is indexed as it is, and once for each of its bits with that bit removed. A pair
whose halves are equal meets under the plain half; one whose halves differ in one bit
meets under the variant without this bit, the fingerprint with a 0 there on the left
side of the join and the one with a 1 on the right. The join is an equality join, and
the full distance is checked on every pair that it finds. Equal fingerprints are
merged before, so exact copies cost one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.memory import then_release
from tidemark.llm.text import free_name
from tidemark.operators.components import connected_components
from tidemark.session import add_package, run_dir, write_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as an unsigned 64-bit number; 0 without words.

    Words are lower-cased in A-Z. A text with fewer words than a shingle has its whole
    word sequence as the only shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist())), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
        more = batch.schema.names[2:]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64)), *batch.columns[2:]], names=["doc_id", "print", *more])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, **more: Column) -> DataFrame:
    """``doc_id, print`` of every row of ``docs``, and ``more`` long columns; the fingerprint as a signed long."""
    add_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *(c.alias(name) for name, c in more.items()))
    schema = ", ".join(f"{name} long" for name in ("doc_id", "print", *more))
    return rows.mapInArrow(lambda batches: then_release(_fingerprints(batches, shingle_words)), schema)


def _keys(bit: int) -> Column:
    """Index keys of ``print``: both halves, and each half without each bit that equals ``bit``.

    A key is the half's 32 bits, above them the removed bit (32: none) and the half.
    """
    keys = []
    for half in (0, 1):
        value = F.shiftrightunsigned("print", 32 * half).bitwiseAND(F.lit(0xFFFFFFFF))
        without = lambda i: value - bit * F.call_function("shiftleft", F.lit(1).cast("long"), i)
        place = lambda i: (i.cast("long") + half * 64) * (1 << 32)
        at = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda i: F.getbit(value, i) == bit)
        keys += [F.array(value + place(F.lit(32))), F.transform(at, lambda i: without(i) + place(i))]
    return F.explode(F.concat(*keys))


def linked_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: pairs of the distinct fingerprints in ``prints`` at most ``max_bits`` apart.

    ``max_bits`` is 3 at most: beyond it, both halves could differ in two bits.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"two halves and one removed bit find at most {MAX_BITS} differing bits")
    left = prints.select(_keys(0).alias("key"), F.col("print").alias("a"))
    right = prints.select(_keys(1).alias("key"), F.col("print").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    plain = F.shiftright("key", 32).bitwiseAND(F.lit(63)) == 32
    # Keys are made inside the query, so a small stored table can turn into one that no broadcast bears.
    return left.join(right.hint("merge"), "key").where(near & (~plain | (F.col("a") < F.col("b")))).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, print, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own
    included. Texts without words share the fingerprint 0 and are linked like others.
    All tables here grow with the corpus, so none is broadcast, however small it is today.
    """
    folder = run_dir(docs.sparkSession, "simhash")
    rows = write_table(fingerprints(docs, shingle_words), folder, "prints")
    distinct = write_table(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), folder, "distinct")
    pairs = linked_prints(distinct.select("print"), max_bits)
    first = lambda side: distinct.select(F.col("print").alias(side), F.col("first_id").alias(f"{side}_id")).hint("merge")
    edges = pairs.join(first("a"), "a").join(first("b"), "b").select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    groups = connected_components(edges, folder)
    named = distinct.join(groups.hint("merge"), F.col("first_id") == F.col("node"), "left").select("print", F.coalesce("component", "first_id").alias("component_id"))
    return rows.join(named.hint("merge"), "print").select("doc_id", "print", "component_id")


def keep_first(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest ``doc_id``.

    Rows without a ``doc_id`` come last. Different texts that share a ``doc_id`` are
    documents of their own, told apart by a hash of the text; of repeated rows, one stays.
    """
    folder = run_dir(docs.sparkSession, "simhash")
    text_hash = F.xxhash64(F.col("text").cast("string"))
    rows = fingerprints(docs, text_hash=text_hash).groupBy("print", "doc_id", "text_hash").agg(F.count("*").alias("rows"))
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "rows"))
    distinct = write_table(rows.groupBy("print").agg(least.alias("first")), folder, "distinct")
    groups = connected_components(linked_prints(distinct.select("print")), folder)
    named = distinct.join(groups.hint("merge"), F.col("print") == F.col("node"), "left")
    firsts = named.groupBy(F.coalesce("component", "print")).agg(F.min("first").alias("first"))
    at, key = free_name(docs, "kept_id"), free_name(docs, "kept_hash")
    kept = write_table(firsts.select(F.col("first.doc_id").alias(at), F.col("first.text_hash").alias(key), F.col("first.rows").alias("rows")), folder, "kept")
    # Both sides grow with the corpus, so neither is broadcast, however small it is today.
    same = F.col("doc_id").eqNullSafe(F.col(at)) & (text_hash == F.col(key))
    first = docs.join(kept.select(at, key).hint("merge"), same, "left_semi")
    return first if kept.where("rows > 1").isEmpty() else first.withColumn(key, text_hash).dropDuplicates(["doc_id", key]).drop(key)
