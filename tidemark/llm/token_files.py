"""Token ids of a corpus in compact binary files, and reading them back.

Documents are sorted by id and encoded partition by partition. A partition's ids are
stored in blocks of about a million, one row of a Parquet table each, so that Spark's
committer makes retried tasks harmless and any store that Spark reaches will do.

Within a block, ids are ranked by their frequency in it and the ranks are stored in one
to four bytes each. The byte counts, two bits a rank, stand in a separate control
stream: a lookup of each control byte gives the lengths of four ranks, and with them
numpy places all data bytes at once. The block carries its table from rank to id.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.memory import then_release
from tidemark.llm.text import text_of
from tidemark.llm.tokenizers import encoder, read_tokenizer, word_ends
from tidemark.session import add_package

BLOCK_IDS = 1 << 20
#: Bytes of text that are encoded together.
GROUP_BYTES = 1 << 22
#: Words that a worker keeps encoded.
CACHED_WORDS = 500_000
#: A word and the marks that often follow it. Tokenizers that drop white space keep them
#: apart from letters. Words with ``<`` may hold a special token and are not parted.
STEM_AND_MARKS = r"^(?P<stem>[^<]*[A-Za-z])(?P<marks>[.,!#*$%&]+)$"
END_ID = 2

#: The lengths of the four ranks of each control byte, two bits a rank, lowest first.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1

BLOCKS = "part int, block int, before long, n_ids long, doc_ids array<bigint>, doc_lengths array<bigint>, id_table binary, control binary, data binary"

#: Stands for the id of a text that goes on in the next piece.
MORE = "more"
_SPACE = re.compile(rb"[ \t\n\x0b\f\r]")
_WORDS: dict[int, WordIds] = {}


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The rank table, control bytes and data bytes of some unsigned 32-bit ids."""
    if len(ids) and ids.max() < 1 << 24:
        counts = np.bincount(ids)
        values, places = np.flatnonzero(counts), ids
        counts = counts[values]
    else:
        values, places, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank_of = np.zeros(int(places.max(initial=0)) + 1, "<u4")
    rank_of[values[order] if places is ids else order] = np.arange(len(values))
    ranks = rank_of[places]
    extra = (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    four = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    four[: len(ranks)] = extra
    control = (four.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    return values[order].astype("<u4").tobytes(), control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(id_table: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` was given."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    ranks = np.zeros((n, 4), np.uint8)
    ranks[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return np.frombuffer(id_table, "<u4")[ranks.view("<u4").reshape(-1)]


def encode_each(words: list[str], encode: Callable[[list[str]], list], ends: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The words in an order of their own, all their ids, and the number of ids of each.

    Words of letters are encoded as one text, in which only the last token of each is one
    of ``ends``. Others may have several such tokens and are encoded one by one.
    """
    plain = [w for w in words if w.isalpha()] if ends.any() else []
    alone = [w for w in words if not w.isalpha()] if ends.any() else words
    order, ids, lengths = [], [], []
    for at in range(0, len(plain), 500):
        group = plain[at : at + 500]
        found = np.array(encode([" ".join(group)])[0], "<u4")
        cuts = np.flatnonzero(ends[found]) + 1
        if len(cuts) == len(group):
            order += group
            ids.append(found)
            lengths.append(np.diff(cuts, prepend=0))
        else:
            alone += group
    for at in range(0, len(alone), 5000):
        found = encode(alone[at : at + 5000])
        order += alone[at : at + 5000]
        ids.append(np.fromiter(chain.from_iterable(found), "<u4"))
        lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
    return order, np.concatenate(ids), np.concatenate(lengths)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at ``starts``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


class WordIds:
    """The ids of words met so far, in columns: some 20 bytes a word."""

    def __init__(self, kind: str, data: bytes):
        self.encode, self.ends = encoder(kind, data), word_ends(kind, data)
        small, capital = self.encode(["abc", "ABC"])
        self.one_case = small == capital
        self.forget()

    def forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), np.zeros(0, "<u4")
        self.starts = self.lengths = np.zeros(0, np.int64)

    def rows(self, words: pa.Array) -> np.ndarray:
        """The place of each word in the columns, which take in the new ones."""
        places = pc.index_in(words, self.words)
        missing = places.is_null()
        new = words.filter(missing).unique()
        found = places.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        if len(new):
            order, ids, lengths = encode_each(new.to_pylist(), self.encode, self.ends)
            order = pa.array(order, pa.string())
            found[missing.to_numpy(zero_copy_only=False)] = pc.index_in(words.filter(missing), order).to_numpy() + len(self.words)
            self.words = pa.concat_arrays([self.words, order])
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids])
        return found

    def encode_texts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts, and the number of ids of each.

        The tokenizer encodes a text as its words one after the other, so each word is
        encoded once and kept for later texts. Marks after a word are encoded on their own,
        and capitals as small letters if the tokenizer makes no difference.
        """
        if len(self.words) > CACHED_WORDS:
            self.forget()
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = split.values.dictionary_encode()
        parted = pc.extract_regex(words.dictionary, STEM_AND_MARKS)
        whole = parted.is_null()
        stems = pc.if_else(whole, words.dictionary, pc.struct_field(parted, "stem"))
        if self.one_case:  # what may hold a special token stays as it is
            stems = pc.if_else(pc.match_substring(stems, "<"), stems, pc.ascii_lower(stems))
        marks = pc.if_else(whole, "", pc.struct_field(parted, "marks"))
        # A word is its stem and its marks; their ids are put together once, then copied to each place.
        parts = np.stack([self.rows(stems), self.rows(marks)], axis=1)
        lengths = self.lengths[parts]
        ids = gather(self.ids, self.starts[parts].ravel(), lengths.ravel())
        lengths = lengths.sum(axis=1)
        used = words.indices.to_numpy()
        counts = np.append(0, np.cumsum(lengths[used]))[split.offsets.to_numpy()]
        return gather(ids, (np.cumsum(lengths) - lengths)[used], lengths[used]), np.diff(counts)


def _word_ids(kind: str, data: bytes) -> WordIds:
    """The columns that this worker keeps for a tokenizer."""
    key = hash((kind, data))
    if key not in _WORDS:
        _WORDS.clear()
        _WORDS[key] = WordIds(kind, data)
    return _WORDS[key]


def _in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """Ids and texts of about ``GROUP_BYTES`` at a time, in order.

    A longer text comes in pieces, cut at white space; all but its last have the id ``MORE``.
    """
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text, at = text.as_py(), 0
            while len(text) - at > GROUP_BYTES and (space := _SPACE.search(text, at + GROUP_BYTES)):
                yield [*ids, MORE], [*texts, text[at : space.start()]]
                ids, texts, held, at = [], [], 0, space.start()
            ids.append(doc_id)
            texts.append(text[at:] if at else text)
            held += len(text) - at
            if held >= GROUP_BYTES or len(texts) >= 10_000:
                yield ids, texts
                ids, texts, held = [], [], 0
    if texts:
        yield ids, texts


def _blocks(batches: Iterator[pa.RecordBatch], kind: str, data: bytes, end_id: int, block_ids: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("doc_lengths", pa.list_(pa.int64())), ("id_table", pa.binary()), ("control", pa.binary()), ("data", pa.binary())])
    part, block, before, held, docs, lengths, parts, begun = TaskContext.get().partitionId(), 0, 0, 0, [], [], [], 0
    end, words = np.array([end_id], "<u4"), _word_ids(kind, data)

    def row() -> pa.RecordBatch:
        ids = np.concatenate(parts)
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, (part, block, before, len(ids), docs, lengths, *pack(ids))))], schema=schema)

    for doc_ids, texts in _in_groups(batches):
        ids, counts = words.encode_texts(texts)
        for doc_id, a, b in zip(doc_ids, np.cumsum(counts) - counts, np.cumsum(counts)):
            parts.append(ids[a:b])
            begun += int(b - a)
            if doc_id is MORE:
                continue
            parts.append(end)
            docs.append(doc_id)
            lengths.append(begun + 1)
            held, begun = held + begun + 1, 0
            if held >= block_ids:
                yield row()
                block, before, held, docs, lengths, parts = block + 1, before + held, 0, [], [], []
    if docs:
        yield row()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of every row's ``text``, each followed by ``end_id``, to ``path``.

    Documents come in ascending ``doc_id`` order, null first; a null text gives the end
    id alone, a repeated row is written each time. ``tokenizer`` is a file whose
    tokenizer drops white space. A document lies in one block, whatever its length.
    """
    add_package(docs.sparkSession)
    kind, data = read_tokenizer(tokenizer)
    ordered = docs.select(F.col("doc_id").cast("long"), F.make_valid_utf8(text_of()).cast("binary").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda batches: then_release(_blocks(batches, kind, data, end_id, block_ids)), BLOCKS).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for b in batch.to_pylist():
            ids = unpack(b["id_table"], b["control"], b["data"], b["n_ids"]).astype("<u4")
            ends = np.cumsum(b["doc_lengths"])
            starts = ends - b["doc_lengths"]
            yield pa.RecordBatch.from_arrays([
                pa.array([b["part"]] * len(ends), pa.int32()), pa.array(b["doc_ids"], pa.int64()), pa.array(starts + b["before"]),
                pa.array([ids[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary()),
            ], names=["part", "doc_id", "at", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in files of ``write_tokens``.

    ``start`` is the number of ids of all documents before it, ``ids`` the document's
    own as little-endian unsigned 32-bit numbers.
    """
    add_package(spark)
    blocks = spark.read.schema(BLOCKS).parquet(path)
    earlier = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)  # one row per written partition
    parts = blocks.groupBy(F.col("part").alias("of")).agg(F.sum("n_ids").alias("n")).select("of", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    docs = blocks.mapInArrow(lambda batches: then_release(_documents(batches)), "part int, doc_id long, at long, ids binary")
    # One number per written partition: even a million of them are a few megabytes.
    return docs.join(F.broadcast(parts), F.col("part") == F.col("of")).select("doc_id", (F.col("base") + F.col("at")).alias("start"), "ids")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files."""
    return read_tokens(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
