"""Find benchmark items inside documents, also where some of their words were changed.

An item is in a document if a passage there can be turned into it by inserting, deleting
or replacing at most a fifth of the item's words. The search works on word hashes and
finds every such passage, whatever the item's length:

* Each edit breaks at most three of an item's runs of three words, so a passage within
  the limit shares a known number of runs with the item. Each edit also shifts what
  follows by at most one word, so the distances between a run's places in the document
  and in the item differ by no more than the edits allowed.
* All runs that a document shares with the items are looked up, and sorted by item and
  distance. Where enough of them lie close together, the item may be in the document.
* The edit distance of each pair found this way is computed exactly.

The documents are read once and not shuffled. The items travel to the tasks, which search
for one block of them after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.memory import then_release
from tidemark.llm.text import free_name
from tidemark.session import add_package, run_dir, write_table

MAX_EDITS = 0.2
#: Items that a task indexes at once.
BLOCK_ITEMS = 5_000
#: Characters of items sent to the tasks at once, some 100,000 items. More need another pass over the documents.
SENT_CHARS = 32_000_000
CHUNK_BYTES = 1 << 21
#: Shared runs that are held at once; where there are more, the items are taken in parts.
MAX_SHARED = 1 << 22

#: Code points of scripts without spaces between words: Thai to Tibetan, Burmese, Khmer,
#: Chinese and Japanese. First and last of each range.
UNSPACED = np.array([(0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)])

_LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_ODD, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_POWERS: list[np.ndarray] = []

FOUND = "doc_id long, item_id long, item_words int, edits int, similarity double, start long, end long"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _unspaced(text: np.ndarray) -> np.ndarray:
    """Starts and ends of the characters of ``UNSPACED`` in UTF-8 bytes."""
    at = np.flatnonzero(text >= 0xE0)
    size = np.where(text[at] >= 0xF0, 4, 3)
    at, size = at[at + size <= len(text)], size[at + size <= len(text)]
    low = lambda k: text[at + k].astype(np.int64) & 63
    code = ((text[at].astype(np.int64) & 15) << 12) | (low(1) << 6) | low(2)
    long = size == 4
    code[long] = (code[long] << 6) | (text[at[long] + 3] & 63)
    k = np.searchsorted(UNSPACED[:, 0], code, side="right") - 1
    own = (k >= 0) & (code <= UNSPACED[k, 1])
    return np.concatenate((at[own], at[own] + size[own]))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word (letters and digits, A-Z as a-z) of ``data``.

    In scripts without spaces, each character is a word.
    Running sums of bytes times rising powers give every word's polynomial hash at once.
    """
    letters = np.frombuffer(data.lower(), np.uint8)
    if not _POWERS or len(_POWERS[0]) <= len(letters):
        size = max(CHUNK_BYTES, len(letters)) + 1
        _POWERS[:] = [np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(size, base, np.uint64)))) for base in (_ODD, _INVERSE)]
    edge = np.flatnonzero(np.diff(_LETTER[letters].astype(np.int8), prepend=0, append=0))
    starts, ends = edge[::2], edge[1::2]
    if len(own := _unspaced(letters)):
        cuts = np.setdiff1d(own, edge)
        starts, ends = np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((letters + np.uint64(1)) * _POWERS[0][: len(letters)])))
    return _mix((sums[ends] - sums[starts]) * _POWERS[1][starts]), starts, ends


def runs_of_three(words: np.ndarray) -> np.ndarray:
    """A hash of each word with the two after it."""
    return _mix(words[:-2] + words[1:-1] * np.uint64(3) + words[2:] * np.uint64(9)) if len(words) > 2 else words[:0]


def best_place(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """The least number of edits between ``item`` and a passage of ``words``, its first word and end."""
    one = np.int64(1) << 32
    column = np.arange(len(words) + 1) * one
    row = np.arange(len(words) + 1, dtype=np.int64)  # edits above, the passage's first word below
    for word in item:
        new = row + one
        new[1:] = np.minimum(new[1:], row[:-1] + one * (words != word))
        row = np.minimum.accumulate(new - column) + column
    end = int((row >> 32).argmin())
    return int(row[end] >> 32), int(row[end] & (one - 1)), end


class Benchmark:
    """A block of items, indexed for the search."""

    def __init__(self, items: list[tuple[object, str]]):
        hashed = [(i, word_hashes((text or "").encode("utf-8", "replace"))[0]) for i, text in items]
        hashed = [x for x in hashed if len(x[1]) > 2]
        self.ids, self.words = [i for i, _ in hashed], [w for _, w in hashed]
        lengths = np.array([len(w) for w in self.words], np.int64)
        self.limits = (MAX_EDITS * lengths).astype(np.int64)
        self.least_runs = np.maximum(1, lengths - 2 - 3 * self.limits)
        self.longest = int(lengths.max(initial=0))
        runs = np.concatenate([runs_of_three(w) for w in self.words]) if hashed else np.zeros(0, np.uint64)
        self.shift = np.uint64(64 - max(16, int(len(runs) * 64).bit_length()))
        self.has_run = np.zeros(1 << int(np.uint64(64) - self.shift), bool)
        self.has_run[runs >> self.shift] = True
        self.runs, number = np.unique(runs, return_inverse=True)
        item = np.repeat(np.arange(len(hashed)), lengths - 2)
        place = np.arange(len(runs)) - np.repeat(np.cumsum(lengths - 2) - (lengths - 2), lengths - 2)
        keys = number * len(hashed) + item
        order = keys.argsort(kind="stable")
        self.keys, self.items, self.places = keys[order], item[order], place[order]

    def _candidates(self, at: np.ndarray, number: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Items that may be in the texts, and where their first words would be.

        ``at`` are the places of known runs, ``number`` says which runs they are.
        """
        count = len(self.words)
        within = lambda first, last: (np.searchsorted(self.keys, number * count + first), np.searchsorted(self.keys, number * count + last))
        low, high = within(0, count)
        parts = min(count, 1 + int((high - low).sum()) // MAX_SHARED)
        for part in range(parts):
            low, high = within(part * count // parts, (part + 1) * count // parts)
            many = high - low
            shared = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            pairs = np.sort((self.items[shared] << 40) + np.repeat(at, many) - self.places[shared])
            item = pairs >> 40
            last = np.arange(len(pairs)) + self.least_runs[item] - 1
            near = pairs[np.minimum(last, len(pairs) - 1)] - pairs <= self.limits[item]
            pairs = np.unique(pairs[near & (last < len(pairs))])
            yield pairs >> 40, pairs & ((1 << 40) - 1)

    def search(self, texts: list[bytes]) -> list[tuple[int, object, int, int, int, int]]:
        """``text number, item id, edits, item words, start, end`` of every item found, at its best place in the text."""
        words, starts, ends = word_hashes(b"\n".join(texts))
        if len(words) < 3:
            return []
        runs = runs_of_three(words)
        at = np.flatnonzero(self.has_run[runs >> self.shift])
        number = np.searchsorted(self.runs, runs[at])
        known = self.runs[np.minimum(number, len(self.runs) - 1)] == runs[at] if len(at) else np.zeros(0, bool)
        at, number = at[known], number[known]
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        last_word = np.searchsorted(starts, text_ends)  # of each text, exclusive
        # Texts are set so far apart that runs of two texts are never taken for one passage.
        apart = np.arange(1, len(texts) + 1) * 2 * self.longest
        text_starts = np.concatenate(([0], last_word[:-1])) + apart - self.longest
        found: dict[tuple[int, int], list[int]] = {}
        for items, places in self._candidates(at + apart[np.searchsorted(last_word, at, side="right")], number):
            text = np.searchsorted(text_starts, places, side="right") - 1
            for key in zip(text.tolist(), items.tolist(), (places - apart[text]).tolist()):
                found.setdefault(key[:2], []).append(key[2])
        rows = []
        for (text, item), places in sorted(found.items()):
            n, first = len(self.words[item]), int(last_word[text - 1]) if text else 0
            limit, best = int(self.limits[item]), None
            while places:  # passages that overlap are checked together
                k = next((k for k in range(1, len(places)) if places[k] - places[k - 1] > n), len(places))
                low, high = max(first, places[0] - limit), min(int(last_word[text]), places[k - 1] + n + 2 * limit)
                edits, a, b = best_place(self.words[item], words[low:high])
                if edits <= limit and (best is None or edits < best[0]):
                    best = edits, low + a, low + b
                places = places[k:]
            if best:
                begin = int(text_ends[text - 1]) if text else 0
                chars = lambda byte: len(texts[text][: byte - begin].decode("utf-8", "replace"))
                rows.append((text, self.ids[item], best[0], n, chars(int(starts[best[1]])), chars(int(ends[best[2] - 1]))))
        return rows


def _chunks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Texts of about ``CHUNK_BYTES`` at a time, with the number of the first."""
    part, held, first = [], 0, 0
    for i, text in enumerate(texts):
        part.append(text.as_py() or b"")
        held += len(part[-1])
        if held >= CHUNK_BYTES or i == len(texts) - 1:
            yield first, part
            part, held, first = [], 0, i + 1


def _search(batches: Iterator[pa.RecordBatch], blocks: list[list[tuple[int, str]]]) -> Iterator[pa.RecordBatch]:
    """Rows of ``FOUND`` for the items of all ``blocks``; only one block is indexed at a time."""
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.int64(), pa.int64()]
    names = ["doc_id", "item_id", "item_words", "edits", "similarity", "start", "end"]
    only = [Benchmark(blocks[0])] if len(blocks) == 1 else None
    for batch in batches:
        ids = batch.column(0).to_pylist()
        for benchmark in only or map(Benchmark, blocks):
            for first, part in _chunks(batch.column(1)):
                rows = [(ids[first + t], item, n, edits, 1 - edits / n, a, b) for t, item, edits, n, a, b in benchmark.search(part)]
                columns = list(zip(*rows)) or [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
    _POWERS.clear()


def find_items(docs: DataFrame, items: DataFrame, block: int = BLOCK_ITEMS) -> DataFrame:
    """One row for each document and benchmark item in it; clean documents have none.

    Columns: ``doc_id, item_id, item_words, edits, similarity, start, end`` (code points
    of the best place, end exclusive). ``items`` holds ``item_id, text``. Items of under
    three words are too common to look for, and of those under ten words one run of three
    must be unchanged. Null texts match nothing; repeated documents are reported each.
    """
    add_package(docs.sparkSession)
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-chars // SENT_CHARS) or 1
    texts = docs.select(F.col("doc_id").cast("long"), F.encode(F.col("text").cast("string"), "UTF-8").alias("text"))
    found = None
    for k in range(passes):
        own = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()]
        blocks = [own[at : at + block] for at in range(0, len(own), block)]
        rows = texts.mapInArrow(lambda batches, blocks=blocks: then_release(_search(batches, blocks)), FOUND)
        found = rows if found is None else found.unionByName(rows)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without ``doc_id`` stay."""
    found = find_items(docs, items).select(F.col("doc_id").alias(at := free_name(docs, "found_id"))).distinct()
    found = write_table(found, run_dir(docs.sparkSession, "decontamination"), "found")
    return docs.join(found, F.col("doc_id") == F.col(at), "left_anti")
