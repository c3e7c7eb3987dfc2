"""Fill-in-the-middle examples: texts cut in three, the middle moved to the end.

A model trained on them learns to write what belongs between a beginning and an end. Cuts
are chosen in characters but made in UTF-8, whose characters have one to four bytes. To
find the byte of a cut, eight bytes at a time are looked at as one 64-bit number: some
bit arithmetic marks the bytes that end a character, a count of the marks leads to the
right number, and a second count to the byte in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import free_name, text_of
from tidemark.session import add_package

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, how many are rearranged; of 100 of these, how many have the suffix first.
REARRANGED = 90
SUFFIX_FIRST = 20

#: The lowest and the highest bit of each byte.
LOW = np.uint64(0x0101010101010101)
HIGH = np.uint64(0x8080808080808080)


class Characters:
    """Where the characters of some UTF-8 bytes end."""

    def __init__(self, data: np.ndarray):
        # Shifted by one: a byte ends a character if the next one continues none.
        after = np.full((len(data) + 8) // 8 * 8, 0x80, np.uint8)
        after[: len(data)] = np.append(data[1:], 0)[: len(data)]
        words = after.view("<u8")
        self.marks = ~(words >> np.uint64(7) & ~(words >> np.uint64(6))) & LOW
        self.until = np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)

    def before(self, places: np.ndarray) -> np.ndarray:
        """The number of characters that end before each byte."""
        word, byte = places >> 3, (places & 7).astype(np.uint64)
        within = self.marks[word] & ((np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1))
        return self.until[word] - np.bitwise_count(self.marks[word]) + np.bitwise_count(within)

    def after(self, numbers: np.ndarray) -> np.ndarray:
        """The byte after the character of each number, counted from 1; 0 for number 0."""
        word = np.searchsorted(self.until, numbers)
        marks = self.marks[word]
        left = (numbers - self.until[word] + np.bitwise_count(marks)).astype(np.uint64)
        # The multiplication adds up the marks until each byte; its high bit is then set where they suffice.
        enough = ((marks * LOW | HIGH) - left * LOW) & HIGH
        return np.where(numbers > 0, word * 8 + 9 - np.bitwise_count(enough), 0)


def cut(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The length of each text and two cuts in it: ``length, characters, bytes``.

    The cuts lie after ``first % (length + 1)`` and ``second % (length + 1)`` characters,
    the smaller one first.
    """
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    characters = Characters(data)
    ends = characters.before(bounds - bounds[0])
    length = np.diff(ends)
    cuts = np.sort([first % (length + 1), second % (length + 1)], axis=0)
    # An empty part keeps its place: the cut after character 0 of a text is where it starts.
    places = np.where(cuts > 0, characters.after(cuts + ends[:-1]), bounds[:-1] - bounds[0])
    return length, cuts, places - (bounds[:-1] - bounds[0])


CUTS = "n long, prefix long, middle long, prefix_bytes int, middle_bytes int"


def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    if not len(texts):
        length, chars, places = np.zeros(0, np.int64), np.zeros((2, 0), np.int64), np.zeros((2, 0), np.int64)
    else:
        length, chars, places = cut(texts, first.to_numpy(), second.to_numpy())
    columns = [length, chars[0], chars[1] - chars[0], places[0].astype(np.int32), (places[1] - places[0]).astype(np.int32)]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n", "prefix", "middle", "prefix_bytes", "middle_bytes"])


def rearrange(docs: DataFrame, into: str = "example", seed: int = 1, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``docs`` with a column ``into``: ``struct<n, form, prefix_chars, middle_chars, output>``.

    ``n`` is the text's number of characters (code points). ``form`` is ``psm`` (prefix,
    suffix, middle, each after its mark), ``spm`` (suffix first) or ``plain``, the text as
    it is, whose ``prefix_chars`` and ``middle_chars`` are null. Form and cuts come from a
    hash of ``seed`` and ``doc_id``, so reruns agree and repeated rows are cut alike; a null
    id is hashed as empty text. Empty and null texts, and those that hold one of the marks,
    stay plain. Texts of any length are cut whole. An existing column ``into`` is replaced.
    """
    add_package(docs.sparkSession)
    rows = docs.drop(into)
    text, drawn, cuts = free_name(rows, "whole_text"), free_name(rows, "drawn"), free_name(rows, "cuts")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    numbers = F.transform(F.array(*(F.substring(digest, i, 8) for i in (1, 9, 17, 25))), lambda part: F.conv(part, 16, 10).cast("long"))
    rows = rows.withColumns({text: text_of(), drawn: numbers})
    rows = rows.withColumn(cuts, F.arrow_udf(_cuts, CUTS)(F.col(text), F.col(drawn)[0], F.col(drawn)[1]))

    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (F.col(text) == "") | marked | (F.col(drawn)[2] % 100 >= rearranged)
    form = F.when(plain, "plain").when(F.col(drawn)[3] % 100 < suffix_first, "spm").otherwise("psm")
    data, at, size = F.col(text).cast("binary"), F.col(cuts)["prefix_bytes"], F.col(cuts)["middle_bytes"]
    prefix, middle = F.substr(data, F.lit(1), at), F.substr(data, at + 1, size)
    suffix = F.substr(data, at + size + 1, F.octet_length(data))
    join = lambda *parts: F.concat(*(p.cast("string") for p in parts))
    output = (F.when(form == "plain", F.col(text))
              .when(form == "psm", join(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(join(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    parts = [F.when(~plain, F.col(cuts)[c]).alias(f"{c}_chars") for c in ("prefix", "middle")]
    return rows.withColumn(into, F.struct(F.col(cuts)["n"].alias("n"), form.alias("form"), *parts, output.alias("output"))).drop(text, drawn, cuts)


def restore(form: Column, output: Column) -> Column:
    """The text that ``rearrange`` made ``output`` of.

    Each mark occurs once in a rearranged text, because texts that hold one stay plain.
    """
    between = lambda start, end: F.substring_index(F.substring_index(output, start, -1), end, 1)
    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .otherwise(F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))))
