"""Secrets in texts: passwords, access keys and tokens.

All rules are one automaton that passes once over the bytes of many texts and tells where
a match of a rule is certain. The stretch before it, from where no match was under way, is
then walked with this rule alone, which gives the exact spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.automaton import END_OF_TEXT, Automaton, compile_patterns, longest_matches, run
from tidemark.llm.spans import SPANS
from tidemark.session import add_package

BATCH_BYTES = 1 << 22


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern and the least length of a match.

    With ``head``, the length counts from where this beginning of the pattern ends.
    """

    kind: str
    pattern: str
    least: int
    head: str = ""
    ignore_case: bool = False


_NAME = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
RULES = (
    Rule("assign", _NAME + "[A-Za-z0-9+/_.=-]+", 12, _NAME, True),
    Rule("access", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "[0-9a-f]{16,}", 16),
    Rule("code_host", "gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("cloud_key", "AIza[A-Za-z0-9_-]+", 39),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
)
BASE_KINDS = ("assign", "access", "hex")


class Scanner:
    """The rules, compiled once."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        # What a match may still gain at its end is left to the rule's own automaton.
        self.all: Automaton = compile_patterns([(r.pattern.removesuffix("+"), r.ignore_case) for r in rules])
        self.each = [compile_patterns([(r.pattern, r.ignore_case)], anchored=True) for r in rules]
        self.heads = [compile_patterns([(r.head, r.ignore_case)], anchored=True) if r.head else None for r in rules]

    def scan(self, texts: list[bytes]) -> list[list[dict]]:
        """Each text's spans by start, then in the order of the rules."""
        joined = bytes([END_OF_TEXT]).join(texts) + bytes([END_OF_TEXT])
        data = np.frombuffer(joined, np.uint8)
        states = run(self.all, data)
        found: list[list[dict]] = [[] for _ in texts]
        hits = np.flatnonzero(self.all.ends[states])
        if not len(hits):
            return found
        idle = np.flatnonzero(states == 0)  # every text ends in such a byte
        after = np.searchsorted(idle, hits)
        first = np.flatnonzero(np.diff(after, prepend=-1))
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        matched = np.bitwise_or.reduceat(self.all.ends[states[hits]], first)
        done = [0] * len(self.rules)
        for k, rules in zip(after[first], matched.tolist()):
            low, high = int(idle[k - 1]) + 1 if k else 0, int(idle[k])
            doc = int(np.searchsorted(ends, low, side="right"))
            begin = int(ends[doc - 1]) if doc else 0
            for i, rule in enumerate(self.rules):
                for start, end in longest_matches(self.each[i], joined, max(low, done[i]), high) if rules >> i & 1 else ():
                    done[i] = end
                    head = longest_matches(self.heads[i], joined[start:end])[0][1] if rule.head else 0
                    if end - start - head >= rule.least:
                        found[doc].append((start - begin, i, end - begin))
        return [self._named(text, spans) for text, spans in zip(texts, map(sorted, found))]

    def _named(self, text: bytes, spans: list[tuple[int, int, int]]) -> list[dict]:
        if not spans:
            return []
        at = np.array([(s, e) for s, _, e in spans])
        if not text.isascii():  # from bytes to code points
            at = np.cumsum(np.concatenate(([0], (np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))[at]
        return [{"kind": self.rules[r].kind, "start": int(s), "end": int(e)} for (_, r, _), (s, e) in zip(spans, at)]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``; a null text has none.

    Matches of one rule do not overlap, those of different rules may.
    """
    add_package(docs.sparkSession)
    scanner = Scanner(rules)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, part, held = [], [], 0
            for text in batch.column(1):
                part.append(text.as_py() or b"")
                held += len(part[-1])
                if held >= BATCH_BYTES:
                    spans += scanner.scan(part)
                    part, held = [], 0
            spans += scanner.scan(part)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long"), F.encode(F.col("text").cast("string"), "UTF-8").alias("text"))
    return rows.mapInArrow(scan, f"doc_id long, spans {SPANS}")
