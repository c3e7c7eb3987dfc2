"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns give the base spans. A semi-Markov conditional random field adds those
that the patterns just miss, such as a phone number without its plus sign. It scores
whole candidate spans (their digits, separators and surroundings) instead of single
tokens, and dynamic programming over spans of bounded length chooses boundaries and
kinds together. It is trained on a bounded sample of the corpus in which the base spans
are the labels, with the marks that the patterns insist on hidden half of the time.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.spans import SPANS
from tidemark.session import add_package

KINDS = ("email", "ip", "card", "phone")
MAX_REGIONS = 600
MAX_DOCUMENTS = 2_000
#: The most tokens in a span, and words kept around digits and @ signs.
MAX_TOKENS = 16
AROUND = 2
#: The most characters in a span of the model; no address is longer.
MAX_CHARS = 320
#: Tokens whose spans are scored together.
BLOCK = 4096
#: How much more a span must score than its tokens on their own, in natural log units.
MARGIN = 1.5

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|[^\sA-Za-z0-9]|\s+")
_CUE = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, each found from its @ sign outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        low = at
        while low > done and (text[low - 1].isascii() and text[low - 1].isalnum() or text[low - 1] in "._%+-"):
            low -= 1
        match = _DOMAIN.match(text, at) if low < at else None
        if match:
            done = match.end()
            yield low, done
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of what the strict patterns find, in this order."""
    if not _CUE.search(text):
        return []
    found = [(a, 0, b) for a, b in emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of text around words with digits or an @ sign, each with ``AROUND`` words on both sides."""
    if not _CUE.search(text):
        return
    before: list[int] = []
    start = end = -1
    after = 0
    for m in _WORD.finditer(text):
        if _CUE.search(m[0]):
            start = start if start >= 0 else before[0] if before else m.start()
            end, after = m.end(), 0
        elif start >= 0:
            after += 1
            end = m.end()
            if after == 2 * AROUND:
                yield start, end
                start = -1
        before = [*before[-AROUND + 1 :], m.start()]
    if start >= 0:
        yield start, end


def features(codes: np.ndarray, a: np.ndarray, b: np.ndarray, hide: bool = False) -> np.ndarray:
    """What the whole spans from ``a`` to ``b`` look like, one row each.

    ``codes`` are a text's code points. ``hide`` leaves out a span's plus sign and check digit.
    """
    found, place = np.unique(codes, return_inverse=True)
    found = [chr(c) for c in found]
    each = lambda test: np.array([test(c) for c in found])[place]
    before = lambda numbers: np.append(0, np.cumsum(numbers))
    within = lambda numbers: (sums := before(numbers))[b] - sums[a]
    count = lambda mark: within(codes == ord(mark))

    digit = (codes >= 48) & (codes <= 57)
    value = np.where(digit, codes.astype(int) - 48, 0)
    doubled = value * 2 - 9 * (value > 4)
    odd = before(digit)[1:] % 2 == 1
    checks = np.where(before(digit)[b] % 2 == 1, within(np.where(odd, value, doubled)), within(np.where(odd, doubled, value)))
    earlier = np.concatenate([np.zeros(3, bool), digit])
    groups = within(digit & ~earlier[2:-1])
    long_groups = within(digit & earlier[2:-1] & earlier[1:-2] & earlier[:-3])
    digits, letters, length = within(digit), within(each(str.isalpha)), b - a
    at, dots, spaces, opened, closed = map(count, "@. ()")
    last_at = np.maximum.accumulate(np.where(codes == ord("@"), np.arange(len(codes)), 0))[b - 1]
    dots_after = (sums := before(codes == ord(".")))[b] - sums[last_at]
    beside = np.concatenate([[0], codes, [0]])
    left, right = beside[a], beside[b + 1]
    alnum = np.concatenate([[False], each(str.isalnum), [False]])
    number = letters == 0
    return np.stack([
        np.ones(len(a)),
        at > 0,
        (at == 1) & (dots_after > 0) & (spaces == 0),
        letters / length,
        (groups == 4) & (dots == 3) & (length == digits + 3),
        (groups > 0) & (long_groups == 0),
        number & (digits >= 7) & (digits < 10),
        number & (digits >= 10) & (digits <= 12),
        number & (digits >= 13) & (digits <= 15),
        number & (digits >= 16) & (digits <= 19),
        (codes[a] == ord("+")) & (not hide),
        (opened > 0) & (closed > 0),
        opened != closed,
        number & (groups >= 3) & ((spaces > 0) | (count("-") > 0)),
        (digits >= 13) & (checks % 10 == 0) & (not hide),
        alnum[a] | alnum[b + 1],
        np.isin(left, [ord(c) for c in "+.@-("]),
        np.isin(right, [ord(c) for c in "@-)"]),
    ], axis=1).astype(float)


N_FEATURES = 18


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def candidates(codes: np.ndarray, bounds: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """First token and end of each span that starts with a token from ``first`` to ``last``.

    Token ``i`` lies between ``bounds[i]`` and ``bounds[i + 1]``. A span neither begins nor
    ends with white space, holds an @ sign or four digits, and is at most ``MAX_CHARS`` long.
    """
    bounds = bounds[first : last + MAX_TOKENS + 1]
    head = codes[bounds[:-1]]
    digit = (head >= 48) & (head <= 57)
    useful = np.append(0, np.cumsum(4 * (head == ord("@")) + np.diff(bounds) * digit))
    space = np.array([chr(c).isspace() for c in head])
    i, j = np.arange(min(last - first, len(head)))[:, None], np.arange(1, MAX_TOKENS + 1)[None]
    i, j = (x.ravel() for x in np.broadcast_arrays(i, i + j))
    i, j = i[j <= len(head)], j[j <= len(head)]
    fits = (useful[j] - useful[i] >= 4) & ~space[i] & ~space[j - 1] & (bounds[j] - bounds[i] <= MAX_CHARS)
    return i[fits] + first, j[fits] + first


def token_bounds(text: str) -> np.ndarray:
    """Where each token starts, and the text's end."""
    return np.array([*(m.start() for m in _TOKEN.finditer(text)), len(text)])


class Region:
    """A short stretch's tokens, candidate spans and their features."""

    def __init__(self, text: str, hide: bool = False):
        codes, self.bounds = _codes(text), token_bounds(text)
        i, j = candidates(codes, self.bounds, 0, len(self.bounds) - 1)
        self.spans = list(zip(i.tolist(), j.tolist()))
        self.x = features(codes, self.bounds[i], self.bounds[j], hide)

    def forward(self, scores: np.ndarray) -> np.ndarray:
        """Sums of the scores of all segmentations up to each token; one outside any span scores 0."""
        total = np.zeros(len(self.bounds))
        ending: dict[int, list[int]] = {}
        for k, (_, j) in enumerate(self.spans):
            ending.setdefault(j, []).append(k)
        for j in range(1, len(total)):
            total[j] = total[j - 1]
            for k in ending.get(j, ()):
                total[j] = np.logaddexp(total[j], np.logaddexp.reduce(total[self.spans[k][0]] + scores[k]))
        return total

    def expected(self, weights: np.ndarray) -> np.ndarray:
        """How likely each span of each kind is among all segmentations."""
        scores = self.x @ weights
        alpha = self.forward(scores)
        beta = np.zeros(len(alpha))
        starting: dict[int, list[int]] = {}
        for k, (i, _) in enumerate(self.spans):
            starting.setdefault(i, []).append(k)
        for i in range(len(beta) - 2, -1, -1):
            beta[i] = beta[i + 1]
            for k in starting.get(i, ()):
                beta[i] = np.logaddexp(beta[i], np.logaddexp.reduce(scores[k]) + beta[self.spans[k][1]])
        ends = np.array(self.spans, int).reshape(-1, 2)
        return np.exp(alpha[ends[:, :1]] + scores + beta[ends[:, 1:]] - alpha[-1])


def train(texts: list[str], passes: int = 12, rate: float = 0.4, l2: float = 0.002) -> np.ndarray:
    """Weights by feature and kind that make the base spans of ``texts`` likely."""
    weights, seen = np.zeros((N_FEATURES, len(KINDS))), np.full((N_FEATURES, len(KINDS)), 1e-6)
    weights[0] = -2.0
    examples = []
    for n, text in enumerate(texts):
        region = Region(text, hide=n % 2 == 1)
        if not region.spans:
            continue
        truth, at = np.zeros((len(region.spans), len(KINDS))), {s: k for k, s in enumerate(region.spans)}
        token = {a: i for i, a in enumerate(region.bounds.tolist())}
        for a, kind, b in base_spans(text):
            if (k := at.get((token.get(a), token.get(b)))) is not None:
                truth[k, kind] = 1
        examples.append((region, truth))
    for _ in range(passes):
        for region, truth in examples:
            gradient = region.x.T @ (truth - region.expected(weights)) - l2 * weights
            seen += gradient**2
            weights += rate * gradient / np.sqrt(seen)
    return weights


def best_spans(text: str, weights: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``start, kind, end`` of the spans in the highest-scoring segmentation, last one first.

    Spans are scored ``BLOCK`` tokens at a time, so a long text takes time and memory in
    proportion to its length.
    """
    codes, bounds = _codes(text), token_bounds(text)
    total, way, done = [0.0] * len(bounds), {}, 0

    def settle(until: int) -> None:
        """Let the totals up to a token include those of leaving tokens outside any span."""
        nonlocal done
        for j in range(done + 1, until + 1):
            if total[j - 1] >= total[j]:
                total[j] = total[j - 1]
                way.pop(j, None)
        done = max(done, until)

    for first in range(0, len(bounds) - 1, BLOCK):
        i, j = candidates(codes, bounds, first, first + BLOCK)
        if not len(i):
            continue
        low = max(0, int(bounds[first]) - 1)
        part = codes[low : bounds[j.max()] + 1]
        scores = features(part, bounds[i] - low, bounds[j] - low) @ weights
        better = np.flatnonzero(scores.max(axis=1) > MARGIN)  # others never beat leaving their tokens alone
        for start, end, score, kind in zip(i[better].tolist(), j[better].tolist(), scores[better].max(axis=1).tolist(), scores[better].argmax(axis=1).tolist()):
            settle(start)
            if total[start] + score - MARGIN > total[end]:
                total[end], way[end] = total[start] + score - MARGIN, (start, kind)
    settle(len(bounds) - 1)
    j = len(bounds) - 1
    while j:
        if j in way:
            i, kind = way[j]
            yield int(bounds[i]), kind, int(bounds[j])
            j = i
        else:
            j -= 1


def find_spans(text: str, weights: np.ndarray, base: list[tuple[int, int, int]] | None = None) -> list[tuple[int, int, int]]:
    """The base spans of a text, and the model's that touch none of them.

    ``base`` are its :func:`base_spans`, if they are known already.
    """
    base = base_spans(text) if base is None else base
    found, starts = list(base), [a for a, _, _ in base]
    reach = list(accumulate((b for _, _, b in base), max))  # how far the base spans up to each one go
    for low, high in regions(text):
        for a, kind, b in best_spans(text[low:high], weights):
            earlier = bisect_left(starts, low + b)
            if not earlier or reach[earlier - 1] <= low + a:
                found.append((low + a, kind, low + b))
    return sorted(set(found))


def fit(docs: DataFrame, most: int = MAX_REGIONS, documents: int = MAX_DOCUMENTS) -> np.ndarray:
    """Train on at most ``most`` stretches of text, of at most ``documents`` texts with digits or @ signs.

    Both are drawn by a hash of their content. Repeated texts count once.
    """
    add_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text[a:b] for text in batch.column(0).to_pylist() for a, b in regions(text) if b - a <= 400]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["region"])

    texts = docs.select(F.col("text").cast("string").alias("text"), F.xxhash64(F.col("text").cast("string")).alias("lot")).where(F.col("text").rlike("[0-9@]"))
    drawn = texts.select("lot").distinct().orderBy("lot").limit(documents).withColumnRenamed("lot", "drawn")
    sample = texts.join(F.broadcast(drawn), F.col("lot") == F.col("drawn")).select("text").mapInArrow(cut, "region string").distinct()
    return train([r["region"] for r in sample.orderBy(F.xxhash64("region"), "region").limit(most).collect()])


def find_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, spans, base`` for every row of ``docs``: all spans, and those of the strict patterns alone.

    A null text has none.
    """
    add_package(docs.sparkSession)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            base = [base_spans(t) for t in texts]
            spans = [find_spans(t, weights, b) for t, b in zip(texts, base)]
            columns = [pa.array(list(map(named, found)), kind) for found in (spans, base)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "spans", "base"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, f"doc_id long, spans {SPANS}, base {SPANS}")
