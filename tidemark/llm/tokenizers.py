"""Public tokenizers inside Python workers: loading, and cutting texts safely.

The driver reads a tokenizer's file and sends its bytes with the tasks, so workers
need no path to it. A worker loads it once and keeps it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np

#: A single space between two ASCII letters. No token of the supported kinds reaches
#: from one side of it to the other.
_SAFE = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")
_LOADED: dict[int, Callable] = {}
_ENDS: dict[int, np.ndarray] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> tuple[str, bytes]:
    """The kind of a tokenizer (``json`` or ``model``) and its file's bytes."""
    kind = path.rpartition(".")[2]
    if kind not in ("json", "model"):
        raise ValueError(f"{path}: expected a .json or .model file")
    with open(path, "rb") as f:
        return kind, f.read()


def encoder(kind: str, data: bytes) -> Callable[[list[str]], list]:
    """A function from texts to their token ids, without added special tokens."""
    key = hash((kind, data))
    if key not in _LOADED:
        if kind == "model":
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=data)
            _LOADED[key] = lambda texts: model.encode(texts, num_threads=1)
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_buffer(data)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            _LOADED[key] = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return _LOADED[key]


def word_ends(kind: str, data: bytes) -> np.ndarray:
    """Which ids can only end a word; none if the tokenizer doesn't mark word ends."""
    key = hash((kind, data))
    if key not in _ENDS:
        model = json.loads(data)["model"] if kind == "json" else {}
        suffix, vocabulary = model.get("end_of_word_suffix"), model.get("vocab") or {}
        _ENDS[key] = np.zeros(max(vocabulary.values(), default=0) + 1000, bool)
        _ENDS[key][[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
    return _ENDS[key]


def cut_text(text: str, size: int, kind: str) -> list[str]:
    """``text`` in pieces of about ``size`` characters whose tokens are the text's own.

    Cuts are made only at a single space between letters. A ``model`` tokenizer puts a
    space before each piece by itself, so there the space is left out; else it begins
    the next piece. A stretch without such a space stays whole.
    """
    pieces, start = [], 0
    while len(text) - start > size:
        found = _SAFE.search(text, start + size)
        if not found:
            break
        pieces.append(text[start : found.start()])
        start = found.end() if kind == "model" else found.start()
    return [*pieces, text[start:]]
