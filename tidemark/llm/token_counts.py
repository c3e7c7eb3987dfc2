"""Token counts of whole texts, for budgets and length limits.

Texts are encoded in batches of about equal bytes inside Arrow functions, which return
lengths only. Long texts are cut where no token can span the cut, so one of them costs
no more memory than a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import free_name, text_of
from tidemark.llm.tokenizers import cut_text, encoder, read_tokenizer
from tidemark.session import add_package

BATCH_CHARS = 1 << 18
PIECE_CHARS = 1 << 14
TOKEN_LIMIT = 4096


def count_tokens(texts: list[str], kind: str, data: bytes) -> np.ndarray:
    """The number of tokens of each text."""
    encode, counts = encoder(kind, data), np.zeros(len(texts), np.int64)
    pieces: list[str] = []
    owners: list[int] = []
    held = 0

    def flush() -> None:
        nonlocal held
        np.add.at(counts, owners, [len(ids) for ids in encode(pieces)])
        pieces.clear()
        owners.clear()
        held = 0

    for i, text in enumerate(texts):
        for piece in cut_text(text, PIECE_CHARS, kind):
            pieces.append(piece)
            owners.append(i)
            held += len(piece)
            if held >= BATCH_CHARS:
                flush()
    if pieces:
        flush()
    return counts


def add_token_counts(docs: DataFrame, tokenizer: str, into: str = "n_tokens") -> DataFrame:
    """``docs`` with a long column ``into``: the tokens of ``text``, 0 for a null one.

    ``tokenizer`` is the path of a ``.json`` (tokenizers) or ``.model`` (sentencepiece)
    file. Begin, end and other special tokens are not added, and nothing is cut off or
    padded. An existing column ``into`` is replaced.
    """
    add_package(docs.sparkSession)
    kind, data = read_tokenizer(tokenizer)
    text = free_name(docs, "counted_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_tokens(batch.column(batch.num_columns - 1).to_pylist(), kind, data)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts)], names=[*batch.schema.names[:-1], into])

    rows = docs.drop(into).withColumn(text, text_of())
    kept = rows.drop(text)
    return rows.mapInArrow(run, kept.withColumn(into, F.lit(0).cast("long")).schema)


def token_lengths(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``."""
    rows = docs.select("doc_id", "text", F.octet_length(text_of()).cast("long").alias("n_bytes"))
    slim = add_token_counts(rows.withColumn("text", text_of()), tokenizer)
    return slim.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
