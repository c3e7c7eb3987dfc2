"""The operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)``, reads whole tables and returns one row per
document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    decontamination,
    language,
    middle,
    mixing,
    personal_data,
    quality_model,
    quality_rules,
    secrets,
    simhash,
    token_counts,
    token_files,
    toxicity,
    whitening,
)
from tidemark.llm.spans import digest
from tidemark.llm.tokenizers import tokenizer_path
from tidemark.session import read_table, run_dir

#: A tokenizer that drops white space, for token files; one that keeps it, for counts.
FILE_TOKENIZER = "word_bpe_49k.json"
COUNT_TOKENIZER = "piece_bpe_32k.model"


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts, and whether the quality rules keep the document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    judged = quality_rules.apply_rules(docs, read_table(spark, data_dir, "labels"), keep_text=False)
    return judged.select("doc_id", *(f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely the document is to be toxic, by a model fitted on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score(docs, toxicity.fit(docs, read_table(spark, data_dir, "labels")))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the document holds passwords, keys and tokens."""
    return digest(secrets.find_secrets(read_table(spark, data_dir, "documents")), secrets.BASE_KINDS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely the document is to be good text, by a model fitted on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return quality_model.score(docs, quality_model.fit(docs, read_table(spark, data_dir, "labels")))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each document and benchmark item found in it, with the place and the edits."""
    return decontamination.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document's fingerprint and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the document's words the mix of sources takes, repeats counted."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and list each document's ids."""
    path = f"{run_dir(spark, 'token-files')}/ids"
    token_files.write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_path(FILE_TOKENIZER))
    return token_files.token_index(spark, path)


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document's bytes and tokens, and whether it is over the length limit."""
    return token_counts.token_lengths(read_table(spark, data_dir, "documents"), tokenizer_path(COUNT_TOKENIZER))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the document holds e-mail and IP addresses, card and phone numbers."""
    docs = read_table(spark, data_dir, "documents")
    return digest(personal_data.find_personal_data(docs, personal_data.fit(docs)), tuple(personal_data.KINDS))


def middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document as a fill-in-the-middle example: its form, parts and hash, and that of the text restored from it."""
    made = middle.rearrange(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    restored = middle.restore(F.col("example.form"), F.col("example.output"))
    return made.select("doc_id", *(f"example.{c}" for c in ("n", "form", "prefix_chars", "middle_chars")),
                       digest(F.col("example.output")).alias("output_sha256"), digest(restored).alias("restored_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document's language, how near it is to that language's texts, and whether it is too far from them."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", language.held_out().alias("held_out"), language.detect(F.col("text"), language.fit(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def white_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each usable embedding and principal component, with the whitened value."""
    rows = read_table(spark, data_dir, "embeddings")
    model = whitening.fit(rows)
    white = whitening.whiten(rows.select("vec_id", "embedding"), model).select("vec_id", "white.deviation", F.posexplode("white.components").alias("place", "whitened"))
    shares = F.array(*(F.lit(float(e / model.total)) for e in model.values)) if len(model.values) else F.array().cast("array<double>")
    return white.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                        F.get(shares, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
