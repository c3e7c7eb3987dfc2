"""From raw documents to token files for training, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a table that is stored before
the next one reads it. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontamination, mixing, quality_rules, simhash, token_files
from tidemark.llm.jobs import FILE_TOKENIZER
from tidemark.llm.text import free_name
from tidemark.llm.tokenizers import tokenizer_path
from tidemark.session import read_table, run_dir, write_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdict = free_name(docs, "verdict")
    judged = quality_rules.apply_rules(docs, read_table(spark, data_dir, "labels"), into=verdict)
    return judged.where(f"`{verdict}`.kept").select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_first(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeat_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of all documents; returns their index, read from them."""
    path = f"{run_dir(spark, 'corpus')}/ids"
    token_files.write_tokens(docs, path, tokenizer_path(FILE_TOKENIZER))
    return token_files.token_index(spark, path)


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_clean),
    ("source_mix", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the index of the token files."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), folder, name)
    return docs
