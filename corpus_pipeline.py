"""From raw documents to token files for training a language model.

Each stage takes ``(spark, docs, folder)`` and returns the next stage's
documents; the last returns where each document stands in the token files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from holdnet.llm import decontamination, mixing, quality, simhash, token_files
from holdnet.llm.queries import TOKENIZER, table
from holdnet.llm.scratch import new_folder, save


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are too short, repetitive or unlike any language."""
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold benchmark passages."""
    return decontamination.without_benchmark_text(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that the sources meet their weights."""
    return mixing.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and read their index back."""
    out = new_folder(spark, "tokens")
    token_files.write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), out)
    return token_files.token_index(spark, out)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; every stage's result is written before the next starts."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs, _ = save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
