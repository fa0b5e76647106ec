"""The operators over a data folder: ``(spark, folder) -> DataFrame``.

A folder holds ``documents`` (``doc_id, text, lang, source``), ``benchmark``
(``item_id, text``), ``pages`` (``page_id, url, html``) and ``conversations``
(``conv_id, turn, role, text``) as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.llm import (
    decontamination, language_id, license_scan, mixing, quality, sharding, simhash, substring_dedup, token_files, warc, whitening,
)
from holdnet.llm.scratch import new_folder, save

TOKENIZER = "byte_bpe_50k.json"
SHARDS = 24


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the documents that stand in an earlier document or place already."""
    return substring_dedup.repeated_passages(table(spark, folder, "documents"))


def licence_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return license_scan.scan_licences(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and its group of near-duplicates."""
    found = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_positions(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents' token ids to files and tell where each document stands in them."""
    out = new_folder(spark, "tokens")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_files.write_token_files(table(spark, folder, "documents"), tokenizer_file, out)
    return token_files.token_index(spark, out)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a model of two thirds of the labelled documents."""
    return language_id.predict_with_held_out(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontamination.benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules' counts and verdict for each document."""
    return quality.judge(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix by source weights takes."""
    return mixing.mixed_amounts(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages as WARC files and list the records read back from them."""
    return warc.archive_pages(table(spark, folder, "pages"))


def document_shards(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """Write the documents to shards that each match the mix of sources, and list what the files hold."""
    written = sharding.write_shards(table(spark, folder, "documents"), shards, new_folder(spark, "shards"))
    text = F.coalesce("row.text", F.lit(""))
    return written.select(
        "row.doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's entries along the main components, scaled to variance 1."""
    # A constant added to all entries, as by some integer formats, would change nothing here.
    found, fitted = whitening.whiten(table(spark, folder, "embeddings").select("vec_id", "embedding"))
    found, _ = save(found, "whitened-embeddings")
    explained = [float(e) for e in fitted.explained] if fitted else []
    columns = found.select("row.vec_id", F.col("deviation").cast("bigint").alias("deviation"), F.posexplode("whitened").alias("i", "whitened"))
    return columns.select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        F.lit(fitted.n if fitted else 0).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(explained).cast("array<double>"), F.col("i")).alias("explained"),
        F.lit(whitening.identity_error(found, len(explained))).cast("double").alias("identity_error"),
    )
