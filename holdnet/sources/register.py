"""Readers for the ownership register and its companion tables.

The register (``holdings``) is the list of stake rows as the sites file them:
``site, owner, owned, share, kind, filed_at``. A stake between two sites is
filed twice, as ``V`` at the owner's site and as an ``I`` copy at the owned
company's site; only ``N`` and ``V`` rows carry the share, so a cross-site
stake counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.functions.columns import SHARE, carries_share, checked_kind, kind_letter

TABLES = ("holdings", "firms", "site_lines", "stake_changes", "control_questions")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def holdings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holdings")


def register_rows(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Register rows with the kind cut to its first letter.

    With ``strict`` a kind whose letter is not N, V or I fails the job with a
    message naming the row.
    """
    if strict:
        where = F.concat_ws(
            ",", F.col("site"), F.col("owner").cast("string"), F.col("owned").cast("string")
        )
        letter = checked_kind("kind", where)
    else:
        letter = kind_letter("kind")
    return rows.withColumn("kind", letter)


def to_stakes(rows: DataFrame) -> DataFrame:
    """Exact stakes of the register: N and V rows with a known share, kind dropped.

    ``I`` rows are copies that would count a cross-site stake twice. Repeated
    rows stay repeated: nothing is summed or deduplicated here.
    """
    return rows.where(carries_share("kind", "share")).select(
        "site", "owner", "owned", F.col("share").cast(SHARE).alias("share")
    )
