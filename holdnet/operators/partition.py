"""Splitting the register anew, so that every company is local at one site only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdnet.functions.columns import INCOMING, LOCAL, OUTGOING, SHARE, carries_share, plain_decimal
from holdnet.sources.register import register_rows
from holdnet.sources.text_files import write_text_files


def company_homes(rows: DataFrame, firms: DataFrame) -> DataFrame:
    """Each registered company's site ``(company, home)``: its home in ``firms``, or else
    the first site, by character code, whose register names it."""
    named = rows.select("site", F.explode(F.array("owner", "owned")).alias("company")).groupBy("company").agg(F.min("site").alias("site"))
    known = firms.where("home_site is not null").select(F.col("company_id").alias("company"), "home_site")
    return named.join(known, "company", "left").select("company", F.coalesce("home_site", "site").alias("home"))


def partition_register(rows: DataFrame, firms: DataFrame) -> DataFrame:
    """File every stake at its companies' homes: ``site, owner, owned, share, kind``.

    Within one home a stake is one ``N`` row. Between two it is a ``V`` row at the
    owner's and an ``I`` row at the owned company's, with the same share. Rows count as
    they are, repeats and self-holdings included; old ``I`` copies and rows without a
    share give nothing. A kind that is none of the three fails the job.
    """
    stakes = register_rows(rows, strict=True).where(carries_share()).select("owner", "owned", F.col("share").cast(SHARE).alias("share"))
    homes = company_homes(rows, firms)
    at_owner = homes.select(F.col("company").alias("owner"), F.col("home").alias("owner_home"))
    at_owned = homes.select(F.col("company").alias("owned"), F.col("home").alias("owned_home"))
    placed = stakes.join(at_owner, "owner").join(at_owned, "owned")
    filed = lambda site, kind: F.struct(F.col(site).alias("site"), F.lit(kind).alias("kind"))
    copies = F.when(F.col("owner_home") == F.col("owned_home"), F.array(filed("owner_home", LOCAL))).otherwise(
        F.array(filed("owner_home", OUTGOING), filed("owned_home", INCOMING))
    )
    return placed.select("owner", "owned", "share", F.explode(copies).alias("at")).select("at.site", "owner", "owned", "share", "at.kind")


def write_site_files(rows: DataFrame, folder: str) -> list[str]:
    """Write register rows as one text file for each site, ``owner,owned,share,kind`` a line.

    Returns the files' names, ``<site>.csv``. The folder can be read with
    :func:`holdnet.sources.site_files.read_text_folder`.
    """
    line = F.concat_ws(",", "owner", "owned", plain_decimal("share"), "kind")
    lines = rows.select(F.concat("site", F.lit(".csv")).alias("file"), line.alias("line"), "owner", "owned")
    return write_text_files(lines, folder, ["owner", "owned", "line"])
