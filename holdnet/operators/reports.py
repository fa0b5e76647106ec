"""Readable renderings of a site's graph: text lines, GEXF documents, group reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdnet.functions.columns import INCOMING, OUTGOING, carries_share, clean_name, kind_letter, plain_decimal
from holdnet.sources.text_files import Folder, join_parts

# The fixed lines of a static directed GEXF 1.2 document, in order.
GEXF_HEADER = (
    '<?xml version="1.0" encoding="UTF-8"?>',
    '<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">',
    '  <graph mode="static" defaultedgetype="directed">',
    "    <nodes>",
)
GEXF_EDGES_OPEN = ("    </nodes>", "    <edges>")
GEXF_FOOTER = ("    </edges>", "  </graph>", "</gexf>")

SECTIONS = ("header", "nodes", "edges", "footer")


def labelled_companies(rows: DataFrame, keys=("site",)) -> DataFrame:
    """Every company on a site's rows, labelled X when owned on a V or I row, else N."""
    boundary = kind_letter("kind").isin(OUTGOING, INCOMING)
    ends = rows.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col("owner").alias("company"), F.lit(False).alias("b")),
                F.struct(F.col("owned").alias("company"), boundary.alias("b")),
            )
        ).alias("e"),
    )
    return ends.groupBy(*keys, F.col("e.company").alias("company")).agg(
        F.when(F.bool_or("e.b"), F.lit("X")).otherwise(F.lit("N")).alias("label")
    )


def describe_graph(rows: DataFrame) -> DataFrame:
    """Per site, one line per stake row ('A owns W of B') and one per company ('(ID,L)')."""
    stakes = rows.where(carries_share()).select(
        "site",
        F.lit("stake").alias("section"),
        F.concat_ws(
            " ", F.col("owner").cast("string"), F.lit("owns"), plain_decimal("share"), F.lit("of"),
            F.col("owned").cast("string"),
        ).alias("line"),
    )
    companies = labelled_companies(rows).select(
        "site",
        F.lit("company").alias("section"),
        F.concat(F.lit("("), F.col("company").cast("string"), F.lit(","), F.col("label"), F.lit(")")).alias("line"),
    )
    return stakes.unionByName(companies)


def export_gexf(rows: DataFrame, site: str) -> DataFrame:
    """One site's graph as the lines of a GEXF 1.2 document: ``section, line``.

    Nodes are the site's companies; edges its N and V rows with a share,
    repeats kept. Lines carry a sort key ``_pos`` (section, then id) so a
    sorted write reproduces the document in order.
    """
    spark = rows.sparkSession
    at = rows.where(F.col("site") == F.lit(site))

    def fixed(section: str, lines: tuple[str, ...], base: int) -> DataFrame:
        return spark.createDataFrame(
            [(section, line, base, i) for i, line in enumerate(lines)],
            "section string, line string, _sec int, _ord bigint",
        )

    nodes = labelled_companies(at).select(
        F.lit("nodes").alias("section"),
        F.format_string('      <node id="%d" label="%s" />', F.col("company"), F.col("label")).alias("line"),
        F.lit(1).alias("_sec"),
        F.col("company").alias("_ord"),
    )
    edges = at.where(carries_share()).select(
        F.lit("edges").alias("section"),
        F.concat(
            F.lit('      <edge source="'), F.col("owner").cast("string"),
            F.lit('" target="'), F.col("owned").cast("string"),
            F.lit('" label="'), plain_decimal("share"), F.lit('" />'),
        ).alias("line"),
        F.lit(3).alias("_sec"),
        F.col("owner").alias("_ord"),
    )
    parts = [
        fixed("header", GEXF_HEADER, 0),
        nodes,
        fixed("edges", GEXF_EDGES_OPEN, 2),
        edges,
        fixed("footer", GEXF_FOOTER, 4),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def in_order(doc: DataFrame) -> DataFrame:
    return doc.orderBy("_sec", "_ord", "line")


def write_gexf(doc: DataFrame, path: str) -> None:
    """Write a document from :func:`export_gexf` as one text file.

    Spark sorts and writes the lines in parts, each by its own task; one task then
    joins them.
    """
    spark, written = doc.sparkSession, f"{path}-parts-{uuid.uuid4().hex}"
    in_order(doc).select("line").write.text(written)
    parts = Folder(spark, written)
    join_parts(spark, {Folder(spark, path).path.toUri().toASCIIString(): parts.parts()})
    parts.remove()


def firm_control_report(control_set: DataFrame, firms: DataFrame) -> DataFrame:
    """Controlled companies with their registry details; unregistered ones keep nulls."""
    reg = firms.select(
        F.col("company_id").alias("company"),
        clean_name("name").alias("name"),
        "legal_form",
        "home_site",
        "dissolved_at",
    )
    return control_set.select("company", "round").join(reg, "company", "left")
