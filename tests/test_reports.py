from decimal import Decimal
from pathlib import Path

from graphs import SCHEMA, TWO_SITE
from holdnet.functions.columns import plain_decimal
from holdnet.operators import reports


def test_gexf_document_in_section_order(spark, scratch):
    rows = spark.createDataFrame([(a, b, c, Decimal(d), e) for a, b, c, d, e in TWO_SITE], SCHEMA)
    reports.write_gexf(reports.export_gexf(rows, "1"), f"{scratch}/doc")
    lines = Path(scratch, "doc").read_text().splitlines()
    assert lines[:4] == list(reports.GEXF_HEADER)
    assert lines[-3:] == list(reports.GEXF_FOOTER)
    nodes = [x for x in lines if x.startswith("      <node ")]
    edges = [x for x in lines if x.startswith("      <edge ")]
    assert lines.index("    </nodes>") > max(lines.index(x) for x in nodes)
    assert lines.index("    <edges>") < min(lines.index(x) for x in edges)
    assert '      <node id="4" label="X" />' in nodes and '      <node id="5" label="N" />' in nodes
    assert '      <edge source="14" target="11" label="0.6" />' in edges
    assert len(edges) == 9 and len(nodes) == 11


def test_describe_lines(spark):
    rows = spark.createDataFrame([("a", 1, 2, Decimal("0.333333333333"), "N"), ("a", 1, 3, Decimal("1"), "V")], SCHEMA)
    got = {(r.section, r.line) for r in reports.describe_graph(rows).collect()}
    assert got == {("stake", "1 owns 0.333333333333 of 2"), ("stake", "1 owns 1 of 3"),
                   ("company", "(1,N)"), ("company", "(2,N)"), ("company", "(3,X)")}


def test_shares_print_plainly_in_any_mode(spark):
    values = ["0.0000001", "0", "1", "0.5", "123.000000000001", "0.1"]
    df = spark.createDataFrame([(Decimal(v),) for v in values], "share decimal(18,12)")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert [r[0] for r in df.select(plain_decimal("share")).collect()] == values
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
