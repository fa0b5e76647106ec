import random
from collections import Counter
from decimal import Decimal

import pytest

import brute
from graphs import SCHEMA
from holdnet.operators.partition import partition_register
from holdnet.sources.text_files import write_text_files

FIRMS = "company_id bigint, home_site string"


def test_stakes_go_to_their_homes(spark):
    rows = [
        ("b", 1, 2, Decimal(".6"), "Normal"), ("b", 1, 2, Decimal(".6"), "N"), ("c", 1, 3, Decimal(".3"), "V"), ("a", 1, 3, Decimal(".3"), "I"),
        ("b", 2, 2, Decimal(".1"), "N"), ("b", 4, 1, None, "N"), ("d", 5, 6, Decimal(".2"), "N"),
    ]
    firms = spark.createDataFrame([(1, "x"), (2, "x"), (3, None), (6, "e"), (9, "x")], FIRMS)
    found = [tuple(r) for r in partition_register(spark.createDataFrame(rows, SCHEMA), firms).collect()]
    assert Counter(found) == Counter({
        ("x", 1, 2, Decimal(".6"), "N"): 2, ("x", 2, 2, Decimal(".1"), "N"): 1,
        ("x", 1, 3, Decimal(".3"), "V"): 1, ("a", 1, 3, Decimal(".3"), "I"): 1,  # 3 has no home, and a is its first site
        ("d", 5, 6, Decimal(".2"), "V"): 1, ("e", 5, 6, Decimal(".2"), "I"): 1,
    })
    with pytest.raises(Exception, match="unknown stake kind"):
        partition_register(spark.createDataFrame([("a", 1, 2, Decimal(".6"), "Z")], SCHEMA), firms).collect()


def test_text_files_keep_names_and_order(spark, scratch):
    """Names with characters that paths and web addresses escape; one file far larger than the others."""
    lines = [("big", f"line {i}", i) for i in range(5000)] + [("a b%20+ü=", "x", 1), ("empty line", "", 1)]
    rows = spark.createDataFrame(lines, "file string, line string, n int").repartition(7)
    assert write_text_files(rows, f"{scratch}/out", ["n"]) == ["a b%20+ü=", "big", "empty line"]
    read = lambda name: open(f"{scratch}/out/{name}", encoding="utf-8").read()
    assert read("big") == "".join(f"line {i}\n" for i in range(5000))
    assert read("a b%20+ü=") == "x\n" and read("empty line") == "\n"
    assert write_text_files(rows.limit(0), f"{scratch}/none", ["n"]) == []
