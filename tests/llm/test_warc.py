import gzip
import hashlib
from base64 import b32encode
from pathlib import Path

import pytest

from holdnet.llm.warc import WarcError, members, parse_record, read_archives, record, write_archives

PAGES = "page_id bigint, url string, html string"


def test_pages_come_back(spark, sf0001, scratch):
    pages = [tuple(r) for r in spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "url", "html").collect()]
    pages += [(9001, "http://ä b/\r\nx", pages[0][2]), (9002, None, None), (9003, "", ""), (9004, "u", "a\r\n\r\nb" * 300_000)]
    files = write_archives(spark.createDataFrame(pages, PAGES).repartition(3), scratch)
    found = {r.page_id: r for r in read_archives(files, scratch).collect()}
    first = {}
    for page_id, _, html in sorted(pages):
        first.setdefault(html or "", page_id)
    for page_id, _, html in pages:
        r, payload = found[page_id], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), b32encode(hashlib.sha1(payload).digest()).decode())
        if first[html or ""] == page_id:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", first[html or ""], None)
    assert len(found) == len(pages) and found[9003].refers_to == 9002


def test_small_payloads_and_odd_rows(spark, scratch):
    pages = [(1, "u", "same"), (2, "u", "same"), (3, "u", "longer same"), (4, "u", "longer same"), (None, "u", "longer same"), (3, "u", "longer same")]
    files = write_archives(spark.createDataFrame(pages, PAGES), scratch, min_revisit_bytes=5)
    kinds = sorted((r.page_id or 0, r.record_type) for r in read_archives(files, scratch, payloads=False).collect())
    assert kinds == [(0, "response"), (1, "response"), (2, "response"), (3, "response"), (3, "response"), (4, "revisit")]
    none = write_archives(spark.createDataFrame([], PAGES), f"{scratch}/none")
    assert read_archives(none, f"{scratch}/none").count() == 0


def test_one_member_for_each_record_and_damage_is_noticed(tmp_path):
    import pyarrow as pa

    records = [record(i, "u", f"page {i}".encode() * 10_000, None, "2024-01-01T00:00:00Z") for i in range(3)]
    whole = tmp_path / "whole.warc.gz"
    whole.write_bytes(b"".join(records))
    assert [parse_record(c)[0] for c in members(pa.OSFile(str(whole)))] == [0, 1, 2]
    # Deliberately damaged: cut off in the last record, and a payload that its digest doesn't fit.
    Path(cut := tmp_path / "cut.warc.gz").write_bytes(b"".join(records)[:-9])
    with pytest.raises(WarcError, match="ends within"):
        list(members(pa.OSFile(str(cut))))
    content = gzip.decompress(records[0])
    with pytest.raises(WarcError, match="digest"):
        parse_record(content.replace(b"page 0page", b"page 1page", 1))
    with pytest.raises(WarcError, match="long"):
        parse_record(content[:-5] + content[-4:])


def test_ordinary_crawl_files(spark, scratch):
    """A made-up crawl: other record types and ids, field names in any case, digests missing or of another kind."""

    def member(fields, content):
        return gzip.compress("\r\n".join(["WARC/1.0", *fields, f"content-length: {len(content)}"]).encode() + b"\r\n\r\n" + content + b"\r\n\r\n")

    ids = [f"<urn:uuid:00000000-0000-0000-0000-00000000000{i}>" for i in range(4)]
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\nbroken line\r\nContent-Encoding: gzip\r\nContent-Length: 7\r\n\r\nhello"
    records = [
        member(["WARC-Type: warcinfo", f"WARC-Record-ID: {ids[0]}", "Content-Type: application/warc-fields"], b"software: x\r\n"),
        member(["warc-type:request", f"warc-record-id:{ids[1]}", "WARC-Target-URI: http://a/", "content-type: application/http; msgtype=request"], b"GET / HTTP/1.1\r\n\r\n"),
        member(["WARC-Type: response", f"WARC-Record-ID: {ids[2]}", "WARC-Target-URI: http://a/", "Content-Type: application/http"], http),
        member(["WARC-Type: resource", f"WARC-Record-ID: {ids[3]}", "WARC-Payload-Digest: sha256:00"], b"a\r\n\r\nb"),
    ]
    Path(scratch, "crawl.warc.gz").write_bytes(b"".join(records))
    files = spark.createDataFrame([(f"{scratch}/crawl.warc.gz",)], "path string")
    found = {r.record_id: r for r in read_archives(files, scratch).collect()}
    assert [(found[i].record_type, bytes(found[i].payload), found[i].page_id) for i in ids] == [
        ("warcinfo", b"software: x\r\n", None), ("request", b"", None), ("response", b"hello", None), ("resource", b"a\r\n\r\nb", None)
    ]
    assert found[ids[2]].payload_digest == b32encode(hashlib.sha1(b"hello").digest()).decode()
    assert found[ids[3]].payload_digest == "sha256:00" and found[ids[2]].target_uri == "http://a/"


def test_archives_are_read_by_several_tasks(spark, scratch):
    pages = spark.range(60).selectExpr("id page_id", "'u' url", "string(id) html").repartition(12)
    read = read_archives(write_archives(pages, scratch), scratch)
    assert read.selectExpr("spark_partition_id() task").distinct().count() > 4 and read.count() == 60
