"""WARC archives: round trips, archives written by others, and what a reader skips."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from formledger.llm.page_archive import archive_pages, read_pages
from formledger.llm.warc_records import read_records, write_record
from formledger.llm.warc_source import read_warc, write_warc

PLAIN = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 9\r\n\r\nfirst\r\n\r\n\r\n\r\nWARC/1.0\r\nwarc-type:metadata\r\nContent-Length: 0\r\n\r\n\r\n\r\n"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def pages(spark, rows):
    """(page_id, url, html) and columns with names that the archive uses itself; all made up."""
    schema = "page_id long, url string, html string, sha1 string, first string, id string, key string, n string, record_type string"
    return spark.createDataFrame([(*r, *["other"] * 6) for r in rows], schema)


@pytest.mark.parametrize("least", [0, 3, 100])
def test_pages_come_back_with_each_payload_once(spark, tmp_path, least):
    texts = [None, "", "same", "same", "same", "two\r\n\r\nparts", "ünï\x00code", "x" * 300_000, "x" * 300_000, "ab", "ab"]
    rows = [(i, f"https://example.org/{i}", text) for i, text in enumerate(texts)] + [(2, None, "same"), (20, "line\r\nbreak", "own")]
    archive_pages(pages(spark, rows).repartition(3), str(tmp_path), least)
    found = read_pages(spark, str(tmp_path)).collect()
    held = {}
    for page_id, _, text in rows:
        held[text or ""] = min(page_id, held.get(text or "", page_id))
    expected = []
    for page_id, _, text in rows:
        text = text or ""
        size, first = len(text.encode()), held[text] if len(text.encode()) >= least else page_id
        revisit = page_id > first
        expected.append((page_id, "revisit" if revisit else "response", first if revisit else None, size, digest(text), None if revisit else text.encode()))
    key = lambda r: (r[0], r[4])
    assert sorted(((r[0], r[1], r[2], r[3], r[4], None if r[5] is None else bytes(r[5])) for r in found), key=key) == sorted(expected, key=key)


def test_rows_without_an_id_and_no_rows(spark, tmp_path):
    archive_pages(pages(spark, [(None, None, "a"), (None, "u", "a"), (4, "u", "a")]), str(tmp_path / "some"))
    assert sorted(map(str, (r[:3] for r in read_pages(spark, str(tmp_path / "some")).collect()))) == ["(4, 'response', None)", "(None, 'response', None)", "(None, 'response', None)"]
    archive_pages(pages(spark, []), str(tmp_path / "none"))
    assert read_pages(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("pack", [bytes, gzip.compress, lambda b: gzip.compress(b[:66]) + gzip.compress(b[66:])], ids=["plain", "one member", "members"])
def test_archives_of_others(pack):
    read = lambda wants: [(f["warc-type"], block) for f, block in read_records(io.BytesIO(pack(PLAIN)), wants)]
    assert read(lambda f: True) == [("response", b"first\r\n\r\n"), ("metadata", b"")]
    assert read(lambda f: f["warc-type"] == "metadata") == [("response", None), ("metadata", b"")]


def test_unwanted_blocks_are_not_read():
    class Counting(io.BytesIO):
        taken = 0

        def read(self, size=-1):
            got = super().read(size)
            self.taken += len(got)
            return got

    noise = b"".join(hashlib.sha256(bytes([i, j])).digest() for i in range(200) for j in range(100))
    archive = Counting(write_record({"WARC-Type": "response"}, noise) + write_record({"WARC-Type": "revisit"}, b"end"))
    assert [block for _, block in read_records(archive, lambda f: f["warc-type"] == "revisit")] == [None, b"end"]
    assert archive.taken < len(noise) / 50


def test_broken_archives_are_errors():
    for broken in (b"no archive at all", PLAIN[:60], write_record({"WARC-Type": "response"}, b"x" * 9000)[:-20]):
        with pytest.raises((ValueError, EOFError)):
            list(read_records(io.BytesIO(broken), lambda f: True))


def test_conditions_reach_the_source(spark, tmp_path):
    rows = [(f"urn:r:{i}", ("response", "revisit", "metadata")[i % 3], f"https://example.org/{i}", i, b"%d" % i) for i in range(30)]
    write_warc(spark.createDataFrame(rows, "record_id string, record_type string, target_uri string, payload_bytes long, payload binary"), str(tmp_path))
    records = read_warc(spark, str(tmp_path))
    wanted = records.where(F.col("record_type").isin("response", "metadata") & (F.col("payload_bytes") > 5) & F.col("target_uri").endswith("1"))
    assert sorted((r.record_id, bytes(r.payload)) for r in wanted.collect() if r.record_type == "metadata") == [("urn:r:11", b"11")]
    assert records.where((F.length("record_id") == 7) & F.col("target_uri").isNull()).count() == 0
    assert read_warc(spark, str(tmp_path), "record_id").columns == ["record_id"]
    with pytest.raises(Exception, match="another folder"):
        records.write.format("warc").mode("overwrite").save(str(tmp_path))
