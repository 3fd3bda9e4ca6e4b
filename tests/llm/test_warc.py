"""Archives: every page comes back, copies as revisits, and each record stands alone."""

import gzip
import hashlib
import os

from joblens.llm import warc


def test_round_trip(spark, scratch_dir):
    long, other = "é<p>" * 300, "x" * 999
    rows = [(1, "http://a/1", long), (2, "http://a/2?q=ü %41\n", long), (3, None, None), (4, "u", other), (5, "u", other),
            (6, "u", "a\r\n\r\nWARC/1.1\r\n"), (None, "u", "z"), (2, "again", long)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, refers_to string")
    got = warc.archive_pages(pages.repartition(3), os.path.join(scratch_dir, "warc")).collect()
    assert sorted((str(r.page_id), r.url or "") for r in got) == sorted((str(a), b or "") for a, b, _ in rows)
    html = {(a, b): c or "" for a, b, c in rows}
    for r in got:
        payload = html[r.page_id, r.url].encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if r.page_id == 1 else ("response", None))
        assert r.html == (None if r.page_id == 1 else payload.decode())
    assert warc.archive_pages(pages.limit(0), os.path.join(scratch_dir, "none")).count() == 0


def test_each_record_is_a_member(spark, scratch_dir):
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(5)], "page_id bigint, url string, html string")
    stream = warc.fixed(warc.write_archives(pages.coalesce(1), os.path.join(scratch_dir, "members")))
    row = warc.normalise(stream).collect()[0]
    data = open(row.archive, "rb").read()
    places = [tuple(map(int, line.split())) for line in open(row["index"])]
    assert len(places) == 5 and sum(n for _, n in places) == len(data)
    at, n = places[3]
    assert gzip.decompress(data[at : at + n]).endswith(b"page 3\r\n\r\n")
    assert gzip.decompress(data) == gzip.decompress(open(stream.first().archive, "rb").read())


def test_revisits_name_existing_records(spark, scratch_dir):
    pages = spark.createDataFrame([(i, "u", "long text " * (100 + i % 3)) for i in range(30)], "page_id bigint, url string, html string")
    ids, named = set(), set()
    for row in warc.write_archives(pages.repartition(4), os.path.join(scratch_dir, "revisits")).collect():
        with gzip.open(row.archive) as stream:
            while record := warc._read(stream):
                ids.add(record[0]["WARC-Record-ID"])
                named.add(record[0].get("WARC-Refers-To"))
    assert len(ids) == 30 and len(named) == 4 and named - {None} < ids
