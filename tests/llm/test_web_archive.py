"""Archive round trips: payloads, digests, revisits and whole WARC records."""

from __future__ import annotations

import base64
import hashlib
import tempfile

import pytest

from tracelens.llm.web_archive import read_archive, warc_records, write_archive

# Made-up pages: shared and lone payloads, a null, an empty one, an odd URL.
PAGES = [
    (1, "http://a", "<p>same é</p>"),
    (2, "http://b\r\nX: 1", "<p>same é</p>"),
    (5, None, "<p>same é</p>"),
    (3, "http://c", None),
    (4, "http://d", ""),
    (6, "http://e", "y" * 300_000),
    (7, "http://f", "z"),
    (7, "http://f", "z"),
]


def archive(spark, rows, **options):
    folder = tempfile.mkdtemp(prefix="tracelens-warc-") + "/archive"
    write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder, **options)
    return read_archive(spark, folder)


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, least):
    got = archive(spark, PAGES, min_revisit_bytes=least)
    rows = got.collect()
    assert sorted(r.page_id for r in rows) == sorted(p[0] for p in PAGES)
    html = {i: (h or "").encode() for i, _, h in PAGES}
    for r in rows:
        raw = html[r.page_id]
        top = max(i for i, h in html.items() if h == raw)
        revisit = top != r.page_id and len(raw) >= least
        assert bytes(r.payload) == raw and r.payload_bytes == len(raw)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert (r.record_type, r.refers_to) == (("revisit", top) if revisit else ("response", None))
    for r in warc_records(got).collect():
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        length = int(head.rsplit(b"Content-Length: ", 1)[1].split(b"\r\n")[0])
        assert head.startswith(b"WARC/1.1\r\n") and len(block) == length + 4 and block.endswith(b"\r\n\r\n")


def test_empty_table(spark):
    assert archive(spark, []).count() == 0
