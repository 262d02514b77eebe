import base64
import hashlib

import pytest
import zstandard
from pyspark.sql import functions as F

from parley.llm import archives
from parley.llm.archives import BundleReader, read_bundles, write_bundles

# Invented pages: equal payloads, null and empty ones, a URL with a line break, a repeated row, a null key.
PAGES = [
    (1, "http://a/1", "<p>same</p>"), (2, "http://a/2", "<p>same</p>"), (9, "http://a/9", "<p>same</p>"),
    (3, "http://b/\r\nX: y", "é\r\n\r\nWARC/1.1\r\n"), (4, None, None), (5, "http://c", ""), (6, "http://d", "x" * 50_000),
    (7, "http://e", "twice"), (7, "http://e", "twice"), (None, "http://f", "no key"),
]


def test_round_trip_with_small_frames(spark, monkeypatch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("file", F.lit("x"))
    index = write_bundles(pages)
    records = [r.asDict() for r in read_bundles(index).collect()]
    assert len(records) == index.count() == len(PAGES)
    by_id = {r["record_id"]: r for r in records}
    last = {}
    for key, _, html in PAGES:
        last[html or ""] = max(key or 0, last.get(html or "", 0))
    for key, url, html in PAGES:
        r, payload = by_id[f"urn:page:{key or ''}"], (html or "").encode()
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (key or 0) == last[html or ""]:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("response", None, payload)
        else:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", f"urn:page:{last[html or '']}", None)
    for row in index.collect():  # the index leads straight to each record, and plain readers can unpack the file
        assert BundleReader(row.file).record(row.frame, row.offset, row.length)["record_id"] == row.record_id
    whole = zstandard.ZstdDecompressor().stream_reader(open(index.first().file.removeprefix("file://"), "rb"), read_across_frames=True)
    assert whole.read().startswith(b"WARC/1.1\r\n")
    assert read_bundles(write_bundles(pages.limit(0))).count() == 0


def test_frames_close_at_their_size(tmp_path):
    bundle = archives.BundleWriter(f"file://{tmp_path}")
    places = [bundle.add(bytes([65 + i]) * 700_000) for i in range(3)]
    bundle.close()
    assert places == [(0, 0), (1, 0), (2, 0)]
    assert BundleReader(bundle.path).frame(2) == b"C" * 700_000
    (tmp_path / "plain").write_bytes(b"not a bundle at all")
    with pytest.raises(ValueError):
        BundleReader(f"file://{tmp_path}/plain")
