import gzip
import hashlib
from pathlib import Path

import pytest

from ledgerhouse.llm import warc


def _pages():
    """Made up for the test: repeated payloads around the size limit, missing values, and a URL that tries to add a header."""
    same, edge = "<p>é same</p>" * 10, "x" * 100
    return [
        (9000, "http://a/1", same), (3, "http://a/2", same), (4, None, same), (5, "http://a/5", None), (6, "http://a/6", ""),
        (7, "http://b/\r\nWARC-Type: x", edge), (8, "http://b/8", edge), (10, "http://b/10", "x" * 99), (11, "http://b/11", "x" * 99),
        (12, "http://c/", "\r\n\r\nWARC/1.1\r\n\r\n" + "long " * 300_000),
    ]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in _pages()], "page_id long, url string, html string, digest string")
    names = []
    for folder in ("a", "b"):
        manifest = warc.write_archives(pages, str(tmp_path / folder), shard_ids=1000, roll_bytes=300)
        rows = sorted(manifest.collect(), key=lambda r: r.name)
        assert sum(r.records for r in rows) == len(_pages()) and len(rows) > 3
        for r in rows:
            data = Path(r.name).read_bytes()
            assert len(data) == r.bytes and hashlib.sha256(data).hexdigest() == r.sha256
            assert gzip.decompress(data).startswith(b"WARC/1.1\r\n")
        names.append([(Path(r.name).name, r.sha256) for r in rows])
    assert names[0] == names[1]
    got = {r.page_id: r for r in warc.read_archives(manifest, with_html=True).collect()}
    refers = {9000: 3, 4: 3, 8: 7}
    for page_id, _, html in _pages():
        payload, r = (html or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert r.refers_to == refers.get(page_id) and r.record_type == ("revisit" if page_id in refers else "response")
        assert r.html == ("" if page_id in refers else html or "")
    assert len(got) == len(_pages()) and got[4].url is None


def test_damage_is_reported():
    data = warc.record(1, "http://a", b"payload")
    assert warc.parsed(data)[2] == b"payload"
    with pytest.raises(ValueError):
        warc.parsed(data.replace(b"payload", b"pay1oad"))


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, str(tmp_path / "none"))).collect() == []
