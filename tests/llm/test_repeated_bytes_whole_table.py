"""Removed byte strings of a whole table against a plain count of all its 400-byte strings."""

import hashlib
from collections import Counter

from ledgerhouse.llm import substring_dedup
from ledgerhouse.sources.tables import read_table
from tests.conftest import data_dir

SIZE = 400


def _plain(texts):
    """{doc_id: (bytes, bytes removed, runs removed, digest of the rest)}, from the definition."""
    windows = {i: [hash(t[k : k + SIZE]) for k in range(len(t) - SIZE + 1)] for i, t in texts.items()}
    times = Counter(w for own in windows.values() for w in own)
    found = {}
    for i, text in texts.items():
        gone, runs, end = bytearray(len(text)), 0, -1
        for k, w in enumerate(windows[i]):
            if times[w] > 1:
                runs += k > end
                start, end = max(k, end), k + SIZE
                gone[start:end] = b"\1" * (end - start)
        kept = bytes(b for b, g in zip(text, gone) if not g)
        found[i] = (len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return found


def test_whole_table_against_a_plain_count(spark):
    d = data_dir("sf0.01")
    texts = {r.doc_id: (r.text or "").encode() for r in read_table(spark, d, "documents", ["doc_id", "text"]).collect()}
    result = substring_dedup.documents_without_repeated_bytes(spark, d)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in result.collect()}
    assert got == _plain(texts) and sum(r[1] > 0 for r in got.values()) > 50
