import hashlib

import numpy as np

from ledgerhouse.llm import phrase_fingerprints as pf
from ledgerhouse.sources.tables import read_table
from tests.conftest import data_dir


def _phrases(data):
    """The phrases of the parse, by their definition."""
    seen, start = set(), 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in seen:
            seen.add(data[start:end])
            start = end
    return seen | ({data[start:]} - {b""})


def test_phrases_and_likeness():
    draw = np.random.default_rng(2)
    texts = [b"", b"a", b"aa", b"abababababab", "é à é à".encode(), *(bytes(draw.integers(97, 100, n).astype(np.uint8)) for n in (5, 90, 4000))]
    for data in texts:
        parse = pf.parsed(data)
        ends = sorted({*parse.ends, len(data)})
        assert {data[a:b] for a, b in zip([0, *ends], ends)} - {b""} == _phrases(data)
        for cut in (1, len(data) // 2):
            assert pf.parsed(data[cut:], pf.parsed(data[:cut])) == parse
        assert np.array_equal(pf.from_text(pf.as_text(pf.fingerprint(data))), pf.fingerprint(data))
    small = [t for t in texts if len(_phrases(t)) <= pf.MINIMA // 2]
    for a in small:
        for b in small:
            both = _phrases(a) | _phrases(b)
            exact = len(_phrases(a) & _phrases(b)) / len(both) if both else 1
            assert abs(pf.likeness(pf.fingerprint(a), pf.fingerprint(b)) - exact) < 1e-12


def _checked(rows, got):
    """Every result of documents (doc_id, text) in falling order against one worked out from the whole list."""
    rows = [(i, t or "") for i, t in rows]
    got = sorted(got, key=lambda r: -r.doc_id)
    assert [r.doc_id for r in got] == [i for i, _ in rows]
    for (_, text), (_, after), r in zip(rows, rows[1:] + rows[:1], got):
        cut = len(text) // 3
        changed = (text[: len(text) - cut] + after[:cut]).encode()
        own, new, following = pf.fingerprint(text.encode()), pf.fingerprint(changed), pf.fingerprint(after.encode())
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(changed).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (pf.as_text(own), pf.as_text(new))
        assert (r.near_edited, r.near_next) == (pf.likeness(own, new), pf.likeness(own, following))


def test_whole_table_in_stretches_of_any_size(spark):
    docs = read_table(spark, data_dir("sf0.001"), "documents")
    rows = [(r.doc_id, r.text) for r in docs.orderBy("doc_id", ascending=False).collect()]
    for stretch in (1, 20_000, 1 << 30):
        got = pf.compared_with_edits(docs.repartition(5), stretch).collect()
        _checked(rows, got)
    long = [r for r in got if r.n_chars > 500]
    assert np.mean([r.near_edited for r in long]) > np.mean([r.near_next for r in long]) + 0.2


def test_odd_documents(spark):
    rows = [(9, "abc"), (7, None), (5, ""), (4, "éü" * 40), (4, "éü" * 41), (-3, "x" * 100_000), (-8, "last one")]
    table = spark.createDataFrame([(*r, "x", True) for r in [*rows, (None, "no id")]], "doc_id long, text string, stretch string, follows boolean")
    for stretch in (1, 1 << 20):
        got = pf.compared_with_edits(table, stretch).collect()
        # Equal ids are in the order of their texts.
        _checked(rows, sorted(got, key=lambda r: (-r.doc_id, r.n_chars)))
    alone = pf.compared_with_edits(table.where("doc_id = 9")).collect()
    assert [(r.doc_id, r.near_next) for r in alone] == [(9, 1.0)]
    assert pf.compared_with_edits(table.limit(0)).collect() == []
    plain = {r.doc_id: r.fingerprint for r in pf.fingerprints(table.where("doc_id > 4")).collect()}
    assert plain[7] == plain[5] == "" and plain[9] == pf.as_text(pf.fingerprint(b"abc"))
