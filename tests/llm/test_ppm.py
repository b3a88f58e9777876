import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerhouse.llm import ppm
from ledgerhouse.llm.textbytes import text_buffer

DEPTH = 3


def _lower(text):
    return bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())


def expected_score(counts, text):
    """Byte by byte from dictionaries: {context: Counter of next bytes}."""
    coded, total = b"\xfe" * DEPTH + _lower(text) + b"\xff", 0.0
    for i in range(DEPTH, len(coded)):
        gone = set()
        for k in range(DEPTH, -1, -1):
            seen = {b: n for b, n in counts.get((k, coded[i - k : i]), {}).items() if b not in gone}
            if coded[i] in seen:
                total += math.log10((seen[coded[i]] - 0.5) / sum(seen.values()))
                break
            if seen:
                total += math.log10(0.5 * len(seen) / sum(seen.values()))
            gone |= set(seen)
        else:
            total -= math.log10(255 - len(gone))
    return total


def _texts():
    rng = random.Random(8)
    words = ["The", "cat", "sat", "on", "é", "mat.", "a", "hat\n", "CAT"]
    return [None, "", " ", "\x00"] + [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(60)] + ["zebra Quartz 漢字", "cat"]


@pytest.mark.parametrize("context_share, word_share", [(0, 0), (0, 0.02), (0, 2), (0.01, 0), (2, 0)])
def test_scores_equal_those_from_plain_dictionaries(spark, monkeypatch, context_share, word_share):
    """Also when all or most words or contexts are looked up in the tables instead of the shared model."""
    monkeypatch.setattr(ppm, "ROWS_PER_CALL", 100)
    rows = list(enumerate(_texts()))
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, rare int")
    train = [t for i, t in rows if i % 3]
    counts, seen = defaultdict(Counter), Counter()
    for t in train:
        coded = b"\xfe" * DEPTH + _lower(t) + b"\xff"
        for i in range(DEPTH, len(coded)):
            for k in range(DEPTH + 1):
                counts[k, coded[i - k : i]][coded[i]] += 1
        seen.update([*_lower(t).split(), None])
    got = ppm.scored(table, *ppm.trained(table.where("doc_id % 3 <> 0"), DEPTH, context_share, word_share)).collect()
    assert len(got) == len(rows)
    n = sum(seen.values())
    for r in got:
        tokens = [*_lower(rows[r.doc_id][1]).split(), None]
        base = sum(math.log10((seen[w] + 0.5) / (n + 0.5 * (len(seen) + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(seen[w] > 0 for w in tokens), n)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(expected_score(counts, rows[r.doc_id][1]))


def test_probabilities_add_up_to_one():
    data, offsets = text_buffer(pa.array([t for t in _texts() if t]))
    keys, _ = ppm.grams(data, offsets, 2)
    pairs = [ppm.counted([ppm._distinct(keys & np.uint64((1 << 8 * (k + 1)) - 1))]) for k in range(2)]
    rare = ppm.counted([ppm._distinct(keys)])
    trie = ppm.Trie([*pairs, tuple(x[rare[0] >> np.uint64(8) > np.uint64(0x6000)] for x in rare)], 2)
    symbols = np.array([b for b in range(256) if b != 0xFE], np.uint64)
    for context in (b"ca", b"at", b"\xfe\xfe", b"zz", b"t "):
        high = np.uint64(int.from_bytes(context, "big") << 8)
        assert (10 ** trie.log10(symbols | high)).sum() == pytest.approx(1)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert ppm.scored(none, *ppm.trained(none)).collect() == []
    one = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    row = ppm.scored(one, *ppm.trained(none)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (2, 0, 0) and row.score == pytest.approx(-3 * math.log10(255))
