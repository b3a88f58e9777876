import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerhouse.llm import substring_dedup
from ledgerhouse.llm.textbytes import text_buffer


def expected(rows, size):
    """Kept bytes and removed spans by counting every string of ``size`` bytes."""
    texts = {i: (t or "").encode() for i, t in rows}
    seen = Counter(t[k : k + size] for t in texts.values() for k in range(len(t) - size + 1))
    out = {}
    for i, t in texts.items():
        gone = [False] * len(t)
        for k in range(len(t) - size + 1):
            if seen[t[k : k + size]] > 1:
                gone[k : k + size] = [True] * size
        edges = [k for k in range(len(t) + 1) if (k > 0 and gone[k - 1]) != (k < len(t) and gone[k])]
        out[i] = (bytes(c for c, g in zip(t, gone) if not g), list(zip(edges[::2], edges[1::2])))
    return out


def _rows(size):
    """Texts made up for the test: shared passages around the minimum length, periodic texts, copies and odd rows."""
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcdé ", k=n))
    passages = [text(n) for n in (size - 3, size // 2, size, size + 1, 2 * size, 5 * size)]
    texts = [text(rng.randint(0, size)) + "".join(p + text(rng.randint(0, size)) for p in rng.sample(passages, rng.randint(0, 3))) for _ in range(60)]
    texts += ["a" * (size - 1), "a" * size, "a" * 3 * size, "b" * (size + 1), "cd" * 2 * size, "x" * (size + 4), "yz" * (size // 2) + "y"]
    texts += [None, "", texts[0], texts[0], texts[0] + "tail", "é" * size, "short", "short"]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_windows_under_one_key_cover_every_window():
    data, offsets = text_buffer(pa.array([t for _, t in _rows(24)]))
    first, count, key, _, _ = substring_dedup.stretches(data, offsets, 24, 8, block=100)
    at = [int(s) + k for s, n in zip(first, count) for k in range(n)]
    assert at == [s for a, b in zip(offsets, offsets[1:]) for s in range(a, b - 23)]
    keys = {}
    for s, k in zip(at, np.repeat(key, count).tolist()):
        assert keys.setdefault(data[s : s + 24].tobytes(), k) == k


@pytest.mark.parametrize("size, key, call", [(16, 8, 5000), (24, 5, 150), (64, 32, 5000), (64, 32, 600)])
def test_removes_what_counting_every_string_finds(spark, monkeypatch, size, key, call):
    """Also when most keys hold more text than a task call may take."""
    rows = _rows(size)
    monkeypatch.setattr(substring_dedup, "CALL_BYTES", call)
    monkeypatch.setattr(substring_dedup, "BLOCK", 3000)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")
    got = substring_dedup.without_repeated_bytes(docs, size, key).collect()
    assert {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.removed]) for r in got} == expected(rows, size)
    assert len(got) == len(rows)


def test_empty_table(spark):
    assert substring_dedup.without_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
