import re
from collections import Counter, defaultdict

import numpy as np

from ledgerhouse.llm import collocations
from ledgerhouse.sources.tables import read_table
from tests.conftest import data_dir


def _plain(rows, least, top):
    """Counts of all phrases, one text at a time."""
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found, longer = [], defaultdict(int)
        for p, a in f.items():
            if a >= least and len(p) > 2:
                for q in {p[i : i + n] for n in range(2, len(p)) for i in range(len(p) - n + 1)}:
                    longer[q] = max(longer[q], a)
        for p, a in f.items():
            if a >= least and len(p) > 1 and 100 * longer[p] < 80 * a:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, sizes[lang], -s))
    return sorted(out)


def test_whole_table_against_plain_counts(spark):
    for folder in ("sf0.01", "odd"):
        docs = read_table(spark, data_dir(folder), "documents", ["text", "lang"])
        got = collocations.document_collocations(spark, data_dir(folder)).collect()
        assert sorted(map(tuple, got)) == _plain([tuple(r) for r in docs.collect()], 30, 2000)
        assert len(got) > 100


def test_odd_texts(spark):
    texts = ["Red  wine, red\twine;red wine", "RED WINE\nred. wine", None, "", " \t ", "...", "é à é à é à", "a a a a a a", "x\u00a0y z x\u00a0y z"]
    rows = [(t, lang) for t in texts * 2 for lang in ("en", None, "")] + [("red wine", "und")]
    table = spark.createDataFrame([(*r, 5, "n") for r in rows], "text string, lang string, n int, phrase string")
    for least, top in ((2, 100), (4, 3), (1, 100)):
        got = collocations.collocations(table, least=least, top=top).collect()
        assert sorted(map(tuple, got)) == _plain(rows, least, top)
    assert collocations.collocations(table.limit(0)).collect() == []


def test_every_frequent_key_survives_a_summary():
    draw = np.random.default_rng(3)
    for _ in range(20):
        keys = draw.zipf(1.3, 5000).clip(max=2**31).astype(np.uint32)
        least = 30
        summary = collocations.Summary(len(keys) // least + 1)
        for some in np.array_split(keys, 17):
            summary.add(*np.unique(some, return_counts=True))
            assert len(summary.keys) <= summary.capacity
        true = Counter(keys.tolist())
        assert summary.lost < least
        assert {k for k, n in true.items() if n >= least} <= set(summary.frequent(least).tolist())
