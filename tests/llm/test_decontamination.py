import random
from collections import Counter

from ledgerhouse.llm import decontamination


def _shingles(words, size):
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def expected(docs, items):
    """Every window of every item's length, compared by shingle counts."""
    out = {}
    for d, text in docs:
        words = (text or "").lower().split()
        out[d] = {}
        for i, item in items:
            parts = (item or "").lower().split()
            if not parts or i is None or not words:
                continue
            size = min(5, len(parts))
            wanted, every = _shingles(parts, size), _shingles(words, size)
            width = min(len(wanted), len(every))
            for w in range(len(every) - width + 1) if width else []:
                shared = sum((Counter(every[w : w + width]) & Counter(wanted)).values())
                union = width + len(wanted) - shared
                if 100 * shared >= 75 * union:
                    out[d][i] = max(out[d].get(i, 0), shared / union)
    return out


def _tables():
    """Made up for the test: whole, edited and broken-off benchmark passages in random text."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([8, 13, 20, 20, 45])))) for i in range(25)]
    items += [(90, "two words"), (91, None), (92, " "), (None, "w1 w2 w3 w4 w5 w6"), (93, items[0][1])]
    docs = [(0, None), (1, ""), (2, "Two  WORDS"), (3, "not two words here")]
    for d in range(4, 90):
        words = rng.choices(vocabulary, k=rng.choice([0, 3, 60, 200]))
        for _ in range(rng.choice([0, 1, 1, 2])):
            passage = items[rng.randrange(25)][1].upper().split()
            for _ in range(rng.choice([0, 0, 1, 2])):
                passage[rng.randrange(len(passage))] = "edited"
            at = rng.randint(0, len(words))
            words[at:at] = passage[: rng.choice([len(passage), len(passage), len(passage) * 9 // 10])]
        docs.append((d, " ".join(words)))
    return docs, items


def test_finds_the_windows_that_comparing_everything_finds(spark):
    docs, items = _tables()
    table = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, item_ids string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = expected(docs, items)
    assert sum(map(bool, want.values())) > 30
    for pass_chars in (decontamination.PASS_CHARS, 1500):
        got = decontamination.benchmark_leaks(table, benchmark, pass_chars).collect()
        assert {r.doc_id: r.item_ids for r in got} == {d: sorted(x) for d, x in want.items()}
        assert all(r.leaked == bool(want[r.doc_id]) and abs(r.similarity - max(want[r.doc_id].values(), default=0)) < 1e-12 for r in got)
        kept = decontamination.drop_leaked(spark, table, benchmark, pass_chars)
        assert sorted(map(tuple, kept.collect())) == sorted((d, t, "x") for d, t in docs if not want[d])


def test_drop_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 0), (2, "other", 1)], "doc_id long, text string, leaked int")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.drop_leaked(spark, docs, none).count() == 2
    one = spark.createDataFrame([(7, "b c d e f")], "item_id long, text string")
    kept = decontamination.drop_leaked(spark, docs, one)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [2]
    assert decontamination.benchmark_leaks(docs.limit(0), one).collect() == []
