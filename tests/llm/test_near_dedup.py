import random
import tempfile
from collections import Counter

import pytest

from ledgerhouse.llm import near_dedup


def _shingles(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        low = low.replace(c, " ")
    words = [w for w in low.split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Components by comparing every pair."""
    sets = {i: _shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def _rows():
    """Texts made up for the test: families of edited copies, chains of edits, copies and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.randint(40, 120))
        for _ in range(8):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    odd = [None, "", " \n\t", "one two", "ONE  two", "one two three", "É é x", "é É x", "a " * 3000, "a " * 40]
    ids = rng.sample(range(10_000), len(texts) + len(odd))
    return list(zip(ids, texts + odd))


@pytest.mark.parametrize("block", [near_dedup.GROUP_BLOCK, 200])
def test_components_equal_comparing_every_pair(spark, monkeypatch, block):
    """Also with groups dealt over many blocks, as large groups are."""
    rows = _rows()
    monkeypatch.setattr(near_dedup.candidate_groups, "__defaults__", (block,))
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, band string, hub int")
    got = near_dedup.near_duplicates(docs).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected(rows)


def test_tasks_stay_small_when_few_are_linked_to_the_hub(spark, monkeypatch, tmp_path):
    """A family of made-up edited copies, each too far from the first to be linked with it."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(200)]
    rows = [(0, " ".join(base))]
    for i in range(1, 121):
        words = list(base)
        for at in rng.sample(range(200), 9):
            words[at] = f"x{i}"
        rows.append((i, " ".join(words)))
    verified, folder = near_dedup._verified, str(tmp_path)

    def watched(group):
        with tempfile.NamedTemporaryFile("w", dir=folder, delete=False) as f:
            f.write(str(len(group)))
        return verified(group)

    monkeypatch.setattr(near_dedup, "_verified", watched)
    monkeypatch.setattr(near_dedup.candidate_groups, "__defaults__", (2000,))
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected(rows)
    # A block holds some ten texts, and two blocks meet.
    assert max(int(p.read_text()) for p in tmp_path.iterdir()) < 50


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_dedup.near_duplicates(docs).collect() == []


def test_keeps_the_first_of_each_group_with_all_columns(spark):
    docs = spark.createDataFrame([(3, "a b c d e f", "x"), (1, "A b c d e  f", "y"), (2, None, None)], "doc_id long, text string, kept string")
    kept = near_dedup.keep_one_of_each(spark, docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2}
