import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerhouse.llm import toxicity
from ledgerhouse.llm.textbytes import text_buffer


def _texts(n, seed=2):
    """Texts made up for the test; the toxic ones hold an invented insult or words with an invented stem."""
    rng = random.Random(seed)
    parts = ["ka", "lo", "mi", "ter", "un", "dra", "esh", "bo"]
    word = lambda: "".join(rng.choices(parts, k=rng.randint(1, 4)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.choice([5, 30, 90, 300]))]
        toxic = i % 4 == 0
        for _ in range(toxic * max(1, len(words) // 40)):
            words[rng.randrange(len(words))] = rng.choice(["Grumpfel!", "zzurk" + word()])
        rows.append((i * 7, " ".join(words), int(toxic)))
    return rows


def test_windows_overlap_and_cover_every_word():
    first = np.array([0, 0, 5, 37, 70, 170])
    text, at = toxicity.windows(first)
    for t, (a, b) in enumerate(zip(first[:-1], first[1:])):
        own = at[text == t]
        assert len(own) and sorted(set(own[own >= 0].tolist())) == list(range(a, b))
        assert (np.diff(own[:, 0]) == toxicity.STRIDE).all()


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    network = toxicity.Network(1)
    network.w = {k: rng.normal(0, 0.5, v.shape) for k, v in network.w.items()}
    network.w["gram"][-1] = 0
    data, offsets = text_buffer(pa.array(["some words of a text " * 3, "few words", ""]))
    lower, starts, ends, first = toxicity.words(data, offsets, toxicity.LETTERS)
    features, number = toxicity._distinct(lower, starts, ends)
    at, labels = np.r_[number, -1][toxicity.windows(first)[1]], np.array([1.0, 0, 1])

    def loss():
        z = network.logits(network.inputs(features), at).astype(float)
        return np.mean(np.log1p(np.exp(z)) - labels * z)

    for name, (rows, gradient) in network.gradients(features, at, labels).items():
        weight = network.w[name]
        for flat in rng.choice(gradient.size, min(4, gradient.size), replace=False):
            place = np.unravel_index(flat, gradient.shape)
            where = place if isinstance(rows, slice) else (rows[place[0]], *place[1:])
            if name == "gram" and where[0] == len(weight) - 1:
                continue
            old, ends_ = weight[where], []
            for step in (1e-2, -1e-2):
                weight[where] = old + step
                ends_.append(loss())
            weight[where] = old
            assert (ends_[0] - ends_[1]) / 2e-2 == pytest.approx(gradient[place], abs=2e-4), name


def test_held_out_accuracy_and_odd_rows(spark):
    rows = _texts(1200)
    odd = [(100_001, None), (100_002, ""), (100_003, "... !"), (100_004, "ka lo " * 30_000), (100_005, "lo " * 30_000 + "grumpfel")]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(i, t, None) for i, t in odd], "doc_id long, text string, score string")
    known = [(i, y) for i, _, y in rows if i % 3] + [(100_001, 0), (100_002, None), (5, 1)]
    labels = spark.createDataFrame(known, "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity(docs, toxicity.trained_network(docs, labels)).collect()}
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    unseen = [(scores[i] >= 0.5) == bool(y) for i, _, y in rows if i % 3 == 0 or zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean(unseen) > 0.95
    assert all(scores[i] < 0.5 for i in (100_001, 100_002, 100_003, 100_004)) and scores[100_005] >= 0.5
    kept = toxicity.drop_toxic(spark, docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s < 0.5}


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert all(r.score < 0.5 for r in toxicity.toxicity(docs, toxicity.trained_network(docs, none)).collect())
    assert toxicity.toxicity(docs.limit(0), toxicity.train([], [])).collect() == []
