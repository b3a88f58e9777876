import math

import numpy as np

from ledgerhouse.llm import near_vectors


def _vectors():
    """Made up for the test: families around random centres, copies and odd rows."""
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(15):
        centre = rng.standard_normal(32)
        rows += [(centre + rng.standard_normal(32) * s).tolist() for s in (0, 0, 0.05, 0.15, 0.2, 0.22, 0.3, 0.5)]
    rows += [rows[0]] * 5 + [[2 * x for x in rows[0]]]
    rows += [None, [], [0.0] * 32, [math.nan] + [1.0] * 31, [math.inf] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0], [1.0, 2.1]]
    ids = rng.permutation(1000)[: len(rows)].tolist()
    return list(zip(ids, rows))


def expected(rows, threshold=0.95):
    def cosine(a, b):
        whole = [x is not None and len(x) and all(v is not None and math.isfinite(v) for v in x) and any(x) for x in (a, b)]
        if not all(whole) or len(a) != len(b):
            return -1
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    links = {i: {j for j, b in rows if i != j and cosine(a, b) >= threshold} for i, a in rows}
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(links[i]), min(seen), min(seen) == i)
    return out


def test_links_equal_comparing_every_pair(spark):
    rows = _vectors()
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, dim int")
    for block in (near_vectors.BUCKET_BLOCK, 3):
        got = near_vectors.near_duplicate_vectors(table, block=block).collect()
        assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == expected(rows)
        assert len(got) == len(rows)


def test_empty_table(spark):
    assert near_vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_buckets_stay_small_and_pairs_found_at_every_size():
    assert near_vectors.tables_and_bits(0) == near_vectors.tables_and_bits(1_000_000) == (36, 14)
    rng = np.random.default_rng(3)
    for rows in (10**7, 10**9):
        tables, bits = near_vectors.tables_and_bits(rows)
        assert rows / 2**bits <= near_vectors.BY_CHANCE
        a, b = rng.standard_normal((2, 300, 16))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(axis=1, keepdims=True) * a
        b = 0.95 * a + math.sqrt(1 - 0.95**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
        keys = [near_vectors.bucket_keys(x, tables, bits) for x in (a, b)]
        assert (keys[0] == keys[1]).any(axis=1).mean() > 0.99
