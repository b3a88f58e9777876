import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerhouse.llm import whitening
from ledgerhouse.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("kind", ["full", "flat", "equal", "split", "one"])
def test_eigenpairs(kind):
    draw = np.random.default_rng(1)
    spread = draw.standard_normal((40, 12))
    matrix = {
        "full": spread.T @ spread,
        "flat": np.outer(spread[0], spread[0]),  # one direction, eleven times zero
        "equal": np.eye(12) * 3,
        "split": np.diag([5.0, 5, 5, 1, 1, 0, 0, 2, 2, 2, 9, 9]),
        "one": np.array([[4.0]]),
    }[kind]
    values, vectors = whitening.leading_pairs(matrix, 8)
    true = np.linalg.eigvalsh(matrix)[::-1][:8]
    assert np.allclose(values, true, atol=1e-12 * (1 + abs(true).max()))
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-9)
    assert np.allclose(vectors @ matrix, values[:, None] * vectors, atol=1e-9 * (1 + abs(true).max()))


def _plain(x):
    """n, deviations, whitened columns and shares by numpy's own eigenvectors."""
    n, total = len(x), x.sum(axis=0)
    y = (n * x - total) / n
    cov = y.T @ y / n
    values, vectors = np.linalg.eigh(cov)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    return ((n * x - total) ** 2).sum(axis=1), y @ vectors / np.sqrt(values), values / np.trace(cov)


def test_whole_table_against_numpy(spark):
    table = read_table(spark, data_dir("sf0.01"), "embeddings").orderBy("vec_id").toPandas()
    x = np.floor(np.array(table["embedding"].tolist(), np.float64) * 1024).astype(np.int64) + 100_000
    deviation, scores, share = _plain(x)
    got = whitening.whitened_embeddings(spark, data_dir("sf0.01")).orderBy("component", "vec_id").toPandas()
    assert len(got) == 8 * len(table) and (got["n"] == len(table)).all()
    assert (got["deviation"].to_numpy().reshape(8, -1) == deviation).all()
    mine = got["whitened"].to_numpy().reshape(8, -1).T
    signs = np.sign((mine * scores).sum(axis=0))
    assert np.allclose(mine * signs, scores, atol=1e-7)
    assert np.allclose(got["explained"].to_numpy().reshape(8, -1)[:, 0], share, rtol=1e-9)
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 0.0, 1.0]), (2, [0.25, 0.5, 1.0]), (2, [0.25, 0.5, 1.0]), (3, None), (4, [1.0, None, 0.0]), (5, [nan, 0.0, 0.0])]
    rows += [(6, [1.0, -inf, 0.0]), (7, []), (8, [1.0, 2.0]), (None, [0.0, 0.0, 1.0])]
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], "vec_id long, embedding array<float>, n int, scores string")
    got = whitening.whitened_vectors(table).collect()
    # Two directions at most, as the third entry never changes.
    assert sorted((r.vec_id or 0, r.component) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1), (2, 1), (2, 2), (2, 2)]
    assert {r.n for r in got} == {4} and abs(sum({r.component: r.explained for r in got}.values()) - 1) < 1e-12
    equal = table.where("vec_id = 2")
    for nothing in (table.limit(0), equal, table.where("vec_id IN (3, 4, 5, 6, 7)")):
        assert whitening.whitened_vectors(nothing).collect() == []


def test_deviations_past_64_bits_are_exact():
    fit = whitening.Fit(10**9, np.array([10**14 + 3, 5]), None, None, None)
    x = np.array([[101_000, 7], [99_000, 2]])
    exact = [sum((fit.n * int(a) - int(s)) ** 2 for a, s in zip(row, fit.sums)) for row in x]
    assert [int(v) for v in whitening._deviations(x, fit).to_pylist()] == exact


def test_result_ignores_how_rows_are_dealt(spark):
    table = read_table(spark, data_dir("sf0.001"), "embeddings")
    one, many = (whitening.whitened_vectors(table.repartition(n)).agg(F.sum("deviation"), F.sum(F.abs("whitened"))).first() for n in (1, 9))
    assert one[0] == many[0] and abs(one[1] - many[1]) < 1e-6
