from fractions import Fraction

import numpy as np
import pytest

from revlens.llm.whitening import eigenvalues_above, leading_components, whiten


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_pivots_count_eigenvalues(size):
    pick = np.random.default_rng(size)
    a = pick.normal(size=(size, size))
    a += a.T
    a[np.diag_indices(size)] *= pick.integers(0, 2, size)  # zeros on the diagonal need blocks of two
    values = np.linalg.eigvalsh(a)
    for shift in [0.0, *pick.normal(size=20) * size**0.5]:
        assert eigenvalues_above(a, shift) == (values > shift).sum()


def test_components_of_close_equal_and_missing_variances():
    pick = np.random.default_rng(5)
    turn = np.linalg.qr(pick.normal(size=(12, 12)))[0]
    spread = np.array([9, 9 * (1 - 1e-9), 5, 5, 5, 2, 1e-3, 0, 0, 0, 0, 0])
    matrix = turn * spread @ turn.T
    values, vectors = leading_components((matrix + matrix.T) / 2, 10)
    assert np.allclose(values, spread[:7], rtol=1e-10, atol=1e-14)
    assert np.allclose(vectors.T @ vectors, np.eye(7), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)


def test_whitened_vectors_match_a_direct_solution(spark):
    pick = np.random.default_rng(2)
    x = np.floor(pick.normal(size=(300, 6)) * [300, 200, 100, 50, 20, 5] @ np.linalg.qr(pick.normal(size=(6, 6)))[0]).astype(int) + 100000
    x[7] = x[8]
    odd = [(900, None), (901, []), (902, [1, None, 3, 4, 5, 6]), (903, [1, 2, 3])]
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(x)] + [(i, v, 1.0) for i, v in odd]
    found = whiten(spark.createDataFrame(rows, "vec_id int, vector array<long>, whitened double").repartition(5), 4).toPandas()
    assert len(found) == 300 * 4 and found.n.eq(300).all() and set(found.vec_id) == set(range(300))
    mean = x.mean(axis=0)
    values, vectors = np.linalg.eigh((x - mean).T @ (x - mean) / 300)
    expected = ((x - mean) @ vectors / np.sqrt(values))[:, ::-1][:, :4]
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    got *= np.sign((got * expected).sum(axis=0))
    assert np.allclose(got, expected, atol=1e-8)
    assert np.allclose(found[found.vec_id == 0].explained, values[::-1][:4] / values.sum())
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-10
    sums = x.sum(axis=0).tolist()
    assert {r.vec_id: int(r.deviation) for r in found.itertuples()} == {
        i: sum((300 * a - s) ** 2 for a, s in zip(v.tolist(), sums, strict=True)) for i, v in enumerate(x)}


def test_sums_of_squares_beyond_64_bits_are_exact(spark):
    rows = [(i, [i * 80_000_000, 7]) for i in range(2)] * 200
    found = whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>"), 8).collect()
    assert len(found) == 400  # the second dimension never changes
    assert {r.deviation for r in found} == {(400 * Fraction(80_000_000, 2)) ** 2}


@pytest.mark.parametrize("rows", [[], [(1, [3, 4])], [(1, [3, 4]), (2, [3, 4])], [(1, None)]])
def test_no_variance_gives_no_rows(spark, rows):
    found = whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>"))
    assert found.collect() == [] and found.columns[-1] == "identity_error"
