import numpy as np
import pytest

from revlens.llm import vectors
from revlens.llm.vectors import Block, linked, similar_vectors


def groups_by_hand(rows, threshold):
    good = {i: np.array(v, float) for i, v in rows
            if i is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and np.any(np.array(v, float))}
    links, group = {i: 0 for i, _ in rows}, {i: i for i, _ in rows}
    for i, a in good.items():
        for j, b in good.items():
            if i < j and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= threshold:
                links[i], links[j] = links[i] + 1, links[j] + 1
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (links[i], group[i], None if i is None else group[i] == i) for i, _ in rows}


@pytest.mark.parametrize("block", [40, 8192])
def test_links_match_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vectors, "TILE_VECTORS", 16)
    pick = np.random.default_rng(3)
    centers = pick.normal(size=(12, 8))
    data = [(centers[pick.integers(12)] + pick.normal(size=8) * pick.choice([0, .1, .3, .45])).astype(np.float32).tolist() for _ in range(150)]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1e-30] * 8, [1e-30] * 8, [1.0] * 3, [2.0] * 3]
    rows = [(int(i), v) for i, v in zip(pick.permutation(160), data + odd, strict=True)] + [(None, [1.0] * 3)]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == groups_by_hand(rows, 0.9)


def test_rounding_bound_loses_no_pair():
    pick = np.random.default_rng(1)
    x, y = pick.normal(size=(2, 300, 64))
    y[:150] = x[:150] + pick.normal(size=(150, 64)) * pick.uniform(.3, .6, (150, 1))
    a, b = (Block(np.arange(300), np.ones(300), m) for m in (x, y))
    i, j = linked(a, b, slice(0, 300), slice(0, 300), 0.9)
    exact = np.argwhere(a.vectors @ b.vectors.T >= 0.9)
    assert len(exact) > 20 and np.array_equal(np.stack([i, j], 1), exact)


def test_no_vectors(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
