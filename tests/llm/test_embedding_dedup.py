"""Linked vectors against a full comparison."""

import numpy as np

from orrery.llm import groups
from orrery.llm.embedding_dedup import lattice_neighbours, near_duplicate_vectors, nearest_lattice_points
from tests.llm.test_simhash import components


def test_nearest_lattice_point_beats_its_neighbours():
    x = np.random.default_rng(1).normal(size=(500, 8)) * 3
    point, steps = nearest_lattice_points(x), lattice_neighbours()
    assert len(steps) == 240 and np.allclose((steps ** 2).sum(axis=1), 2)
    near = ((x - point) ** 2).sum(axis=1)
    assert all((near <= ((x - point - s) ** 2).sum(axis=1) + 1e-9).all() for s in steps)


def vectors():
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(60):
        centre = rng.normal(size=32)
        for _ in range(rng.integers(1, 6)):
            rows.append((centre + rng.normal(size=32) * rng.choice([0.02, 0.1, 0.25])).tolist())
    rows += [None, [0.0] * 32, [float("nan")] + [1.0] * 31, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [], [1.0]]
    return list(enumerate(rows, start=3))


def test_links_match_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(groups.deal_cells, "__defaults__", (3,))  # several blocks per cell
    rows = vectors()
    found = {r["vec_id"]: r for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    good = {i: np.array(v) / np.linalg.norm(v) for i, v in rows[:-7]}
    linked = {(a, b) for a in good for b in good if a != b and good[a] @ good[b] >= 0.95}
    low = components([i for i, _ in rows], lambda a, b: (a, b) in linked)
    assert len(linked) > 50
    assert {i: r["component_id"] for i, r in found.items()} == low
    assert {i: r["n_links"] for i, r in found.items()} == {i: sum(a == i for a, _ in linked) for i, _ in rows}
    assert all(r["kept"] == (i == low[i]) for i, r in found.items())


def test_without_usable_vectors(spark):
    empty = spark.createDataFrame([(1, None), (2, [])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in near_duplicate_vectors(empty).orderBy("vec_id").collect()] == [
        (1, 0, 1, True), (2, 0, 2, True)]
    assert near_duplicate_vectors(empty.limit(0)).count() == 0
