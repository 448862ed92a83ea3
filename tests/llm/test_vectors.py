"""Near-duplicate vectors against a comparison of all pairs.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from mirrorsync.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, digest string, n int, unit int"
WIDTH = 48


def near(centre: np.ndarray, cosine: float, rng: np.random.Generator) -> np.ndarray:
    noise = rng.normal(size=centre.shape)
    noise -= noise @ centre / (centre @ centre) * centre
    return centre / np.linalg.norm(centre) * cosine + noise / np.linalg.norm(noise) * (1 - cosine**2) ** 0.5


def brute_force(rows: list) -> dict:
    """Links and smallest reachable id of each row, from all cosines."""
    usable = [v is not None and len(v) == WIDTH and None not in v and np.isfinite(v).all() and any(v) for _, v, *_ in rows]
    units = np.array([np.float64(np.float32(v)) / np.linalg.norm(np.float32(v).astype(float)) if u else np.zeros(WIDTH) for (_, v, *_), u in zip(rows, usable, strict=True)])
    linked = units @ units.T >= vectors.SIMILAR
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    for _ in rows:
        before = group.copy()
        group = np.minimum(group, np.where(linked, group, len(rows)).min(axis=1))
        if (group == before).all():
            break
    return {i: (int(n), int(g)) for i, (n, g) in enumerate(zip(linked.sum(axis=1), group, strict=True))}


@pytest.fixture(scope="module")
def rows():
    """Unrelated vectors, pairs, a chain, copies, a tight group, a loose one that no ball holds, and odd rows."""
    rng = np.random.default_rng(1)
    found = list(rng.normal(size=(400, WIDTH)))
    found += [near(v, 0.97, rng) * 3 for v in found[:60]]
    chain = [found[60]]
    for _ in range(12):
        chain.append(near(chain[-1], 0.96, rng))
    found += [*chain[1:], *[found[61]] * 40]
    found += [near(found[62], c, rng) for c in (0.99, 0.976) for _ in range(150)]
    found = [v.tolist() for v in found]
    holed = [None, *found[0][1:]]
    found += [None, [], [0.0] * WIDTH, holed, [float("nan")] * WIDTH, [float("inf"), *found[0][1:]], found[0][:5], [1e38] * WIDTH, [2e-38] * WIDTH]
    order = rng.permutation(len(found))
    return [(i, found[k], "x", 0, 1) for i, k in enumerate(order)]


@pytest.mark.parametrize("pack", [512, 40])
def test_links_match_all_pairs(spark, rows, pack, monkeypatch):
    monkeypatch.setattr(vectors, "PACK", pack)
    found = vectors.link_alike(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == brute_force(rows)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_hardly_alike_vectors_are_found():
    """Recall of the inverted lists for pairs at the threshold itself."""
    rng = np.random.default_rng(2)
    one = rng.normal(size=(3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other = np.array([near(v, vectors.SIMILAR, rng) for v in one])
    pivots = vectors.choose_pivots(one, 1024)
    keys = [vectors.pivot_keys(v, pivots) for v in (one, other)]
    assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(*keys, strict=True)]) > 0.97


def test_null_and_repeated_ids_and_empty_tables(spark):
    row, other = [1.0, 2.0, 3.0], [-1.0, 5.0, 0.0]
    table = spark.createDataFrame([(None, row), (4, row), (4, row), (None, other), (7, None)], "vec_id long, embedding array<double>")
    found = sorted(tuple(r) for r in vectors.link_alike(table).fillna(-1).collect())
    assert found == [(-1, 0, -1, True), (-1, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True), (7, 0, 7, True)]
    assert vectors.link_alike(table.limit(0)).count() == 0
    assert vectors.link_alike(table.where("embedding IS NULL")).count() == 1
