"""Similar shingle sets, clusters and whitened vectors against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from roadlens.llm import shingle_join
from roadlens.llm.clustering import centroid_clusters
from roadlens.llm.shingle_join import index_lists, shingle_set, similar_sets
from roadlens.llm.whitening import refined_eigenvectors, whitened_vectors


def components_by_hand(rows: list[tuple[int, str | None]], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for key, text in rows:
        split = (text or "").lower().split()
        size = min(words, len(split))
        sets[key] = {tuple(split[i : i + size]) for i in range(len(split) - size + 1)} if size else set()
    root = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and root[a] < root[b] and 100 * len(x & y) >= percent * len(x | y):
                    root[b], changed = root[a], True
    return {key: (len(x), root[key]) for key, x in sets.items()}


def edited(rng: random.Random, text: str, edits: int) -> str:
    split = text.split()
    for _ in range(edits):
        split[rng.randrange(len(split))] = f"n{rng.randrange(10**6)}"
    return " ".join(split)


@pytest.mark.parametrize("percent, tile, block", [(90, 4096, 256), (90, 6, 2), (80, 6, 3)])
def test_components_equal_brute_force(spark, monkeypatch, percent, tile, block):
    monkeypatch.setattr(shingle_join, "TILE", tile)
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    rng = random.Random(percent + tile)
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [None, "", " \n", "one", "One", "one two", "one two three", "one two three four", "x " * 500]
    for size in (9, 12, 30, 90, 200, 400):
        base = " ".join(f"w{rng.randrange(500)}" for _ in range(size))
        texts += [base, f"{base} {passage}"] + [edited(rng, base, rng.randrange(1 + size // 25)) for _ in range(25)]
    rows = list(enumerate(texts * 2))
    rng.shuffle(rows)
    # The extra columns bear names that the operator uses itself.
    docs = spark.createDataFrame([(k, t, 1, "old") for k, t in rows], "doc_id long, text string, component_id int, `set` string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_sets(docs, 3, percent).collect()}
    assert found == components_by_hand(rows, 3, percent)


def test_similar_sets_without_keys_or_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (None, "e f g"), (3, None), (None, None)], "doc_id long, text string")
    found = sorted((tuple(r) for r in similar_sets(docs).collect()), key=str)
    assert found == sorted([(None, 2, 7), (7, 2, 7), (None, 1, None), (3, 0, 3), (None, 0, None)], key=str)
    assert similar_sets(docs.limit(0)).count() == 0


def test_similar_sets_share_an_index_list():
    rng = random.Random(4)
    for _ in range(300):
        size = rng.randrange(1, 400)
        words = [f"w{i}" for i in range(size)]
        other = words[: size - rng.randrange(1 + size // 12)] + [f"v{i}" for i in range(rng.randrange(1 + size // 12))]
        a, b = (shingle_set(" ".join(w).encode(), 1) for w in (words, other))
        if 100 * len(np.intersect1d(a, b)) >= 90 * len(np.union1d(a, b)):
            assert len(np.intersect1d(index_lists(a, 90)[0], index_lists(b, 90)[0]))


ODD_VECTORS = [(900, None), (901, [1.0, None, 0.0]), (902, [float("nan")] * 3), (903, [float("inf")] * 3), (904, []), (905, [1.0, 2.0])]


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(200, 3)).astype(np.float32))]
    rows += [(1000 + i, v) for i, v in rows[:20]]
    df = spark.createDataFrame([(*r, "old") for r in rows + ODD_VECTORS], "vec_id long, embedding array<float>, cluster string")
    found = {r["vec_id"]: (r["cluster"], r["distance"], r["cluster_inertia"], r["inertia"], r["centroid"]) for r in centroid_clusters(df, k=5, size=3).collect()}
    x = np.array([np.floor(64 * np.array(v)) for _, v in rows], int)
    first = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest())[:5]
    centroids = x[first]
    for last in (False, False, False, True):
        apart = ((x[:, None] - centroids) ** 2).sum(2)
        own = apart.argmin(1)
        if not last:
            centroids = np.array([x[own == c].sum(0) // (own == c).sum() if (own == c).any() else centroids[c] for c in range(5)])
    least = apart.min(1)
    want = {k: (own[i], least[i], least[own == own[i]].sum(), least.sum(), centroids[own[i]].tolist()) for i, (k, _) in enumerate(rows)}
    assert found == want


def test_few_or_no_vectors_to_cluster(spark):
    df = spark.createDataFrame([(1, [0.0, 0.0]), (None, [0.0, 1.0]), (2, [0.0, 1.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found = centroid_clusters(df, size=2).collect()
    assert len(found) == 4 and {r["distance"] for r in found} == {0}
    assert centroid_clusters(df.where("vec_id is null"), size=2).first()["distance"] == 0
    assert centroid_clusters(df.limit(0)).count() == 0


def test_eigenvectors_of_clustered_values_to_double_precision():
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0].astype(np.longdouble)
    for _ in range(6):
        turn = turn + turn @ ((np.eye(40) - turn.T @ turn) / 2)
    # Values that single precision takes for equal, really equal ones, and ones far apart.
    values = np.sort(np.concatenate([1 + np.arange(6) * 1e-8, [2.0] * 4, [3, 3 + 1e-6], np.linspace(5, 900, 28)]))[::-1]
    found, vectors = refined_eigenvectors((turn * values) @ turn.T)
    assert np.allclose(found, values, rtol=1e-14)
    assert abs(vectors.T @ vectors - np.eye(40)).max() < 1e-15
    lone = [i for i, v in enumerate(values) if v != 2]
    assert max(np.linalg.norm(vectors[:, i] - turn[:, i] * (turn[:, i] @ vectors[:, i])) for i in lone) < 1e-8


def test_whitened_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(150, 3)) * [1, 0.5, 0.1] + [5, 0, 0])]
    rows += rows[:10]
    df = spark.createDataFrame([(*r, "old") for r in rows + ODD_VECTORS], "vec_id long, embedding array<double>, n string")
    found = sorted(whitened_vectors(df).collect(), key=lambda r: (r["component"], r["vec_id"]))
    rows.sort()
    x = np.array([np.floor(1024 * np.array(v)) for _, v in rows]) + 100_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    got = np.array([r["whitened"] for r in found]).reshape(3, -1).T
    assert np.allclose(got * np.sign(got[0]), want * np.sign(want[0]), atol=1e-9)
    exact = ((len(x) * x.astype(int) - x.astype(int).sum(0)) ** 2).sum(1)
    assert [r["deviation"] for r in found] == exact.tolist() * 3
    assert {r["n"] for r in found} == {160} and found[0]["identity_error"] < 1e-12
    assert np.allclose([r["explained"] for r in found[::160]], values[::-1] / values.sum())


def test_vectors_without_variance_have_no_components(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitened_vectors(df).count() == 0
    assert whitened_vectors(df.limit(0)).count() == 0
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 2.0])], "vec_id long, embedding array<double>")
    assert sorted(abs(r["whitened"]) for r in whitened_vectors(line).collect()) == pytest.approx([1, 1])
