"""Vector codes and groups of near-equal vectors against brute force. All vectors are made up here."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tillsight.llm import similar_vectors, vector_codes

ROWS = "vec_id long, embedding array<float>, label int, vector string, component string"


def embeddings(spark, vectors, labels=None):
    """Rows whose further columns clash with names the operators use."""
    labels = labels or [i % 3 if i % 7 else None for i in range(len(vectors))]
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], n, "x", "x") for (i, v), n in zip(vectors, labels)], ROWS)


def codes_by_brute_force(vectors, labels, parts, entries, rounds):
    """The same codes with plain integers, one part and one entry after the other."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in list(cut)[:entries]] for p in range(parts)]

    def assign(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            near = {}
            for v in cut.values():
                near.setdefault(assign(v[p], books[p])[1], []).append(v[p])
            for k, own in near.items():
                books[p][k] = [sum(xs) // len(own) for xs in zip(*own)]
    found = {i: [assign(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    errors = {i: sum(d for d, _ in row) for i, row in found.items()}
    by_label = {}
    for i, error in errors.items():
        by_label[labels[i]] = by_label.get(labels[i], 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in row), errors[i], by_label[labels[i]], digest) for i, row in found.items()}


@pytest.mark.parametrize("n, parts, entries", [(300, 4, 10), (5, 2, 64), (40, 16, 8)])
def test_codes_equal_brute_force(spark, n, parts, entries):
    random = np.random.default_rng(n)
    # Coarse steps give many ties, equal parts and entries that nothing is nearest to.
    vectors = {i: np.float32(random.integers(-3, 4, 16) / 64).tolist() for i in range(n)}
    vectors[n] = vectors[0]
    labels = {i: int(random.integers(0, 3)) if i % 5 else None for i in vectors}
    bad = [(n + 1, None), (n + 2, [None] * 16), (n + 3, [float("nan")] * 16), (-1, [float("inf")] * 16), (n + 4, []), (n + 5, [1.0] * 3)]
    rows = embeddings(spark, [*vectors.items(), *bad], [*labels.values(), *[1] * len(bad)])
    found = vector_codes.compress_vectors(rows.repartition(5), parts=parts, entries=entries).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == codes_by_brute_force(vectors, labels, parts, entries, 2)


def test_codes_of_very_large_components_and_no_rows(spark):
    found = vector_codes.compress_vectors(embeddings(spark, [(1, [3e38] * 16), (2, [-3e38] * 16), (None, [0.5] * 16)])).collect()
    assert [(r.vec_id, r.error) for r in sorted(found, key=lambda r: r.code)] == [(1, 0), (2, 0), (None, 0)]
    assert vector_codes.compress_vectors(embeddings(spark, [(1, None)])).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(embeddings(spark, [(1, [1.0] * 15)]))


def groups_by_brute_force(vectors, cosine):
    ids = sorted(vectors)
    unit = np.array([np.array(vectors[i], "f8") / np.linalg.norm(np.array(vectors[i], "f8")) for i in ids])
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    component = np.arange(len(ids))
    for _ in ids:
        least = np.minimum(component, np.where(near, component, len(ids)).min(axis=1))
        if (least == component).all():
            break
        component = least
    return {i: (int(n), ids[c]) for i, n, c in zip(ids, near.sum(axis=1), component)}


@pytest.fixture(scope="module")
def crowd():
    """Lone vectors, pairs right at the threshold, tight and loose groups, a chain, and exact copies."""
    random = np.random.default_rng(3)
    lone = random.standard_normal((1500, 64))
    sizes = [(700, 0.1), (600, 0.22), (40, 0.2), *[(2, 0.2)] * 60]
    groups = [random.standard_normal(64) + spread * random.standard_normal((n, 64)) for n, spread in sizes]
    steps = random.standard_normal((2, 64))
    chain = [steps[0] * math.cos(a) + steps[1] * math.sin(a) for a in np.arange(0, 3, 0.2)]
    rows = np.concatenate([lone, *groups, chain, np.repeat(lone[:1], 400, axis=0), lone[1:2] * 1000])
    return {int(i): np.float32(v).tolist() for i, v in zip(random.permutation(len(rows)), rows)}


def test_groups_equal_brute_force(spark, crowd, monkeypatch):
    monkeypatch.setattr(similar_vectors, "BLOCK", 128)
    n = len(crowd)
    bad = [(n, None), (n + 1, [0.0] * 64), (n + 2, [float("nan")] * 64), (n + 3, [None] * 64), (n + 4, [1.0]), (None, crowd[0])]
    found = similar_vectors.near_equal_vectors(embeddings(spark, [*crowd.items(), *bad])).collect()
    assert len(found) == n + len(bad)
    assert all(r.n_links == 0 and r.component_id == r.vec_id and r.kept for r in found if r.vec_id is None or r.vec_id >= n)
    found = {r.vec_id: r for r in found}
    expected = groups_by_brute_force(crowd, 0.95)
    right = [i for i, (links, component) in expected.items() if (found[i].n_links, found[i].component_id) == (links, component)]
    linked = [i for i, (links, _) in expected.items() if links]
    assert len(set(right) & set(linked)) >= 0.97 * len(linked)
    assert all(found[i].n_links <= expected[i][0] and found[i].kept == (found[i].component_id == i) for i in expected)


def test_no_vectors(spark):
    assert similar_vectors.near_equal_vectors(embeddings(spark, [])).count() == 0
    assert [tuple(r) for r in similar_vectors.near_equal_vectors(embeddings(spark, [(3, None)])).collect()] == [(3, 0, 3, True)]
