"""Near-duplicate operators against brute force.  All rows are made up for the tests."""

import numpy as np
import pytest

from hostmetrics.llm import embedding_dedup, simhash
from hostmetrics.llm.components import component_roots, local_roots


def test_golay_indices_meet_within_two_bits():
    rng = np.random.default_rng(5)
    words = rng.integers(0, 1 << 23, 5000)
    changed = words ^ (1 << rng.integers(0, 23, 5000)) ^ (1 << rng.integers(0, 23, 5000))
    a, b = simhash.codeword_indices(words), simhash.codeword_indices(changed)
    assert (a[:, :, None] == b[:, None, :]).any((1, 2)).all()


@pytest.mark.parametrize("limit", [10, 30_000])  # neighbour search and pairwise comparison
def test_fingerprint_links_equal_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "PAIRWISE_ROWS", limit)
    rng = np.random.default_rng(6)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    near = [b ^ np.uint64(1 << int(i)) ^ np.uint64(1 << int(j)) for b in base for i, j in rng.integers(0, 64, (30, 2))]
    values = np.unique(np.concatenate([base, near]))
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 2)
    want = values[local_roots(len(values), a, b)]
    keys = simhash.fingerprint_keys(values)
    order = np.lexsort((values[keys[0]], keys[1]))
    found = simhash._links_of_keys(keys[1][order], values[keys[0]][order])
    at = [np.searchsorted(values, ends) for ends in found]
    assert (values[local_roots(len(values), *at)] == want).all()


def test_odd_documents(spark):
    text = "one two three four five six seven eight nine ten " * 9
    rows = [(5, text), (3, text), (3, text), (None, text), (7, None), (8, " \n"), (9, "Ab"), (10, "aB"), (11, "É"), (12, "é")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fp string")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert got == {5: 3, 3: 3, None: 3, 7: 7, 8: 7, 9: 9, 10: 9, 11: 11, 12: 12}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([3, None, 7, 9, 11, 12], key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 300)] + [(900, 901), (901, 900), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in component_roots(links).collect()} == {**dict.fromkeys(range(301), 0), 900: 900, 901: 900}


@pytest.mark.parametrize("block", [100, 4096])  # with an index, and without as there are few vectors
def test_embedding_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(60, 16))
    vectors = np.repeat(centres, 12, axis=0) + rng.normal(size=(720, 16)) * rng.choice([0.02, 0.1, 0.2], (720, 1))
    vectors[5] = vectors[4]
    labels = rng.integers(0, 2, 720)
    labels[5] = labels[4]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v.tolist(), int(x)) for i, (v, x) in enumerate(zip(vectors, labels))]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(frame).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    roots = local_roots(720, *np.nonzero(linked))
    assert linked.sum() > 500 and len(got) == len(rows)
    assert sum(got[i].n_links for i in range(720)) >= 0.99 * linked.sum()
    assert all(got[i].n_links <= n for i, n in enumerate(linked.sum(1)))
    assert np.mean([got[i].component_id == roots[i] for i in range(720)]) >= 0.99
    assert all(got[i].n_links == 0 and got[i].kept for i in got if i >= 1000)
    assert embedding_dedup.near_duplicates(frame.limit(0)).count() == 0


@pytest.mark.parametrize("block", [20, 4096])
def test_embeddings_of_several_lengths_and_repeated_ids(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    rng = np.random.default_rng(9)
    vectors = [v for n, width in ((60, 8), (30, 12), (9, 1), (1, 5)) for v in np.repeat(rng.normal(size=(n // 3 + 1, width)), 3, axis=0)]
    vectors = [v * rng.choice([1.0, 2.0]) for v in vectors]
    ids = rng.integers(0, 40, len(vectors))  # most ids stand for several vectors
    frame = spark.createDataFrame([(int(i), v.tolist(), "a", 1) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>, label string, node int")
    linked = np.array([[len(v) == len(w) and v @ w >= 0.98 * np.linalg.norm(v) * np.linalg.norm(w) for w in vectors] for v in vectors])
    roots = local_roots(len(vectors), *np.nonzero(linked))
    smallest = [min(ids[roots == root]) for root in roots]
    want = sorted((int(i), int(n) - 1, int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(1), smallest))
    assert sorted(map(tuple, embedding_dedup.near_duplicates(frame).collect())) == want
