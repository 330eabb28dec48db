"""Periodic runs against a comparison of all periods.  The texts are made up for the tests."""

import random

import numpy as np
import pytest

from hostmetrics.llm import periodic_runs
from hostmetrics.llm.recompression import Grammar


def by_brute_force(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= max(24, 3 * period):
                    found.setdefault((start, at), period)
                start = at - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def some_text(rng):
    words = []
    while rng.random() < 0.8:
        part = rng.choices("abcdefgh"[: rng.choice([1, 2, 8])], k=rng.randint(1, 20))
        words += part * rng.choice([1, 1, 3, 4, 9]) + part[: rng.randint(0, len(part))]
    return words


@pytest.mark.parametrize("seed", range(4))
def test_common_equals_a_comparison_by_symbol(seed):
    rng = np.random.default_rng(seed)
    symbols = np.append(np.concatenate([np.tile(rng.integers(0, 1 + seed, rng.integers(1, 9)), rng.integers(1, 9)) for _ in range(30)]), 9)
    a, b = rng.integers(0, len(symbols), (2, 500))
    a, b = a[a != b], b[a != b]
    want = []
    for x, y in zip(a, b):
        n = 0
        while symbols[x + n] == symbols[y + n]:
            n += 1
        want.append(n)
    assert Grammar(symbols, 10).common(a, b).tolist() == want


@pytest.mark.parametrize("chunk", [50, 1 << 20])
def test_runs_equal_a_comparison_of_all_periods(monkeypatch, chunk):
    monkeypatch.setattr(periodic_runs, "CHUNK", chunk)
    rng = random.Random(chunk)
    texts = [some_text(rng) for _ in range(400)] + [[], ["a"] * 500]
    words = np.array([ord(w) - 97 for t in texts for w in t])
    got = np.stack(periodic_runs.find_runs(words, np.array([len(t) for t in texts])), 1).tolist()
    want = [[i, *run] for i, t in enumerate(texts) for run in by_brute_force(t)]
    assert len(want) > 300 and got == want


def test_collapsed_texts(spark):
    line = " ".join(["x"] + ["to and fro"] * 12 + ["y"])
    texts = [line, None, "", " \n", "\tno break  here\n", line.replace(" ", "\r\n"), "a " * 60_000]
    docs = spark.createDataFrame([(i // 2 or None, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = periodic_runs.collapse_runs(docs.coalesce(1)).collect()
    assert [r.collapsed for r in rows] == ["x to and fro y", "", "", "", "no break here", "x to and fro y", "a"]
    assert [[tuple(run) for run in r.runs] for r in rows] == [[(1, 36, 3)], [], [], [], [], [(1, 36, 3)], [(0, 60_000, 1)]]
    assert [r.doc_id for r in rows] == [None, None, 1, 1, 2, 2, 3]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
