"""Spelling variants against a comparison of all pairs of words.  The words are made up for the tests."""

import random

from hostmetrics.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_brute_force(counts, dominance=10):
    forms = {}
    for word, n in counts.items():
        others = sorted((-counts[w], w) for w in counts if near(word, w))
        form = others[0][1] if others and -others[0][0] >= dominance * n else None
        forms[word] = (form, n, len(others), counts[form] if form else None)
    found = set()
    for word, (form, *rest) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        found.add((word, form, root, *rest))
    return found


def variants(spark, counts, **options):
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)]
    words = spark.createDataFrame(rows, "word string, n string").repartition(4)
    return [tuple(r) for r in spelling.spelling_variants(words, **options).collect()]


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    counts = {}
    for _ in range(900):
        word = "".join(rng.choices("abß", k=rng.randint(3, 6)))
        counts[word] = rng.choice([1, 2, 3, 20, 30, 200, 300, 2000])
    want = by_brute_force({w: n for w, n in counts.items() if n >= 2 and len(w) >= 4})
    got = variants(spark, counts, min_length=4)
    assert len(got) == len(want) and set(got) == want
    assert any(root != form for _, form, root, *_ in want if form)


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ÀB cdeF-ghij, École1école", 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, word int")
    assert [r.word for r in spelling.read_words(docs, 4).collect()] == ["cdef", "ghij", "École", "école"]


def test_empty_and_null_words(spark):
    assert variants(spark, {}, min_length=4) == []
    assert variants(spark, {None: 3, "alone": 2}, min_length=4) == [("alone", None, "alone", 2, 0, None)]
