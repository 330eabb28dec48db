"""Harmonic packing against the plain tokenizer.  The texts are made up for the tests."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hostmetrics.llm import harmonic_packing

WORDS = "river stone lamp quiet orange seven window copper".split()


def some_texts(count):
    rng = random.Random(4)
    return [" ".join(rng.choices(WORDS, k=rng.choice([1, 3, 20, 63, 64, 65, 200, 900]))) for _ in range(count)] + [None, "", "", WORDS[0]]


@pytest.mark.parametrize("lane_pieces", [20, 50_000])
def test_every_id_lies_in_one_place_and_padding_is_small(spark, lane_pieces):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = some_texts(300)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string").repartition(5)
    rows = harmonic_packing.pack_documents(docs, path, end_id=1, max_tokens=256, lane_pieces=lane_pieces).collect()
    ids, places = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids[r.doc_id]) and len(r.ids) == 4 * r.length > 0
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        places[r.sequence_id].append((r.offset, r.length, r.doc_tokens))
    plain = Tokenizer.from_file(path)
    assert [ids[i] for i in range(len(texts))] == [plain.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    padding = 0
    for parts in places.values():
        end = 0
        for offset, length, _ in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
        padding += 0 if end & (end - 1) == 0 else 256 - end
    assert padding < 0.01 * sum(map(len, ids.values()))
    assert all(r.doc_tokens == len(ids[r.doc_id]) for r in rows)


def test_repeated_and_null_ids_stay_separate_and_empty_tables_give_nothing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(None, "river"), (None, "river"), (3, "lamp"), (3, None)], "doc_id long, text string")
    rows = harmonic_packing.pack_documents(docs, path, end_id=1, max_tokens=8).collect()
    assert sorted((str(r.doc_id), r.doc_tokens) for r in rows if r.start == 0) == [("3", 1), ("3", 2), ("None", 2), ("None", 2)]
    assert harmonic_packing.pack_documents(docs.limit(0), path, end_id=1, max_tokens=8).count() == 0


def test_cuts_fill_their_class():
    counts = np.arange(1, 6000)
    row, start, length = harmonic_packing.harmonic_cuts(counts, 2048)
    assert np.array_equal(np.bincount(row, weights=length).astype(int), counts)
    fits = 2048 // length
    waste = 2048 - fits * length
    assert (waste[length > harmonic_packing.SHORT] <= np.maximum(16, fits[length > harmonic_packing.SHORT])).all()
