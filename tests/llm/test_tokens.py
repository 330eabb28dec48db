"""Token operators against the plain tokenizer libraries.  The texts are made up for the tests."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hostmetrics.llm import byte_bpe, packing, token_files
from hostmetrics.llm.packed_ids import with_list_crc32
from hostmetrics.llm.wordcache import WordEncoder

TEXTS = [
    "Plain words, and more words.\nA second line", "", None, "a  b\n\n c ", "\n", "   ", "x\u00a0 \u00a0 y", "a\x00b c",
    "it's FINE\t\tx\r\n y", "e\u0301 \u0301a", "ΣΑΣ σας ΣΑΣ.", "<|endoftext|> a", "\x1c a\x1d b", "z" * 3000, " " * 1500 + "x",
    "日本語 テキスト　全角", "\"quoted\" 's 12,5 3.4!", "Plain words, and more words.\nA second line",
]


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts=TEXTS):
    rows = [(i, t, "not used") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def plain_ids(name, texts=TEXTS):
    tokenizer = Tokenizer.from_file(file(name))
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("max_words", [3, 1000])
def test_word_encoder_equals_tokenizer(name, max_words):
    encoder = WordEncoder(file(name), max_words)
    for texts in (TEXTS, TEXTS[:1], TEXTS[3:9], []):
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        ends = np.cumsum(counts)
        assert [ids[e - n : e].tolist() for e, n in zip(ends, counts)] == plain_ids(name, texts)


def test_token_store_round_trip_and_layout(spark, tmp_path):
    path = f"{tmp_path}/store"
    token_files.write_token_store(documents(spark), file("byte_bpe_50k.json"), path, end_id=2)
    rows = token_files.read_token_store(spark, path).orderBy("doc_id").collect()
    want = [ids + [2] for ids in plain_ids("byte_bpe_50k.json")]
    assert [r.ids for r in rows] == want
    assert [r.start for r in rows] == [sum(map(len, want[:i])) for i in range(len(want))]
    crcs = with_list_crc32(token_files.read_token_store(spark, path)).orderBy("doc_id").collect()
    assert [r.ids_crc32 for r in crcs] == [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in want]
    part = next(p for p in sorted(os.listdir(f"{path}/documents")) if p.endswith(".parquet"))
    group = pq.ParquetFile(f"{path}/documents/{part}").metadata.row_group(0)
    columns = {group.column(i).path_in_schema.split(".")[0]: group.column(i) for i in range(group.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and columns["doc_id"].has_offset_index
    assert any("DICTIONARY" in e for e in columns["ids"].encodings)


def test_token_store_of_no_documents(spark, tmp_path):
    token_files.write_token_store(documents(spark, []), file("byte_bpe_50k.json"), f"{tmp_path}/store", end_id=2)
    assert token_files.read_token_store(spark, f"{tmp_path}/store").count() == 0


def test_byte_bpe_round_trip(spark):
    ranks = file("byte_bpe_multi_50k.tiktoken")
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(documents(spark), ranks), ranks).collect()
    plain = byte_bpe.byte_bpe(ranks).pieces
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert r.decoded == text.encode() and np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(text)


def test_long_texts_are_cut_where_pieces_end():
    bpe = byte_bpe.byte_bpe(file("byte_bpe_multi_50k.tiktoken"))
    text = ("word, other  words\n\n" + " " * 1200 + "'s 12 \t x\u3000y ") * 60
    assert bpe.encode(text).tolist() == bpe.pieces.encode_ordinary(text)
    for text in (" " * 1_000_000 + "x", "\n" * 1_000_000, "a" * 200_000):  # too long for one split
        assert bpe.decode(bpe.encode(text)) == text.encode()


def test_packing_keeps_every_token(spark):
    texts = TEXTS + [f"word{i} " * (i * 7 % 90) for i in range(300)]
    pieces = packing.cut_documents(documents(spark, texts), file("word_bpe_49k.json"), end_id=1, max_tokens=64)
    placed = packing.pack(pieces, max_tokens=64, lane_pieces=100)
    rows = placed.orderBy("doc_id", "piece").collect()
    of_doc = {}
    for r in rows:
        of_doc.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        assert r.start == 64 * r.piece and 1 <= r.length <= 64
    assert [of_doc[i] for i in range(len(texts))] == [ids + [1] for ids in plain_ids("word_bpe_49k.json", texts)]
    sequences = {r.sequence_id: r for r in packing.build_sequences(placed).collect()}
    for r in rows:
        whole = sequences[r.sequence_id].ids
        assert whole[4 * r.offset : 4 * (r.offset + r.length)] == r.ids
    total = sum(r.length for r in rows)
    assert sum(s.n_tokens for s in sequences.values()) == total and max(s.n_tokens for s in sequences.values()) <= 64
    assert len(sequences) <= 1.03 * total / 64 + 1


def test_packing_no_documents(spark):
    pieces = packing.cut_documents(documents(spark, []), file("word_bpe_49k.json"), end_id=1, max_tokens=64)
    assert packing.pack(pieces, max_tokens=64).count() == 0
