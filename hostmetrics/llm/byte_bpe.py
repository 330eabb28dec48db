"""Byte-level BPE with a rank file: whole texts to token ids and back to their exact bytes."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.llm.batches import text_slices
from hostmetrics.llm.packed_ids import packed

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that the split pattern counts as white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Texts from this length on are cut before they are encoded.
LONG_TEXT = 20_000
LONG_SPACE = regex.compile(f"[{SPACE}]{{1000,}}")
CUT = regex.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")


def safe_parts(text: str, limit: int = LONG_TEXT) -> Iterator[tuple[str, bool]]:
    """Parts of a text that encode to the same ids as the text, and whether a part is one single piece.

    A piece never spans the point before white space that follows something else, so a text may be cut there.
    A long run of white space is one piece up to its last character, which belongs to what follows it.
    """
    start = 0
    for run in [*LONG_SPACE.finditer(text), None]:
        end = run.start() if run else len(text)
        while end - start > limit and (cut := CUT.search(text, start + limit, end)):
            yield text[start : cut.start()], False
            start = cut.start()
        if end > start:
            yield text[start:end], False
        if run:
            start = run.end() - (run.end() < len(text))
            yield text[run.start() : start], True


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.pieces = tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if len(text) < LONG_TEXT and not LONG_SPACE.search(text):
            return self.pieces.encode_to_numpy(text, disallowed_special=())
        parts = [
            (self.whole if single else self.pieces).encode_to_numpy(part, disallowed_special=())
            for part, single in safe_parts(text)
        ]
        return np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> bytes:
        return self.pieces.decode_bytes(ids.tolist())


@lru_cache(maxsize=2)
def byte_bpe(rank_file: str) -> ByteBpe:
    return ByteBpe(rank_file)


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the packed ``ids`` of every whole text, one row per input row.

    ``rank_file`` must open on every executor.  A null or empty text has no ids.  Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(rank_file)
        for batch in batches:
            for part in text_slices(batch):
                ids = [bpe.encode(text or "") for text in part.column("text").to_pylist()]
                counts = np.fromiter(map(len, ids), np.int64, len(ids))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts), packed(np.concatenate(ids), counts)], ["doc_id", "n_tokens", "ids"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that the packed ``ids`` stand for, to the rows of :func:`encode_texts`.

    The bytes of a whole text are valid UTF-8 again; those of a part of its ids need not be.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(rank_file)
        for batch in batches:
            for part in text_slices(batch, "ids"):
                texts = [bpe.decode(np.frombuffer(ids or b"", "<u4")) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])

    columns = encoded.select("doc_id", "n_tokens", "ids")
    return columns.mapInArrow(decode, "doc_id long, n_tokens long, ids binary, decoded binary")
