"""Near-duplicate documents by 64-bit SimHash fingerprints that differ in at most two bits.

A fingerprint is cut into three segments.  With two differing bits at most, one segment is equal in both
fingerprints, and every other segment differs in two bits at most.  The binary Golay code makes those differences
harmless: it assigns each 23-bit word to one codeword, and two words that differ in up to two bits share a codeword
among those assigned to them and to their one-bit neighbours (one codeword or six).  A key is therefore one
exact segment with one codeword index of the next segment.  Fingerprints with a common key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.llm.batches import text_slices
from hostmetrics.llm.components import component_roots, local_roots
from hostmetrics.llm.tables import saved

MAX_DISTANCE = 2
#: Bit offset and width of the segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the 23-bit Golay code.
GENERATOR = 0b101011100011
#: Rows of one key up to which all pairs are compared; beyond it every fingerprint looks up its neighbours.
PAIRWISE_ROWS = 30_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority of the bits of the hashes of all word shingles, repeats included; 0 without words.

    Words end at ASCII white space and A-Z is lower-cased.  A text with fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.dtype("<u8"), count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 100_000):
        part = hashes[start : start + 100_000].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little", signed=True)


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the fingerprint of the whole text as a signed long, one row per input row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                values = [fingerprint(text, shingle_words) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fp long")


@lru_cache(maxsize=1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and for each remainder the six changes that lead to the assigned codewords."""
    remainders = np.arange(4096) << 11
    for bit in range(22, 10, -1):
        remainders = np.where(remainders >> bit & 1, remainders ^ GENERATOR << (bit - 11), remainders)

    def remainder(words: np.ndarray) -> np.ndarray:
        return remainders[words >> 11] ^ (words & 2047)

    bits = 1 << np.arange(23)
    errors = np.zeros(2048, np.int64)  # perfect code: every remainder has exactly one error of up to three bits
    for a in [0, *bits]:
        for b in [0, *bits]:
            found = a | b | np.concatenate([[0], bits])
            errors[remainder(found)] = found
    changes = np.zeros((2048, 6), np.int64)
    for value in range(2048):
        near = np.concatenate([[0], bits])
        distinct = np.unique(near ^ errors[value ^ remainder(near)])
        changes[value] = np.resize(distinct, 6)
    return remainders, changes


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Six codeword indices (12 bits, some repeated) for each 23-bit word."""
    remainders, changes = _golay_tables()
    return (words[:, None] ^ changes[remainders[words >> 11] ^ (words & 2047)]) >> 11


def fingerprint_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys: fingerprints (unsigned) within two bits of each other share at least one key."""
    parts = [(fingerprints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    keys = [
        (number << 60 | exact << 12)[:, None] | codeword_indices(parts[(number + 1) % 3])
        for number, exact in enumerate(parts)
    ]
    keys = np.sort(np.concatenate(keys, axis=1), axis=1)
    fresh = np.concatenate([np.ones((len(keys), 1), bool), keys[:, 1:] != keys[:, :-1]], axis=1)
    return np.nonzero(fresh)[0], keys[fresh]


def close_pairs(fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within the distance among distinct, ascending fingerprints, in blocks."""
    count = len(fingerprints)
    if count <= PAIRWISE_ROWS:
        for start in range(0, count, 256):
            near = np.bitwise_count(fingerprints[start : start + 256, None] ^ fingerprints[None, start:]) <= MAX_DISTANCE
            a, b = np.nonzero(near)
            yield a + start, b + start
        return
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    for change in np.unique(bits[:, None] | bits[None, :]):
        at = np.minimum(np.searchsorted(fingerprints, fingerprints ^ change), count - 1)
        a = np.flatnonzero(fingerprints[at] == fingerprints ^ change)
        yield a, at[a]


def _links_of_keys(keys: np.ndarray, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is close among the rows of each key (rows sorted by key, then fingerprint)."""
    size = len(keys)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    lengths = np.diff(np.append(starts, size))
    roots = np.arange(size)
    small = np.repeat(lengths <= 32, lengths)
    found = [(roots[:0], roots[:0])]
    for step in range(1, int(lengths[lengths <= 32].max(initial=0))):
        at = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        at = at[np.bitwise_count(fingerprints[at] ^ fingerprints[at + step]) <= MAX_DISTANCE]
        found.append((at, at + step))
    for start, length in zip(starts[lengths > 32], lengths[lengths > 32]):
        own = np.arange(length)
        for a, b in close_pairs(fingerprints[start : start + length]):
            own = local_roots(length, np.concatenate([np.arange(length), a]), np.concatenate([own, b]))
        found.append((start + np.arange(length), start + own))
    roots = local_roots(size, *(np.concatenate(ends) for ends in zip(*found)))
    linked = np.flatnonzero(roots != np.arange(size))
    return fingerprints[linked], fingerprints[roots[linked]]


def link_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (``fp``) within the distance of each other.

    A chain of links joins every close pair; the pairs themselves are not listed.
    """

    def make_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fp").to_numpy()
            rows, keys = fingerprint_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], ["key", "fp"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            values = np.concatenate([values, batch.column("fp").to_numpy()])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on
            if whole > 50_000:
                yield links(keys[:whole], values[:whole])
                keys, values = keys[whole:], values[whole:]
        if len(keys):
            yield links(keys, values)

    def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((values.view(np.uint64), keys))
        a, b = _links_of_keys(keys[order], values.view(np.uint64)[order])
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    keyed = fingerprints.select("fp").mapInArrow(make_keys, "key long, fp long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the smallest ``doc_id`` reachable over close fingerprints.

    One row per input row, whatever other columns there are.  Equal texts have equal fingerprints, and all texts
    without words form one group.  A null ``doc_id`` is never the smallest; a group of only such rows has a null
    ``component_id``.
    """
    rows = saved(with_fingerprints(docs, shingle_words))
    distinct = saved(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = component_roots(link_fingerprints(distinct)).withColumnRenamed("node", "fp")
    grouped = distinct.join(roots, "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_fingerprint = grouped.join(smallest, "root").select("fp", "component_id")
    return rows.join(of_fingerprint, "fp").select("doc_id", "fp", "component_id")


#: Documents to drop up to which their ids go to every executor; more are joined by shuffling.
BROADCAST_ROWS = 500_000


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of every group, with all its columns.

    Rows with an equal ``doc_id`` are copies of one document, of which one stays.  Documents without a ``doc_id``
    cannot be told apart by it and all stay.
    """
    groups = saved(near_duplicates(docs, shingle_words))
    drop = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(F.broadcast(drop) if drop.count() <= BROADCAST_ROWS else drop, "doc_id", "left_anti")
    repeated = groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
