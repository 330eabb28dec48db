"""Quality rules for documents: text measures, and a likelihood ratio of hashed word n-grams.

Two multinomials over hashed words and word pairs are compared: one counted over trusted documents, the other over
the whole raw corpus.  The mean log ratio over all n-grams of a document is its score, whatever its length.  A
document stays if its score reaches the threshold and it passes the base rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.llm.batches import text_slices

BUCKET_BITS = 14
#: Labelled documents used at most: half of the trusted ones are counted, the rest set the threshold.
MAX_LABELLED = 100_000
#: Share of the trusted documents outside the counts that may score below the threshold.
TRUSTED_LOSS = 0.005
#: Fewer documents than this set no threshold of their own.
LEAST_HELD_OUT = 20
DEFAULT_THRESHOLD = -0.03
SYMBOLS = b"#*$%&|<>"
BLANKS = " \t\n\r\x0b\x0c"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityModel:
    """``weights``: log ratio of each n-gram bucket; ``threshold``: lowest score that stays."""

    weights: np.ndarray
    threshold: float


def word_hashes(text: bytes) -> tuple[list[bytes], np.ndarray]:
    words = text.split()
    return words, np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def gram_buckets(hashes: np.ndarray) -> np.ndarray:
    """Bucket of every word and of every pair of neighbouring words."""
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]  # an odd multiplier keeps the order of a pair
    mixed = np.concatenate([hashes, pairs]) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a window of three words which the text holds more than once."""
    if len(hashes) < 4:
        return 0
    odd = np.uint64(0x9E3779B97F4A7C15)
    windows = (hashes[:-2] * odd + hashes[1:-1]) * odd + hashes[2:]
    order = np.argsort(windows)
    equal = windows[order[1:]] == windows[order[:-1]]
    if not equal.any():
        return 0
    covered = np.zeros(len(hashes), bool)
    again = np.concatenate([order[1:][equal], order[:-1][equal]])
    for step in range(3):
        covered[again + step] = True
    return int(covered.sum())


def measure(text: str | None, weights: np.ndarray) -> tuple[int, int, int, int, int, float]:
    """The text measures in the order of ``MEASURES``, and the score (0 without words)."""
    text = text or ""
    data = text.encode()
    words, hashes = word_hashes(data)
    if not words:
        return 0, 0, 0, 0, 0, 0.0
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - len(data) + sum(map(len, words)),  # all blanks are one byte long
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(hashes),
        float(weights[gram_buckets(hashes)].mean()),
    )


def _measures(batch: pa.RecordBatch, model: QualityModel) -> dict[str, np.ndarray]:
    """Measures, score and decisions for the rows of a batch."""
    rows = [measure(text, model.weights) for text in batch.column("text").to_pylist()]
    found = dict(zip((*MEASURES, "score"), map(np.array, zip(*rows))))
    found["base_failed"] = (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
    found["kept"] = ~found["base_failed"] & (found["score"] >= model.threshold)
    return found


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Count both multinomials and set the threshold.

    The raw counts cover every document.  ``labels`` (``doc_id``, ``quality``) names trusted documents by quality
    1; at most ``MAX_LABELLED`` of them are used, the lowest by hash.  Without trusted documents all weights are
    0, so only the base rules decide; with few, the default threshold holds.
    """
    hashed = F.xxhash64("doc_id")
    trusted = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    chosen = trusted.orderBy(hashed, "doc_id").limit(MAX_LABELLED).withColumn("held_out", hashed % 2 == 0)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in (part for whole in batches for part in text_slices(whole)):
            for text, held_out in zip(batch.column("text").to_pylist(), batch.column("held_out").to_pylist()):
                found = np.bincount(gram_buckets(word_hashes((text or "").encode())[1]), minlength=len(raw))
                raw += found
                if held_out is False:
                    target += found
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(target[used])], ["bucket", "raw", "target"])

    counts = known.select("text", "held_out").mapInArrow(count, "bucket long, raw long, target long")
    totals = counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = np.ones(1 << BUCKET_BITS), np.ones(1 << BUCKET_BITS)  # one row per bucket comes to the driver
    raw[totals["bucket"]] += totals["raw"]
    target[totals["bucket"]] += totals["target"]
    if target.sum() == len(target):
        return QualityModel(np.zeros(len(raw)), DEFAULT_THRESHOLD)
    model = QualityModel(np.log(target / target.sum()) - np.log(raw / raw.sum()), DEFAULT_THRESHOLD)
    scored = assess(known.where("held_out").drop("held_out"), model).where("not base_failed")
    held = scored.agg(F.count("*").alias("n"), F.percentile("score", F.lit(TRUSTED_LOSS)).alias("low")).first()
    return QualityModel(model.weights, min(held["low"], 0.0)) if held["n"] >= LEAST_HELD_OUT else model


def assess(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, the measures, ``score``, ``base_failed`` and ``kept``, one row per input row.

    A null or empty text has no words and fails the base rules.  Other columns are not read.
    """
    names = [*MEASURES, "base_failed", "kept", "score"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = _measures(part, shared.value)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(found[n]) for n in names)], ["doc_id", *names])

    schema = ", ".join(["doc_id long", *(f"{n} long" for n in MEASURES), "base_failed boolean, kept boolean, score double"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(apply, schema)


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that stay, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield part.filter(pa.array(_measures(part, shared.value)["kept"]))

    return docs.mapInArrow(apply, docs.schema)
