"""Pack tokenised documents into as few training sequences as possible.

Each step deals the open pieces by hash over lanes that work in parallel.  A lane takes its pieces from the longest to the
shortest and puts each into the smallest gap that holds it, or into a new sequence.  That leaves at most one
sequence of a lane half empty; its pieces go on to the next step, over far fewer lanes, until one lane is left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.llm.batches import text_slices
from hostmetrics.llm.packed_ids import packed
from hostmetrics.llm.tables import saved
from hostmetrics.llm.wordcache import word_encoder

#: Pieces that one lane packs in one step.
LANE_PIECES = 4096
#: Pieces up to which their places go to every executor; more are joined by shuffling.
BROADCAST_ROWS = 500_000


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, max_tokens: int) -> DataFrame:
    """Encode whole texts, add ``end_id``, and cut what is longer than ``max_tokens`` into pieces of that length.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before the piece), ``length`` and the
    packed ``ids``.  A null or empty text gives one piece with the end id alone.  Rows with an equal or null
    ``doc_id`` are separate documents.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for part in text_slices(batch):
                ids, counts = encoder.encode(part.column("text"))
                ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
                pieces = -(-counts // max_tokens)
                row = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * max_tokens
                length = np.minimum(max_tokens, counts[row] - start)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), packed(ids, length)],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, and the gap left in every sequence.

    ``sizes`` has one bit for every gap size there is, so the successor of a length is its lowest bit from there on.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sizes, gaps = 0, []
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        if fitting := sizes >> length:
            gap = length + (fitting & -fitting).bit_length() - 1
            number = by_gap[gap].pop()
            if not by_gap[gap]:
                sizes ^= 1 << gap
        else:
            gap, number = capacity, len(gaps)
            gaps.append(capacity)
        sequence[at], offset[at] = number, capacity - gap
        gaps[number] = gap - length
        by_gap[gap - length].append(number)
        sizes |= 1 << (gap - length)
    return sequence, offset, np.array(gaps, np.int64)


def pack(pieces: DataFrame, max_tokens: int, lane_pieces: int = LANE_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``max_tokens``.

    All other columns are kept; only the lengths are dealt over the lanes.  Within a sequence the pieces lie from
    offset 0 on without gaps.  An empty table gives an empty result.
    """

    def lane_packer(step: int, last: bool):
        def pack_lane(table: pa.Table) -> pa.Table:
            lane = table.column("lane")[0].as_py()
            sequence, offset, gaps = best_fit(table.column("length").to_numpy(), max_tokens)
            settled = np.ones(len(sequence), bool) if last else (2 * gaps <= max_tokens)[sequence]
            number = (step << 56) + (lane << 24) + sequence
            added = {"sequence_id": number, "offset": offset, "settled": settled}
            return pa.table({"row": table.column("row"), "length": table.column("length"), **added})

        return pack_lane

    stored = saved(pieces.withColumn("row", F.monotonically_increasing_id()))
    left, places, step = stored.select("row", "length"), None, 0
    total = left.count()
    lanes = max(1, math.ceil(total / lane_pieces))
    while True:
        dealt = left.withColumn("lane", F.pmod(F.xxhash64("row", F.lit(step)), F.lit(lanes)))
        schema = "row long, length long, sequence_id long, offset long, settled boolean"
        placed = saved(dealt.groupBy("lane").applyInArrow(lane_packer(step, lanes == 1), schema))
        settled = placed.where("settled").select("row", "sequence_id", "offset")
        places = places.unionAll(settled) if places else settled
        if lanes == 1:
            break
        left, lanes, step = placed.where("not settled").select("row", "length"), math.ceil(lanes / 256), step + 1
    return stored.join(F.broadcast(places) if total <= BROADCAST_ROWS else places, "row").drop("row")


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Token ids of every packed sequence: ``sequence_id``, ``n_tokens`` and the packed ``ids``, pieces in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))  # at most max_tokens ids together
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["length"]).alias("n_tokens"),
            F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), "")).alias("ids"),
        )
    )
