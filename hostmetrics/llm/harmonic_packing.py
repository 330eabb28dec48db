"""Pack tokenised documents into training sequences by harmonic classes.

A piece belongs to class ``k`` if ``k`` of it, but not ``k + 1``, fit into one sequence.  Every sequence of a class takes
exactly ``k`` pieces, so a task fills sequences on its own, from counters alone, without looking for gaps.  Documents are
cut where a piece would leave more than a small part of its share empty.  What a task has left over, less than
one sequence for each class, goes on to fewer tasks; the last one joins and cuts it into full sequences and into
sequences whose lengths are powers of two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.llm.batches import text_slices
from hostmetrics.llm.packed_ids import packed
from hostmetrics.llm.tables import new_folder
from hostmetrics.llm.wordcache import word_encoder

#: Part of a sequence that may stay empty before a document is cut to fill it.
SLACK = 1 / 128
#: Pieces up to this length are never cut.
SHORT = 64
#: Left-over pieces that one task takes together.
LANE_PIECES = 50_000
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
PLACES = ", sequence_id long, offset long"


def harmonic_cuts(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and length of the pieces of documents with ``counts`` tokens, in order.

    After the full sequences of a document, the largest length that fits a whole number of times is cut off again
    and again until the rest leaves little room in its class.
    """
    full = counts // capacity
    row = np.repeat(np.arange(len(counts)), full)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(full) - full, full)) * capacity
    rows, starts, lengths = [row], [start], [np.full(len(row), capacity)]
    row = np.flatnonzero(counts % capacity)
    start, rest = (full * capacity)[row], (counts % capacity)[row]
    while len(row):
        fits = capacity // rest
        whole = (rest <= SHORT) | (capacity - fits * rest <= SLACK * capacity)
        length = np.where(whole, rest, capacity // (fits + 1))
        rows.append(row), starts.append(start), lengths.append(length)
        row, start, rest = row[~whole], (start + length)[~whole], (rest - length)[~whole]
    row, start, length = map(np.concatenate, (rows, starts, lengths))
    order = np.lexsort((start, row))
    return row[order], start[order], length[order]


class ClassFiller:
    """Fills the sequences of all classes with the pieces of one task; sequence numbers begin at ``first``."""

    def __init__(self, capacity: int, first: int):
        self.capacity, self.next, self.open = capacity, first, None

    def add(self, pieces: pa.Table) -> pa.Table:
        """Pieces whose sequences are complete by now, with their places; the others wait."""
        pieces = pa.concat_tables([self.open, pieces]) if self.open else pieces
        length = pieces.column("length").to_numpy()
        fits = self.capacity // length
        order = np.argsort(fits, kind="stable")
        fits, length = fits[order], length[order]
        first = np.searchsorted(fits, fits)  # place in the order where a piece's class begins
        size = np.searchsorted(fits, fits, side="right") - first
        rank = np.arange(len(fits)) - first
        done = rank < size // fits * fits
        self.open = pieces.take(pa.array(order[~done]))
        opens = (rank % fits == 0)[done]
        number = np.cumsum(opens) - 1
        before = np.cumsum(length[done]) - length[done]
        offset = before - before[opens][number] if len(number) else before
        placed = placed_pieces(pieces.take(pa.array(order[done])), self.next + number, offset)
        self.next += int(opens.sum())
        return placed

    def left(self) -> pa.Table | None:
        return self.open


def placed_pieces(pieces: pa.Table, number: np.ndarray | None, offset: np.ndarray | None) -> pa.Table:
    none = pa.nulls(len(pieces), pa.int64())
    return pieces.append_column("sequence_id", none if number is None else pa.array(number, pa.int64())).append_column(
        "offset", none if offset is None else pa.array(offset, pa.int64())
    )


def joined_rest(pieces: pa.Table, capacity: int, first: int) -> pa.Table:
    """Lay all pieces end to end and cut the line into full sequences, then into powers of two, largest first."""
    length = pieces.column("length").to_numpy()
    total = int(length.sum())
    rest = total % capacity
    sizes = [capacity] * (total // capacity) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    borders = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    begins = np.cumsum(length) - length
    cuts = np.union1d(begins, borders[:-1])
    piece = np.searchsorted(begins, cuts, side="right") - 1
    sequence = np.searchsorted(borders, cuts, side="right") - 1
    lengths = np.diff(cuts, append=total)
    ids = np.frombuffer(b"".join(pieces.column("ids").to_pylist()), "<u4")
    parts = pieces.select(["doc_id", "start", "doc_tokens"]).take(pa.array(piece))
    start = parts.column("start").to_numpy() + cuts - begins[piece]
    table = pa.table(
        {"doc_id": parts.column("doc_id"), "start": start, "length": lengths, "doc_tokens": parts.column("doc_tokens"), "ids": packed(ids, lengths)}
    )
    return placed_pieces(table, first + sequence, cuts - borders[sequence])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, max_tokens: int, lane_pieces: int = LANE_PIECES) -> DataFrame:
    """Encode whole texts, add ``end_id`` to each, and place all ids in sequences of at most ``max_tokens``.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``, ``doc_tokens``, the packed
    ``ids``, ``sequence_id`` and ``offset``.  Every id lies in one piece, and the pieces of a sequence have no gaps.  A null
    or empty text gives the end id alone; rows with an equal or null ``doc_id`` are separate documents; an empty
    table gives no rows.  Only ``doc_id`` and ``text`` are read.  The pieces are written once, to the shared work folder.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for part in text_slices(batch):
                ids, counts = encoder.encode(part.column("text"))
                ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
                row, start, length = harmonic_cuts(counts, max_tokens)
                yield pa.table(
                    {"doc_id": part.column("doc_id").take(pa.array(row)), "start": start, "length": length, "doc_tokens": counts[row], "ids": packed(ids, length)}
                )

    def fill(tables: Iterator[pa.Table], number: int, last: bool = False) -> Iterator[pa.RecordBatch]:
        filler = ClassFiller(max_tokens, number << 36)
        for table in tables:
            yield from filler.add(table).to_batches()
        if (left := filler.left()) is not None and len(left):
            yield from (joined_rest(left, max_tokens, filler.next) if last else placed_pieces(left, None, None)).to_batches()

    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from fill(encoded(batches), TaskContext.get().partitionId())

    def next_round(step: int, last: bool):
        def pack_lane(table: pa.Table) -> pa.Table:
            lane = table.column("lane")[0].as_py()
            pieces = table.select(["doc_id", "start", "length", "doc_tokens", "ids"])
            return pa.Table.from_batches(fill(iter([pieces]), (step << 24) + lane, last))

        return pack_lane

    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "sequences")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(first_round, PIECES + PLACES).write.parquet(f"{folder}/0")
    placed, step, lanes = spark.read.parquet(f"{folder}/0"), 1, 1 << 24
    while True:
        left = placed.where("sequence_id is null").drop("sequence_id", "offset")
        settled = placed.where("sequence_id is not null")
        result = settled if step == 1 else result.unionAll(settled)
        count = left.count()
        if not count:
            return result
        lanes = max(1, min(math.ceil(count / lane_pieces), lanes // 16))  # fewer each time, so that it ends
        dealt = left.withColumn("lane", F.pmod(F.xxhash64("doc_id", "start", F.lit(step)), F.lit(lanes)))
        dealt.groupBy("lane").applyInArrow(next_round(step, lanes == 1), PIECES + PLACES).write.parquet(f"{folder}/{step}")
        placed, step = spark.read.parquet(f"{folder}/{step}"), step + 1
