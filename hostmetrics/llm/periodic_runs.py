"""Passages of a text that repeat a group of words over and over, and the text with one copy of each.

A run of period ``p`` covers a point of a grid whose mesh grows with ``p``; summed over all periods, the grids have about
``n log n`` points for ``n`` words.  Points where some words equal those ``p`` words later are extended to both sides by
queries to a grammar of the words (see ``recompression``), which gives the exact ends of the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.llm.batches import text_slices
from hostmetrics.llm.recompression import Grammar

#: A run has at least so many words and so many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Words that must be equal at a grid point before the grammar is asked.
PROBES = 4
#: Grid points looked at together.
CHUNK = 1 << 20
BLANKS = " \t\n\x0b\x0c\r"


def grid_points(words: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``text``, ``point`` and ``period`` of the grid points of all texts that may lie in a run, short periods first."""
    periods = np.where(sizes >= LEAST_WORDS, sizes // LEAST_PERIODS, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    order = np.argsort(period, kind="stable")
    text, period = text[order], period[order]
    mesh = np.maximum(LEAST_WORDS, LEAST_PERIODS * period) - period - PROBES + 1
    points = -(-(sizes[text] - period - PROBES + 1) // mesh)
    ends = np.cumsum(points)
    start = 0
    while start < len(text):
        done = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + CHUNK, side="right")))
        pair = np.repeat(np.arange(start, stop), points[start:stop])
        point = begins[text[pair]] + (np.arange(len(pair)) - (ends[pair] - points[pair] - done)) * mesh[pair]
        for step in range(PROBES):
            same = words[point + step] == words[point + period[pair] + step]
            pair, point = pair[same], point[same]
        if len(pair):
            yield text[pair], point, period[pair]
        start = stop


def find_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of texts that lie one after another in ``words`` (numbers from 0): text, start, length and period, in order.

    A run has its smallest period and is as long as that allows; ``start`` counts from the beginning of its text.
    """
    hit = np.zeros(len(sizes), bool)
    for text, _, _ in grid_points(words, np.cumsum(sizes) - sizes, sizes):
        hit[text] = True
    if not hit.any():
        return (np.zeros(0, np.int64),) * 4
    # only texts with such points go on, each between marks that occur once
    words, sizes = words[np.repeat(hit, sizes)], sizes[hit]
    marks = np.concatenate([[0], np.cumsum(sizes + 1)])
    begins, top = marks[:-1] + 1, int(words.max()) + 1
    line = np.insert(words.astype(np.int64), np.append(np.cumsum(sizes) - sizes, len(words)), top + np.arange(len(marks)))
    forward, backward = Grammar(line, top + len(marks)), Grammar(line[::-1], top + len(marks))
    known_end, known_period = np.zeros(len(line), np.int64), np.ones(len(line), np.int64)
    found = [np.zeros((0, 4), np.int64)]
    for text, point, period in grid_points(line, begins, sizes):
        # a multiple of the period of a known run gives that run again
        new = (point + period >= known_end[point]) | (period % known_period[point] > 0)
        text, point, period = text[new], point[new], period[new]
        end = point + period + forward.common(point, point + period)
        start = point - backward.common(len(line) - point - period, len(line) - point)
        enough = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        runs = smallest_periods(np.stack([text, start, end, period], 1)[enough])
        for _, start, end, period in runs.tolist():
            known_end[start:end], known_period[start:end] = end, period
        found.append(runs)
    text, start, end, period = smallest_periods(np.concatenate(found)).T
    order = np.lexsort((period, start, text))
    text, start, end, period = text[order], start[order], end[order], period[order]
    return np.flatnonzero(hit)[text], start - begins[text], end - start, period


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row per text, start and end: the one with the smallest period."""
    runs = runs[np.lexsort(runs.T[::-1])]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :3] != runs[:-1, :3]).any(1)
    return runs[first]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts one after another, and how many each text has."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.split_pattern_regex(texts, f"[{BLANKS}]+")
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return words.filter(real), np.diff(before[lists.offsets.to_numpy()])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` of every whole text, and ``collapsed``, its words without what a run repeats.

    Words are parted by ASCII white space, and ``collapsed`` joins those that stay by single blanks: of each run, the first
    period.  ``runs`` has ``start`` (number of a word, from 0), ``length`` and ``period``, sorted by start and
    period.  A null or blank text has no runs and an empty ``collapsed``; repeated or null ids are separate texts.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, sizes = split_words(part.column("text"))
                numbers = words.dictionary_encode().indices.to_numpy()
                text, start, length, period = find_runs(numbers, sizes)
                begin = (np.cumsum(sizes) - sizes)[text] + start
                cover = np.zeros(len(words) + 1, np.int64)
                np.add.at(cover, begin + period, 1)
                np.add.at(cover, begin + length, -1)
                stays = np.cumsum(cover[:-1]) == 0
                ends = np.concatenate([[0], np.cumsum(stays)])[np.concatenate([[0], np.cumsum(sizes)])]
                kept = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(stays)).cast(pa.string()))
                runs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
                borders = np.searchsorted(text, np.arange(len(sizes) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(borders), runs), pc.binary_join(kept, " ")],
                    ["doc_id", "runs", "collapsed"],
                )

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapse, schema)
