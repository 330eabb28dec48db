"""Near-duplicate embeddings by an inverted multi-index.

The two halves of all vectors have codebooks of their own; a pair of centroids, one for each half, is a cell of the
index.  A vector is compared with the vectors in the cells around its own.  How far a cell is follows from the bisecting
planes between its centroids and the vector's own ones: a partner in that cell must lie beyond both.  The traversal ends
at the distance beyond which less than ``1 - recall`` of the partners at the similarity limit can still be found, if
partners lie in random directions.  All cells up to it are visited, so their order does not matter and each task takes
those of one centroid of the first half.  Every comparison is made in double precision.

Vectors of different lengths have indexes of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.llm.components import component_roots, local_roots
from hostmetrics.llm.tables import saved

#: Vectors that the codebooks are fitted on at most.
SAMPLE_ROWS = 20_000
RECALL = 0.9999
#: Vectors of one half cell that are compared in one task; larger ones are split into blocks.
BLOCK_ROWS = 4096
#: Vector lengths that get an index, the most frequent ones; all vectors of any other length are compared block by block.
INDEXED_LENGTHS = 16


@dataclass(frozen=True)
class MultiIndex:
    """One codebook for each half, and the squared distance at which the traversal ends."""

    codebooks: tuple[np.ndarray, np.ndarray]
    reach: float

    def beyond(self, half: int, vectors: np.ndarray) -> np.ndarray:
        """Squared distance of every vector's half to the region of every centroid (0 for its own)."""
        width, book = len(self.codebooks[0][0]), self.codebooks[half]
        part = vectors[:, :width] if half == 0 else vectors[:, width:]
        distance = (book**2).sum(1) - 2 * part @ book.T
        own = distance.argmin(1)
        apart = np.sqrt(((book[:, None] - book[None]) ** 2).sum(2))
        planes = (distance - distance.min(1)[:, None]) / np.maximum(2 * apart[own], 1e-12)
        planes[np.arange(len(own)), own] = 0
        return planes**2


def unit_vectors(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(1)[:, None]
    return values / np.linalg.norm(values, axis=1)[:, None]


def fit_codebook(points: np.ndarray, size: int) -> np.ndarray:
    """k-means from evenly spaced starting points; the same points give the same centroids."""
    points = np.unique(points, axis=0)
    centroids = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)]
    for _ in range(12):
        nearest = ((centroids**2).sum(1) - 2 * points @ centroids.T).argmin(1)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def fit_index(vectors: np.ndarray, rows: int, similarity: float, recall: float) -> MultiIndex:
    """Index for ``rows`` vectors; the codebooks grow with the square root of their number."""
    width = vectors.shape[1]
    size = int(np.clip(2 ** round(math.log2(max(2.0, math.sqrt(rows) / 4))), 8, 1024))
    radius2 = 2 - 2 * similarity  # squared distance of unit vectors at the limit
    reach = min(radius2, radius2 / width * 2 * math.log(1 / (1 - recall)))
    half = max(1, width // 2)
    return MultiIndex((fit_codebook(vectors[:, :half], size), fit_codebook(vectors[:, half:], size)), reach)


def single_cell(width: int) -> MultiIndex:
    """An index without any division."""
    half = max(1, width // 2)
    return MultiIndex((np.zeros((1, half)), np.zeros((1, width - half))), 0.0)


def _compare(table: pa.Table, indexes: dict[int, MultiIndex], similarity: float) -> pa.Table:
    """Links between the searching and the indexed vectors of one block, summed up for each vector."""
    table = table.combine_chunks()
    width = table.column("width")[0].as_py()
    index = indexes.get(width) or single_cell(width)
    ids, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
    indexed = table.column("indexed").to_numpy(zero_copy_only=False)
    vectors = unit_vectors(table.column("embedding").combine_chunks())
    stored, searching = np.flatnonzero(indexed), np.flatnonzero(~indexed)
    counts, found = np.zeros(len(ids), np.int64), [(stored[:0], stored[:0])]
    if len(stored) and len(searching):
        part = table.column("part")[0].as_py()
        first = index.beyond(0, vectors[searching])[:, part]
        second = index.beyond(1, vectors[searching])
        cells = index.beyond(1, vectors[stored]).argmin(1)
        for cell in np.unique(cells):
            inside = stored[cells == cell]
            near = searching[first + second[:, cell] <= index.reach]
            for start in range(0, len(near), 1024):
                some = near[start : start + 1024]
                linked = (vectors[some] @ vectors[inside].T >= similarity) & (ids[some][:, None] < ids[inside])
                a, b = np.nonzero(linked)
                np.add.at(counts, some[a], copies[inside[b]])
                np.add.at(counts, inside[b], copies[some[a]])
                keep = local_roots(len(some) + len(inside), a, b + len(some))
                both = np.concatenate([some, inside])
                joined = np.flatnonzero(keep != np.arange(len(keep)))
                found.append((both[joined], both[keep[joined]]))
    # a vector can be in the block twice, stored and searching: links go by its first row
    distinct, at = np.unique(ids, return_inverse=True)
    a, b = (at[np.concatenate(ends)] for ends in zip(*found))
    roots = local_roots(len(distinct), a, b)
    links = np.bincount(at, counts, len(distinct)).astype(np.int64)
    used = np.flatnonzero(links)
    return pa.table({"node": distinct[used], "links": links[used], "root": distinct[roots[used]]})


def _fit_indexes(vectors: DataFrame, similarity: float, recall: float) -> dict[int, MultiIndex]:
    """Indexes by vector length, for lengths with more vectors than are compared in one task."""
    lengths = vectors.groupBy("width").count().where((F.col("count") > BLOCK_ROWS) & (F.col("width") > 1))
    indexes = {}
    for width, rows in lengths.orderBy(F.desc("count"), "width").limit(INDEXED_LENGTHS).collect():
        sample = vectors.where(F.col("width") == width).orderBy("h1", "h2").limit(SAMPLE_ROWS).select("embedding")
        indexes[width] = fit_index(unit_vectors(sample.toArrow().column(0).combine_chunks()), rows, similarity, recall)
    return indexes


def near_duplicates(vectors: DataFrame, similarity: float = 0.98, recall: float = RECALL) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vec_id``, ``embedding``, ``label``.

    Vectors are linked if their labels are equal and their cosine is at least ``similarity``; ``component_id`` is the
    smallest ``vec_id`` reachable.  Null labels and vectors that are null, empty, zero or hold a null or non-finite
    component link with nothing.  Equal vectors are compared once.  Rows with an equal ``vec_id`` are vectors of their
    own, which can be linked with each other and each get a row.
    """
    columns = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("string"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
    # 96 bits tell vectors apart; the second part is null for vectors without links, and the first one spreads them
    h1 = F.when(usable, F.xxhash64("label", "embedding")).otherwise(F.xxhash64("vec_id")).alias("h1")
    all_rows = columns.select("*", h1, F.when(usable, F.hash("embedding", "label")).alias("h2"))
    copies = all_rows.where("h2 is not null").groupBy("h1", "h2").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"), F.first("label").alias("label")
    )
    copies = saved(copies.select("*", F.size("embedding").alias("width"), F.monotonically_increasing_id().alias("node")))
    indexes = vectors.sparkSession.sparkContext.broadcast(_fit_indexes(copies, similarity, recall))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mixed in batches:
            for width in mixed.column("width").unique().to_pylist():
                batch = mixed.filter(pc.equal(mixed.column("width"), width))
                index = indexes.value.get(width) or single_cell(width)
                far = index.beyond(0, unit_vectors(batch.column("embedding")))
                row, part = np.nonzero(far <= index.reach)
                own = far.argmin(1)
                rows = np.concatenate([np.arange(len(own)), row])
                taken = batch.take(pa.array(rows))
                indexed = pa.array(np.arange(len(rows)) < len(own))
                parts = pa.array(np.concatenate([own, part]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*taken.columns, parts, indexed], [*taken.schema.names, "part", "indexed"])

    schema = "node long, copies long, label string, width int, embedding array<double>, part int, indexed boolean"
    dealt = copies.select("node", "copies", "label", "width", "embedding").mapInArrow(visits, schema)
    cell = ["label", "width", "part"]
    blocks = saved(dealt.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")))
    own = F.pmod(F.hash("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = dealt.join(blocks, cell).select("*", own.alias("own"), other.alias("other"))
    by_block = dealt.select("*", F.when(F.col("indexed"), F.col("own")).otherwise(F.col("other")).alias("x"), F.when(F.col("indexed"), F.col("other")).otherwise(F.col("own")).alias("y"))
    compare = by_block.drop("blocks", "own", "other").groupBy(*cell, "x", "y")
    links = saved(compare.applyInArrow(lambda table: _compare(table, indexes.value, similarity), "node long, links long, root long"))

    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = component_roots(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    groups = copies.select("h1", "h2", "node", "vec_id", "copies").join(counts, "node", "left").join(roots, "node", "left")
    groups = groups.withColumn("root", F.coalesce("root", "node")).where("links is not null or copies > 1")
    smallest = groups.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    groups = groups.join(smallest, "root").select(
        "h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    component = F.coalesce("component_id", "vec_id")
    return all_rows.select("vec_id", "h1", "h2").join(groups, ["h1", "h2"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
