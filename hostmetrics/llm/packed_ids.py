"""Token ids packed into binary columns: unsigned 32-bit integers, little-endian.

Packed ids cross between Spark and Python as one buffer, and Spark's own digest functions apply to them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def packed(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Binary values that hold ``counts[i]`` ids each, taken from ``ids`` in order."""
    offsets = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]) * 4
    data = np.ascontiguousarray(ids, dtype="<u4")
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    ).cast(pa.binary())


def with_list_crc32(df: DataFrame, column: str = "ids") -> DataFrame:
    """Replace a list column of ids by ``ids_crc32``, the unsigned CRC-32 of the packed ids."""
    keep = [c for c in df.columns if c != column]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(column)
            values, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            crcs = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [pa.array(crcs, pa.int64())], [*keep, "ids_crc32"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema]
    return df.mapInArrow(digest, ", ".join([*fields, "ids_crc32 long"]))
