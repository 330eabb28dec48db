"""Token ids of a corpus as Parquet files made for selective reading.

A token store is a folder with two tables:

* ``documents``: one row per document in ascending ``doc_id`` order, with ``shard`` (the file it is in),
  ``shard_start`` (ids before it in that file), ``n_tokens`` and the list column ``ids``;
* ``shards``: one row per file with ``first_token``, the number of ids in all earlier files.

The ids are dictionary encoded, the growing counters delta encoded.  Row groups and pages are kept small and
carry page indexes, so a read of a few documents, or of everything but the ids, touches only those pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostmetrics.llm.batches import text_slices
from hostmetrics.llm.wordcache import word_encoder

ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 64 << 10
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding for integers without a dictionary
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#shard_start": "false",
    "parquet.page.size": str(PAGE_BYTES),
    "parquet.block.size": str(ROW_GROUP_BYTES),
}


def write_token_store(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Encode whole texts, add ``end_id`` to each document, and write a token store to the new folder ``path``.

    ``tokenizer`` is a ``tokenizers`` file that every executor can open.  Only ``doc_id`` and ``text`` of
    ``docs`` are used.  A null or empty text gives the end id alone; a null ``doc_id`` sorts first; rows with
    an equal ``doc_id`` are all written, next to each other.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in text_slices(batch):
                ids, counts = encoder.encode(part.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id).astype(np.int32)
                counts = counts + 1
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(np.full(len(counts), shard, np.int32)),
                        pa.array(start + ends - counts),
                        pa.array(counts.astype(np.int32)),
                        pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids),
                    ],
                    ["doc_id", "shard", "shard_start", "n_tokens", "ids"],
                )
                start += int(ends[-1])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "doc_id long, shard int, shard_start long, n_tokens int, ids array<int>"
    ordered.mapInArrow(encode, schema).write.options(**LAYOUT).parquet(f"{path}/documents")

    spark = docs.sparkSession
    sizes = spark.read.parquet(f"{path}/documents").groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    first = F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first_token")
    sizes.select("shard", "n_tokens", first).coalesce(1).write.parquet(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token store with ``start``, the number of ids of all documents before them.

    Select only the columns needed and filter by ``doc_id``: both reach the files.
    """
    shards = spark.read.parquet(f"{path}/shards").select("shard", "first_token")
    return (
        spark.read.parquet(f"{path}/documents")
        .join(shards, "shard")
        .select("doc_id", (F.col("first_token") + F.col("shard_start")).alias("start"), F.col("n_tokens").cast("long"), "ids")
    )
