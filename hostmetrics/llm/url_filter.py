"""Allow and block lists for URLs.

A list entry is a host with the beginning of a path; it covers the host and all its subdomains.  For every URL the
entries that could cover it are written out (each parent domain with each listed path length) and looked up in two
steps: a blocked Bloom filter of all entries, in which one block answers for a key, passes the few possible hits on to
an exact hash join with the list, which removes the false ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries for each block of 256 bits: 16 bits an entry.
BLOCK_ENTRIES = 16
WORDS = 4

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> list[Column]:
    """One bit for each word of a block."""
    spread = F.xxhash64(key, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(WORDS)]


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """``block`` and its words ``w0`` to ``w3`` for all values of the column ``key``."""
    bits = keys.select(_block(F.col("key"), blocks).alias("block"), *(b.alias(f"w{i}") for i, b in enumerate(_bits(F.col("key")))))
    return bits.groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``page_id`` and ``url``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``.  The longest entry that covers a URL decides;
    of equally long ones that with the longer host, and of equal ones that which blocks.  URLs that no entry covers,
    null ones among them, have a null ``rule`` and are allowed.  Rows with an equal ``page_id`` are judged one by one.
    """
    rules = rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rules = rules.withColumn("key", F.concat("host", "path"))
    size = rules.agg(F.count("*").alias("n"), F.max(F.size(F.split("host", r"\."))).alias("labels"), F.collect_set(F.length("path")).alias("lengths")).first()
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not size["n"]:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))

    labels = F.split("host", r"\.")
    first = F.greatest(F.lit(1), F.size(labels) - size["labels"] + 1)
    parents = F.transform(F.sequence(first, F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*(F.lit(n) for n in sorted(size["lengths"]))), lambda n: n <= F.length("path"))
    starts = F.transform(lengths, lambda n: F.substring(F.col("path"), F.lit(1), n))
    possible = urls.select("host", "path").distinct().withColumn("parent", F.explode(parents)).withColumn("start", F.explode(starts))

    blocks = -(-size["n"] // BLOCK_ENTRIES)
    key = F.concat("parent", "start")
    held = reduce(Column.__and__, (F.col(f"w{i}").bitwiseAND(bit) == bit for i, bit in enumerate(_bits(key))))
    hits = possible.withColumn("block", _block(key, blocks)).join(bloom_filter(rules, blocks), "block").where(held)

    exact = hits.join(rules.select(F.col("host").alias("parent"), F.col("path").alias("start"), "key", "verdict"), ["parent", "start"])
    longest = F.max(F.struct(F.length("key").alias("n"), F.length("parent").alias("h"), "key", "verdict"))
    best = exact.groupBy("host", "path").agg(longest.alias("best"))
    verdict = F.coalesce("best.verdict", F.lit("allow"))
    return urls.join(best, ["host", "path"], "left").select("page_id", "host", "path", F.col("best.key").alias("rule"), verdict.alias("verdict"))
