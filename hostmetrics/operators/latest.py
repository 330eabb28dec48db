"""Newest rows per key and globally."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` tuple per key, as one aggregate.

    ``max_by`` aggregates partially before the shuffle, so only one candidate
    per key and input partition crosses the network, and a key holding a
    large share of the rows costs no more than any other.
    """
    keys = list(keys)
    cols = [c for c in (cols or df.columns) if c not in keys]
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(winner.alias("_latest")).select(*keys, *[F.col("_latest." + c).alias(c) for c in cols])


def newest_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    n: int,
    rank_col: str = "rank",
    tiebreak: Sequence[str] = (),
    salt_buckets: int = 16,
) -> DataFrame:
    """The ``n`` newest rows per key, ranked 1 = newest.

    Two rounds: first the top ``n`` within (key, salt) where the salt is a hash
    of the time, then the top ``n`` of those candidates per key.  Both windows
    carry a row limit, which Spark also applies before each shuffle, so a hot
    key contributes at most ``n`` rows per partition and salt.
    """
    keys = list(keys)
    order = [F.col(ts).desc()] + [F.col(c).desc() for c in tiebreak]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(ts), *[F.col(c) for c in tiebreak]), F.lit(salt_buckets)))
    first = Window.partitionBy(*keys, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= n).drop("_r", "_salt")
    final = Window.partitionBy(*keys).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= n)


def newest_n(df: DataFrame, order: Sequence, n: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``n`` (``orderBy().limit()`` plans as a per-partition top-k and one merge)."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))
