"""Ordered scans within a series that stay balanced when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.
These helpers instead window over (key, day bucket) and repair bucket edges
with a second, tiny window over one summary row per bucket, so the largest
unit of work is one key's rows of one day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostmetrics.functions.times import DAY, seconds

BUCKET = "_bucket"


def _bucketed(df: DataFrame, ts: str, bucket_seconds: int) -> DataFrame:
    return df.withColumn(BUCKET, F.floor(seconds(ts) / F.lit(bucket_seconds)))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
    bucket_seconds: int = DAY,
) -> DataFrame:
    """Add ``prefix + v`` holding ``v`` of the preceding row of the series.

    ``order[0]`` must be a timestamp; rows are ordered by ``order`` ascending.
    The first row of a series gets NULLs.
    """
    keys, order = list(keys), list(order)
    packed = F.struct(*[F.col(v) for v in values])
    d = _bucketed(df, order[0], bucket_seconds)
    inner = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    d = d.withColumn("_prev", F.lag(packed).over(inner))
    tails = d.groupBy(*keys, BUCKET).agg(F.max_by(packed, F.struct(*[F.col(c) for c in order])).alias("_tail"))
    across = Window.partitionBy(*keys).orderBy(BUCKET)
    tails = tails.select(*keys, BUCKET, F.lag("_tail").over(across).alias("_edge"))
    d = d.join(tails, [*keys, BUCKET], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_edge"))
    return d.select(
        *[F.col(c) for c in df.columns], *[prev.getField(v).alias(prefix + v) for v in values]
    )


def prior_max(df: DataFrame, keys: Sequence[str], order: str, value: str, name: str, bucket: int) -> DataFrame:
    """Add the greatest ``value`` of all rows of the series with a smaller ``order``; NULL if there is none.

    ``order`` is a whole number, of which ``bucket`` successive ones are sorted together.
    """
    keys = list(keys)
    d = df.withColumn(BUCKET, F.expr(f"{order} div {bucket}"))
    inner = Window.partitionBy(*keys, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    tops = d.groupBy(*keys, BUCKET).agg(F.max(value).alias("_top")).select(*keys, BUCKET, F.max("_top").over(across).alias("_edge"))
    d = d.withColumn("_in", F.max(value).over(inner)).join(tops, [*keys, BUCKET], "left")
    return d.select(*df.columns, F.greatest("_in", "_edge").alias(name))


def carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    suffix: str = "_carried",
    seed_first: bool = False,
    when: Column | None = None,
    bucket_seconds: int = DAY,
) -> DataFrame:
    """Gap markers: on rows where ``v`` is NULL, the latest non-NULL ``v`` of an earlier row.

    Rows with a value get NULL.  ``seed_first`` lets leading gaps take the
    series' first known value.  ``when`` restricts which rows take part:
    other rows neither carry nor receive a value (but do not break a carry).
    """
    keys, order = list(keys), list(order)
    active = when if when is not None else F.lit(True)
    d = _bucketed(df, order[0], bucket_seconds).withColumn("_active", active)
    inner = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    order_key = F.struct(*[F.col(c) for c in order])
    aggs, summaries = [], []
    for v in values:
        known = F.when(F.col("_active"), F.col(v))
        d = d.withColumn("_in_" + v, F.last(known, ignorenulls=True).over(inner))
        aggs.append(F.max_by(known, F.when(known.isNotNull(), order_key)).alias("_last_" + v))
        if seed_first:
            aggs.append(F.min_by(known, F.when(known.isNotNull(), order_key)).alias("_first_" + v))
    tails = d.groupBy(*keys, BUCKET).agg(*aggs)
    across = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    for v in values:
        summaries.append(F.last("_last_" + v, ignorenulls=True).over(across).alias("_edge_" + v))
        if seed_first:
            summaries.append(F.min_by("_first_" + v, F.when(F.col("_first_" + v).isNotNull(), F.col(BUCKET))).over(whole).alias("_seed_" + v))
    tails = tails.select(*keys, BUCKET, *summaries)
    d = d.join(tails, [*keys, BUCKET], "left")
    out = []
    for v in values:
        carried = F.coalesce(F.col("_in_" + v), F.col("_edge_" + v))
        if seed_first:
            carried = F.coalesce(carried, F.col("_seed_" + v))
        out.append(F.when(F.col("_active") & F.col(v).isNull(), carried).alias(v + suffix))
    return d.select(*[F.col(c) for c in df.columns], *out)


def rank_descending(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rank_col: str = "row_rank",
    count_col: str | None = None,
    bucket_seconds: int = DAY,
) -> DataFrame:
    """1-based position of each row in its series ordered by ``order`` descending.

    Positions inside a day bucket come from a bucket window; the rows of all
    later buckets are added from a running sum over per-bucket counts.
    ``count_col`` optionally adds the series' row count.
    """
    keys, order = list(keys), list(order)
    d = _bucketed(df, order[0], bucket_seconds)
    inner = Window.partitionBy(*keys, BUCKET).orderBy(*[F.col(c).desc() for c in order])
    d = d.withColumn("_rn", F.row_number().over(inner))
    counts = d.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    later = Window.partitionBy(*keys).orderBy(F.col(BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("_n").over(Window.partitionBy(*keys)).alias("_total")] if count_col else []
    counts = counts.select(*keys, BUCKET, F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_offset"), *extra)
    d = d.join(counts, [*keys, BUCKET], "left")
    cols = [F.col(c) for c in df.columns] + [(F.col("_offset") + F.col("_rn")).cast("int").alias(rank_col)]
    if count_col:
        cols.append(F.col("_total").cast("long").alias(count_col))
    return d.select(*cols)
