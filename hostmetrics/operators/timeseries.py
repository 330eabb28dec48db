"""Time filters and gap filling for stored series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostmetrics.functions.times import (
    AGE_TIERS,
    DAY,
    floor_minute,
    from_seconds,
    hour_of_day,
    minus_calendar_years,
    minus_months,
    minute_of_hour,
    seconds,
    ts_lit,
    utc,
    utc_date,
)
from hostmetrics.operators.series import with_previous

# Most placeholder points inserted into one gap between two samples.
MAX_POINTS_PER_GAP = 1000


def age_tier_keep(ts: Column, as_of: datetime) -> Column:
    """True for rows a history keeps at their age: all of the last day, then
    ten-minute marks to 7 days, hourly marks to 30 days, 00:00 and 12:00 to one
    calendar year, and 00:00 of even days of the year beyond.  Seconds are
    ignored; future rows are kept."""
    as_of = utc(as_of)
    d1, d7, d30 = (ts_lit(as_of - timedelta(days=n)) for n in (1, 7, 30))
    return _keep_by_tier(ts, d1, d7, d30, ts_lit(minus_calendar_years(as_of, 1)))


def age_tier_keep_at(ts: Column, as_of: Column) -> Column:
    """``age_tier_keep`` with the reference time in a column (whole seconds)."""
    d1, d7, d30 = (from_seconds(seconds(as_of) - n * DAY) for n in (1, 7, 30))
    return _keep_by_tier(ts, d1, d7, d30, minus_months(as_of, 12))


def _keep_by_tier(ts: Column, d1: Column, d7: Column, d30: Column, y1: Column) -> Column:
    minute, hour = minute_of_hour(ts), hour_of_day(ts)
    return (
        (ts >= d1)
        | ((ts >= d7) & (ts < d1) & (F.pmod(minute, F.lit(10)) == 0))
        | ((ts >= d30) & (ts < d7) & (minute == 0))
        | ((ts >= y1) & (ts < d30) & (minute == 0) & hour.isin(0, 12))
        | ((ts < y1) & (minute == 0) & (hour == 0) & (F.pmod(F.dayofyear(utc_date(ts)), F.lit(2)) == 0))
    )


def downsample_by_age(df: DataFrame, as_of: datetime, ts: str = "ts") -> DataFrame:
    """Thin a series by age (a filter, not an average)."""
    return df.where(age_tier_keep(F.col(ts), as_of))


def trailing_window(df: DataFrame, as_of: datetime, days: int = 30, ts: str = "ts") -> DataFrame:
    """Rows from ``as_of - days`` on, with no upper bound (future rows stay)."""
    return df.where(F.col(ts) >= ts_lit(utc(as_of) - timedelta(days=days)))


def filter_date_range(df: DataFrame, start: date | None, end: date | None, ts: str = "ts") -> DataFrame:
    """Optional inclusive date range; the end date counts in full."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts) >= ts_lit(start))
    if end is not None:
        cond = cond & (F.col(ts) < ts_lit(utc(end) + timedelta(days=1)))
    return df.where(cond)


def with_gap_counts(
    df: DataFrame,
    newer: Column,
    older: Column,
    as_of: datetime,
    cap: Column | int = MAX_POINTS_PER_GAP,
) -> DataFrame:
    """Add the closed-form shape of the placeholders strictly between two samples.

    A cursor starts at the newer sample and steps back by the spacing expected
    at the cursor's age (1, 10, 60, 720 or 2880 minutes), stopping before the
    older sample or after ``cap`` points.  Per tier, the number of steps taken
    and how many of them stay after ``older`` are closed-form, so no loop runs
    per row.  Adds ``_gc<i>`` (cursor entering tier i) and ``_ge<i>`` (points
    emitted before tier i); ``_ge<tiers>`` is the total.  Each tier is its own
    projection over the previous tier's columns, so expressions stay linear.
    ``newer`` and ``older`` are whole-minute epoch seconds.
    """
    as_of_s = int(utc(as_of).timestamp())
    cap_col = cap if isinstance(cap, Column) else F.lit(cap)
    d = df.withColumns(
        {"_gc0": newer, "_go": older, "_ge0": F.lit(0).cast("long"), "_gcap": cap_col.cast("long")}
    )
    # Plain SQL text per column keeps plan building to one call per projection.
    for i, (max_age, minutes) in enumerate(AGE_TIERS):
        step = minutes * 60
        c, e = f"_gc{i}", f"_ge{i}"
        if max_age is None:
            steps = "_gcap"
        else:
            b = as_of_s - int(max_age.total_seconds())
            steps = f"CASE WHEN {c} >= {b} THEN FLOOR(({c} - {b}) / {step}D) + 1 ELSE 0 END"
        d = d.withColumn(f"_gn{i}", F.expr(f"CAST({steps} AS BIGINT)"))
        take = f"GREATEST(LEAST(_gn{i}, _gcap - {e}, FLOOR(({c} - _go - 1) / {step}D)), 0)"
        d = d.withColumns({f"_ge{i + 1}": F.expr(f"{e} + {take}"), f"_gc{i + 1}": F.expr(f"{c} - _gn{i} * {step}")})
    return d.drop(*[f"_gn{i}" for i in range(len(AGE_TIERS))])


def gap_point(k: Column) -> Column:
    """Epoch seconds of placeholder ``k`` (0 = newest) on rows shaped by ``with_gap_counts``."""
    point = None
    for i, (_, minutes) in enumerate(AGE_TIERS):
        step = minutes * 60
        value = F.col(f"_gc{i}") - (k - F.col(f"_ge{i}") + F.lit(1)) * F.lit(step)
        inside = k < F.col(f"_ge{i + 1}")
        point = F.when(inside, value) if point is None else point.when(inside, value)
    return point


def _gap_point_of_k() -> Column:
    """``gap_point(col("_k"))`` as one SQL expression (one call to build)."""
    branches = " ".join(
        f"WHEN _k < _ge{i + 1} THEN _gc{i} - (_k - _ge{i} + 1) * {minutes * 60}"
        for i, (_, minutes) in enumerate(AGE_TIERS)
    )
    return F.expr(f"CASE {branches} END")


def gap_columns() -> list[str]:
    tiers = len(AGE_TIERS)
    return ["_go", "_gcap"] + [f"_gc{i}" for i in range(tiers + 1)] + [f"_ge{i}" for i in range(tiers + 1)]


def explode_gap_points(shaped: DataFrame, point_col: str = "_point") -> DataFrame:
    """One row per placeholder of rows shaped by ``with_gap_counts``, time in epoch seconds."""
    total = F.col(f"_ge{len(AGE_TIERS)}")
    # The guard lives inside the generator and the filter reads its output:
    # a filter on the tier columns would be pushed below the tier projections
    # and re-inline them.
    indexes = F.when(total > 0, F.sequence(F.lit(0).cast("long"), total - 1))
    rows = shaped.withColumn("_k", F.explode_outer(indexes)).where(F.col("_k").isNotNull())
    return rows.withColumn(point_col, _gap_point_of_k()).drop("_k", *gap_columns())


def _expand(shaped: DataFrame, keys: Sequence[str], values: Sequence[str], null_cols: Sequence[str], schema, ts: str) -> DataFrame:
    """Each shaped sample row becomes itself (index -1) followed by its placeholders.

    One generator emits both, so the shuffles and windows feeding it run once
    instead of once per union branch.  ``explode_outer`` over an array that is
    never empty avoids an inferred filter that would re-inline the tier
    projections.
    """
    total = F.col(f"_ge{len(AGE_TIERS)}")
    rows = shaped.withColumn("_k", F.explode_outer(F.sequence(F.lit(-1).cast("long"), total - 1)))
    is_gap = F.col("_k") >= 0
    point = F.when(is_gap, from_seconds(_gap_point_of_k())).otherwise(floor_minute(ts))
    out = [
        (F.when(is_gap, F.lit(None).cast(schema[v].dataType)).otherwise(F.col(v)) if v in null_cols else F.col(v)).alias(v)
        for v in values
    ]
    return rows.select(*keys, point.alias("ts"), F.col(ts).alias("source_ts"), is_gap.alias("is_gap"), *out)


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    null_cols: Sequence[str],
    as_of: datetime,
    ts: str = "ts",
    cap: int = MAX_POINTS_PER_GAP,
    about: DataFrame | None = None,
) -> DataFrame:
    """Insert placeholder rows between consecutive samples of every series.

    Output columns: keys, ``ts`` (floored to the minute), ``source_ts`` (the
    real sample's time, or the newer sample's time on a placeholder),
    ``is_gap`` and the remaining columns; placeholders copy the newer sample
    with ``null_cols`` set to NULL.  Every real sample appears exactly once,
    two samples in one minute included.

    ``about`` adds columns that describe whole series, NULL for a series that
    it lacks.  It is joined before placeholders are made, as there are fewer
    rows then, and by a left join, in which Spark can only broadcast
    ``about``: size estimates of compressed samples are far too low.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys and c != ts]
    linked = with_previous(df, keys, [ts], [ts], prefix="_older_")
    if about is not None:
        linked = linked.join(about, keys, "left")
        values += [c for c in about.columns if c not in keys]
    newer_min = seconds(floor_minute(ts))
    older_min = F.coalesce(seconds(floor_minute("_older_" + ts)), newer_min)
    shaped = with_gap_counts(linked, newer_min, older_min, as_of, cap)
    return _expand(shaped, keys, values, null_cols, df.schema, ts)


def latest_gap_start(end: datetime, as_of: datetime, cap: int = MAX_POINTS_PER_GAP) -> datetime:
    """No sample after this time has a gap whose ``cap`` placeholders reach back before ``end``."""
    at, left = utc(end), cap
    for (_, minutes), (newer_age, _) in zip(AGE_TIERS[:0:-1], AGE_TIERS[-2::-1]):
        step, newer_tier = timedelta(minutes=minutes), utc(as_of) - newer_age
        if at < newer_tier:
            steps = (newer_tier - at) // step  # the first one may begin in the newer tier
            if steps > left:
                return at + (left + 1) * step
            at, left = newer_tier, left - max(steps - 1, 0)
    return at + (left + 1) * timedelta(minutes=AGE_TIERS[0][1])


def range_with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    start: date | None,
    end: date | None,
    as_of: datetime,
    ts: str = "ts",
) -> DataFrame:
    """The samples that decide how ``fill_gaps`` fills a date range (the end date counts in full).

    Besides the range these are, for each series, the time of its newest sample before it, with other columns NULL,
    and its oldest sample after it, if placeholders of that one can reach the range.  Filled and cut to the range,
    they give the same rows as the whole series, which is only scanned for times.
    """
    parts = [filter_date_range(df, start, end, ts)]
    if start is not None:
        before = df.where(F.col(ts) < ts_lit(start))
        parts.append(before.groupBy(*keys).agg(F.max(ts).alias(ts)))
    if end is not None:
        after = utc(end) + timedelta(days=1)
        later = df.where((F.col(ts) >= ts_lit(after)) & (F.col(ts) <= ts_lit(latest_gap_start(after, as_of) + timedelta(minutes=1))))
        parts.append(later.groupBy(*keys).agg(F.min_by(F.struct(*df.columns), ts).alias("_row")).select("_row.*"))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows


def fill_range(
    df: DataFrame,
    keys: Sequence[str],
    null_cols: Sequence[str],
    as_of: datetime,
    start: date | None = None,
    end: date | None = None,
    about: DataFrame | None = None,
) -> DataFrame:
    """``fill_gaps`` of whole series, cut to an optional date range, from the samples that the range needs."""
    if start is None and end is None:
        return fill_gaps(df, keys, null_cols, as_of, about=about)
    filled = fill_gaps(range_with_neighbours(df, keys, start, end, as_of), keys, null_cols, as_of, about=about)
    return filter_date_range(filled, start, end)


def fill_newest_points(
    df: DataFrame,
    key: str,
    null_cols: Sequence[str],
    as_of: datetime,
    points: int,
    ts: str = "ts",
) -> DataFrame:
    """The newest ``points`` rows of each filled series, for input already cut to ``points`` rows per key.

    Output rows run newest first: a sample, the placeholders of the gap below
    it, the next sample, and so on.  Each sample's position follows from a
    running sum of the closed-form gap sizes above it, so only placeholders
    that make the cut are ever generated.  The window is plain because each
    key has at most ``points`` input rows.
    """
    values = [c for c in df.columns if c not in (key, ts)]
    newest_first = Window.partitionBy(key).orderBy(F.col(ts).desc())
    linked = df.withColumn("_older_" + ts, F.lead(ts).over(newest_first))
    linked = linked.withColumn("_idx", F.row_number().over(newest_first))
    newer_min = seconds(floor_minute(ts))
    older_min = F.coalesce(seconds(floor_minute("_older_" + ts)), newer_min)
    counted = with_gap_counts(linked, newer_min, older_min, as_of, points - 1)
    counted = counted.withColumn("_gaps", F.col(f"_ge{len(AGE_TIERS)}")).drop(*gap_columns())
    above = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.withColumn("_pos", F.col("_idx") + F.coalesce(F.sum("_gaps").over(above), F.lit(0)))
    kept = counted.where(F.col("_pos") <= points).withColumn("_room", F.lit(points) - F.col("_pos"))
    shaped = with_gap_counts(kept, newer_min, older_min, as_of, F.col("_room"))
    return _expand(shaped, [key], values, null_cols, df.schema, ts)
