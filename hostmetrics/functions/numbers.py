"""Numeric helpers: half-up rounding, safe ratios and size conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MB = 1048576


def round_half_up_double(c: Column, places: int = 2) -> Column:
    """Round a double half up at ``places`` decimals.

    A tiny epsilon absorbs binary representation error, so 1.005 rounds to
    1.01 the way its decimal text suggests.
    """
    scale = float(10**places)
    return F.floor(c.cast("double") * scale + F.lit(0.5 + 1e-9)) / F.lit(scale)


def round_to_type(c: Column, places: int, target: str) -> Column:
    """Round an exact number half away from zero and fit it into ``target``; NULL if out of range."""
    return F.round(c, places).try_cast(target)


def bytes_to_mb(c: Column) -> Column:
    """Bytes to MB as DECIMAL(10,2), rounded half away from zero.

    The quotient is taken by exact integer division with a correction step, so
    no intermediate rounding can push a value across a half.  Sizes beyond the
    column's range become NULL.
    """
    d = c.cast("decimal(38,10)")
    a = F.abs(d)
    num = a * F.lit(100) + F.lit(BYTES_PER_MB // 2)
    q = F.floor(num / F.lit(BYTES_PER_MB))
    q = F.when(q * F.lit(BYTES_PER_MB) > num, q - F.lit(1)).otherwise(q)
    cents = F.when(d < 0, -q).otherwise(q)
    return F.when(a < F.lit(10**15), (cents.cast("decimal(20,0)") / F.lit(100)).try_cast("decimal(10,2)"))


def pct_of(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` as a double; NULL when ``whole`` is NULL or 0."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double") * F.lit(100.0))
