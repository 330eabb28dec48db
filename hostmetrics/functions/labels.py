"""Display labels for sizes and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units a size label steps through, each 1024 times the previous.
SIZE_UNITS = ["MB", "GB", "TB", "PB"]


def _fixed2(c: Column) -> Column:
    """Text with exactly two decimals, rounded half up from the exact value."""
    return F.round(c.cast("decimal(38,10)"), 2).cast("decimal(38,2)").cast("string")


def human_size(mb: Column) -> Column:
    """Size in MB as '1.5 GB': divide by 1024 while >= 1024 (up to PB), 2 dp, trailing zeros stripped."""
    value = mb.cast("decimal(38,18)")
    label = None
    for power in range(len(SIZE_UNITS) - 1, -1, -1):
        scaled = value / F.lit(1024**power)
        fits = value >= F.lit(1024**power) if power else F.lit(True)
        text = F.concat(_strip_zeros(_fixed2(scaled)), F.lit(" " + SIZE_UNITS[power]))
        label = F.when(fits, text) if label is None else label.when(fits, text)
    return F.when(mb.isNotNull(), label.otherwise(None))


def _strip_zeros(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")


def compact_number(c: Column) -> Column:
    """Two decimals, half up, with only an exact '.00' removed: 12 -> '12', 12.5 -> '12.50'."""
    return F.regexp_replace(_fixed2(c), r"\.00$", "")
