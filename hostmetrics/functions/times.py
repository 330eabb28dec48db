"""Time arithmetic on UTC instants.

Calendar parts are derived from epoch seconds and ``DATE`` values, never from
the session time zone, so results are the same on every cluster.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc
DAY = 86400

# Finest-to-coarsest history tiers: (maximum age, minutes between expected
# samples).  The last tier has no upper age.
AGE_TIERS = [
    (timedelta(days=1), 1),
    (timedelta(days=7), 10),
    (timedelta(days=30), 60),
    (timedelta(days=365), 720),
    (None, 2880),
]


def utc(value: datetime | date | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime, a date or ISO text."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def ts_lit(value: datetime | date | str) -> Column:
    """A TIMESTAMP literal for a UTC instant."""
    return F.lit(utc(value))


def minus_calendar_years(value: datetime, years: int) -> datetime:
    """Same wall time ``years`` earlier; 29 February becomes 28 February."""
    try:
        return value.replace(year=value.year - years)
    except ValueError:
        return value.replace(year=value.year - years, day=28)


def seconds(c: Column | str) -> Column:
    """Epoch seconds of a timestamp (sub-second part dropped)."""
    return F.unix_seconds(F.col(c) if isinstance(c, str) else c)


def from_seconds(c: Column) -> Column:
    return F.timestamp_seconds(c)


def utc_date(c: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(seconds(c) / DAY).cast("int"))


def minute_of_hour(c: Column | str) -> Column:
    return F.pmod(F.floor(seconds(c) / 60), F.lit(60))


def hour_of_day(c: Column | str) -> Column:
    return F.pmod(F.floor(seconds(c) / 3600), F.lit(24))


def floor_minute(c: Column | str) -> Column:
    """The instant with seconds (and fractions) zeroed."""
    s = seconds(c)
    return from_seconds(s - F.pmod(s, F.lit(60)))


def minus_months(c: Column | str, months: int) -> Column:
    """``c`` minus whole calendar months: time of day kept, day clamped to month end."""
    s = seconds(c)
    day = F.floor(s / DAY)
    moved = F.unix_date(F.add_months(F.date_from_unix_date(day.cast("int")), -months))
    return from_seconds(moved.cast("long") * DAY + (s - day * DAY))


def end_of_year_midnight(c: Column | str) -> Column:
    """31 December 00:00:00 UTC of the instant's year."""
    year = F.year(utc_date(c))
    return from_seconds(F.unix_date(F.make_date(year, F.lit(12), F.lit(31))).cast("long") * DAY)


def fractional_days(later: Column, earlier: Column) -> Column:
    """Exact difference in days as a double (microsecond precision)."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return micros.cast("double") / F.lit(DAY * 1_000_000.0)


#: Days from the first to the last date that a timestamp can show.
MAX_DAYS = 3_652_058


def plus_days(c: Column, days: Column) -> Column:
    """Add a whole number of days; NULL when the result leaves year 1..9999."""
    s = seconds(c) + F.when(days.between(-MAX_DAYS, MAX_DAYS), days.cast("long") * DAY)
    return F.when((s >= -62135596800) & (s <= 253402300799), from_seconds(s))


# Text times in reports: "yyyy-MM-dd HH:mm:ss" or ISO-8601 with an optional
# fraction and a trailing Z, which only the form with T has.  Both are read as UTC; the fraction is dropped.
REPORT_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?:T| (?!.*Z))(\d{2}):(\d{2}):([0-5]\d)(\.\d+)?Z?\z"


def parse_report_time(text: Column) -> Column:
    """Report time text to a UTC timestamp; NULL for anything malformed or impossible."""
    part = [F.regexp_extract(text, REPORT_TIME_PATTERN, i) for i in range(1, 7)]
    valid = text.rlike(REPORT_TIME_PATTERN)
    stamp = F.try_make_timestamp(
        part[0].cast("int"),
        part[1].cast("int"),
        part[2].cast("int"),
        part[3].cast("int"),
        part[4].cast("int"),
        part[5].cast("decimal(8,6)"),
        F.lit("UTC"),
    )
    return F.when(valid, stamp)


# Display formats for times: full, date only, and to the minute.
TS_FORMATS = {"full": "yyyy-MM-dd HH:mm:ss", "date": "yyyy-MM-dd", "minute": "yyyy-MM-dd HH:mm"}


def format_ts(c: Column | str, form: str = "full") -> Column:
    """Text of an instant in UTC ('2026-12-31 23:59:59', '2026-12-31' or '2026-12-31 23:59')."""
    col = F.col(c) if isinstance(c, str) else c
    # Shift by the session zone so the rendered wall time is the UTC one.
    return F.date_format(F.to_utc_timestamp(col, F.current_timezone()), TS_FORMATS[form])
