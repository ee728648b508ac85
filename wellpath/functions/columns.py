"""Column expressions shared by the operators. All stay JVM-side."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)
FLOOR_MARK = dt.datetime(1900, 1, 1)


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp-without-time-zone literal.

    Built from its text, so neither the Python process's nor the session's
    time zone can shift it.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def as_date(value: dt.date | dt.datetime | str) -> dt.date:
    """Normalise a date parameter."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        value = value.date()
    return value


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact microseconds from start to end, negative when end is earlier."""
    return F.timestamp_diff("MICROSECOND", F.col(start) if isinstance(start, str) else start,
                            F.col(end) if isinstance(end, str) else end)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 for a timestamp without time zone."""
    return micros_between(ntz(EPOCH), ts)


def duration_minutes(start: str = "date_start", end: str = "date_end") -> Column:
    """(end - start) in fractional minutes."""
    return micros_between(start, end) / F.lit(60_000_000.0)


def loaded_at(run_ts: dt.datetime | None = None) -> Column:
    """The load-time audit column: the run's timestamp, equal on every row."""
    if run_ts is None:
        return F.current_timestamp()
    return F.lit(run_ts).cast("timestamp")


def lookup(column: Column, mapping: dict, default) -> Column:
    """Dictionary recode with a default for unknown or NULL keys."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), column), F.lit(default))


def decimal_rate(rate: str) -> Column:
    """An exact decimal literal such as 0.05."""
    digits = len(rate.split(".")[1]) if "." in rate else 0
    return F.lit(rate).cast(f"decimal({max(len(rate), digits + 1)},{digits})")


def money(amount: Column) -> Column:
    """Money amounts are decimal with two places."""
    return amount.cast("decimal(23,2)")


def not_nan(column: Column) -> Column:
    """True for values that are neither NULL nor NaN."""
    return column.isNotNull() & ~F.isnan(column)
