"""Column helpers shared by many jobs. All are built-in expressions (whole-stage codegen)."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_c(d), "month")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds, as a double (microsecond precision)."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(float(MICROS_PER_SECOND))


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    return F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition matching keys with NULL equal to NULL (an equi-join for the planner)."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Names of the rules whose test is not true (a NULL test fails), in the given order."""
    return F.array_compact(F.array(*[F.when(~F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in rules]))


def null_columns(cols: list[str]) -> Column:
    """Names of the listed columns that are NULL, in the listed order."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))


def instant(value) -> Column:
    """A timestamp literal from a datetime (naive means UTC), an ISO string, or a Column as is."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")
