"""Dates read from the dump's time strings.

Times are kept as text: a date is the first white-space-separated token of a
time string read as year-month-day, never a cast to a timestamp, so zone
suffixes and session time zones cannot shift a day or an hour.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The day the dump was taken, and the first day git existed.
SNAPSHOT_DAY = "2021-07-17"
FIRST_GIT_COMMIT_DAY = "2005-04-07"
# Commit dates before this day are kept by the activity curves; the dump
# holds no sign-ups from it on.
CURVE_END_DAY = "2018-01-01"
# Sign-ups strictly before this day have at least three years of history.
ESTABLISHED_CUTOFF_DAY = "2015-01-01"

# The dump time as an instant: 2021-07-17 00:00:00 UTC.
DUMP_TIME = _dt.datetime(2021, 7, 17, tzinfo=_dt.timezone.utc)
DUMP_EPOCH_SECONDS = int(DUMP_TIME.timestamp())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_token(s: Column | str) -> Column:
    """First white-space-separated token ('' when there is none, NULL for NULL)."""
    return F.regexp_extract(_col(s), r"\S+", 0)


def parse_day(token: Column | str) -> Column:
    """A year-month-day token as a date; NULL when it is not a real date."""
    return F.try_to_date(_col(token), "yyyy-M-d")


def date_of(s: Column | str) -> Column:
    """The date of a time string: its first token read as year-month-day."""
    return parse_day(date_token(s))


def dump_time() -> Column:
    """The dump instant as a timestamp literal, independent of the session zone."""
    return F.timestamp_seconds(F.lit(DUMP_EPOCH_SECONDS))


def days_between(origin: Column, day: Column) -> Column:
    """Signed calendar days from ``origin`` to ``day``."""
    return F.datediff(day, origin)


def iso_weekday(day: Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return F.weekday(day) + 1
