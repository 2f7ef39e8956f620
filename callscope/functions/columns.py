"""Scalar column helpers. All are native Spark expressions (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callscope.schemas import DURATION_TYPE, HANGUP_THRESHOLD_SECONDS, UNKNOWN

# Accepted event-time text: a date, 'T' or one space, a time with an optional
# 1-6 digit fraction, then an optional 'Z' or +HH:MM / -HH:MM suffix. Group 1
# is the wall-clock part without the zone suffix.
EVENT_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|[+-]\d{2}:\d{2})?\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """An empty string becomes NULL; nothing is trimmed."""
    return F.nullif(_col(c), F.lit(""))


def parse_event_time(c: str | Column, strict: bool = False) -> Column:
    """Event-time text to a zone-less timestamp holding the written wall-clock time.

    A zone suffix is dropped, not applied. Text that does not match the accepted
    shape, or names an impossible date or time, gives NULL; with ``strict`` it
    raises instead, as a plain cast would. One regular-expression pass extracts
    the wall-clock part (empty when the shape does not match); the cast checks
    the calendar.
    """
    text = _col(c)
    wall_clock = F.regexp_extract(text, EVENT_TIME_PATTERN, 1)
    if strict:
        return F.when(text.isNull() | (text == ""), F.lit(None)).otherwise(
            F.when(wall_clock != "", wall_clock).otherwise(text).cast("timestamp_ntz")
        )
    return F.nullif(wall_clock, F.lit("")).try_cast("timestamp_ntz")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Signed seconds from ``start`` to ``end``, exact to the microsecond; NULL if either is NULL."""
    return (_col(end) - _col(start)).cast(DURATION_TYPE)


def duration_seconds(started_at: str | Column = "started_at", ended_at: str | Column = "ended_at") -> Column:
    """Call length in seconds; negative when the end is earlier than the start."""
    return seconds_between(started_at, ended_at)


def hangup_flag(
    started_at: str | Column = "started_at",
    ended_at: str | Column = "ended_at",
    threshold_seconds: int = HANGUP_THRESHOLD_SECONDS,
) -> Column:
    """Three-valued hang-up flag.

    False while the call has not ended; NULL when it ended without a known
    start; otherwise whether it lasted under ``threshold_seconds``.
    """
    return F.when(_col(ended_at).isNull(), F.lit(False)).otherwise(
        duration_seconds(started_at, ended_at) < F.lit(threshold_seconds)
    )


def coerce_numeric(c: str | Column) -> Column:
    """To a decimal number of seconds; unparseable or NULL becomes 0."""
    return F.coalesce(_col(c).try_cast(DURATION_TYPE), F.lit(0).cast(DURATION_TYPE))


def coerce_boolean(c: str | Column) -> Column:
    """To a boolean; NULL becomes false."""
    return F.coalesce(_col(c).try_cast("boolean"), F.lit(False))


def fill_unknown(c: str | Column) -> Column:
    """A NULL name or company becomes 'Unknown'; other values are kept as written."""
    return F.coalesce(_col(c), F.lit(UNKNOWN))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Unrounded double ratio; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def hangup_rate(hangups: str | Column = "hangups", total_calls: str | Column = "total_calls") -> Column:
    """Share of calls that were hang-ups, unrounded; NULL when there are no calls."""
    return safe_ratio(hangups, total_calls)


def hour_start(ts: str | Column) -> Column:
    """A zone-less timestamp truncated to its clock hour, independent of the session time zone."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def call_key_date(call_id: str | Column = "call_id") -> Column:
    """The call date written in a call key (characters 6-13, yyyyMMdd), or 'other'.

    Used as the storage partition of staged events and call facts: every event
    of a call shares it, so one call never spans two partitions.
    """
    digits = F.substring(_col(call_id), 6, 8)
    return F.when(digits.rlike(r"^\d{8}$"), digits).otherwise(F.lit("other"))
