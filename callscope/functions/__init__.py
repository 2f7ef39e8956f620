"""Column expressions: parsing, duration, hang-up flag and null handling."""

from callscope.functions.columns import (
    blank_to_null,
    call_key_date,
    coerce_boolean,
    coerce_numeric,
    duration_seconds,
    fill_unknown,
    hangup_flag,
    hangup_rate,
    hour_start,
    parse_event_time,
    safe_ratio,
    seconds_between,
)

__all__ = [
    "blank_to_null", "call_key_date", "coerce_boolean", "coerce_numeric", "duration_seconds", "fill_unknown",
    "hangup_flag", "hangup_rate", "hour_start", "parse_event_time", "safe_ratio", "seconds_between",
]
