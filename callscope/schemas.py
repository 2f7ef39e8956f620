"""Column layouts, event vocabulary and thresholds shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# The four event types a call may carry, in stage order.
CALL_INITIATED = "call_initiated"
CALL_ANSWERED = "call_answered"
INFORMATION_PROVIDED = "information_provided"
CALL_ENDED = "call_ended"
ALLOWED_EVENT_TYPES = (CALL_INITIATED, CALL_ANSWERED, INFORMATION_PROVIDED, CALL_ENDED)

# A finished call shorter than this many seconds counts as a hang-up.
HANGUP_THRESHOLD_SECONDS = 15

# Label given to a missing caller name or company in reports.
UNKNOWN = "Unknown"

# Duration type: seconds, exact to the microsecond, signed.
DURATION_TYPE = T.DecimalType(20, 6)

# Raw landing columns, in the order the landing CSV files carry them.
RAW_COLUMNS = ("timestamp", "call_id", "name", "event_type", "transcript", "company")
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Text columns of an event besides its time.
EVENT_TEXT_COLUMNS = ("call_id", "event_type", "name", "company", "transcript")

# Staged event layout (typed, deduplicated) and the event fact layout.
STAGED_COLUMNS = ("call_id", "event_type", "timestamp", "name", "company", "transcript", "rn")
FCT_EVENTS_COLUMNS = ("timestamp", "call_id", "name", "event_type", "transcript", "company")

# Dedup key and the order that picks one row among rows sharing the key.
EVENT_KEY = ("call_id", "timestamp")
DEDUP_TIEBREAK = ("event_type", "name", "company", "transcript")

# One row per call.
SESSION_COLUMNS = (
    "call_id", "agent_name", "agent_company", "caller_name", "caller_company",
    "started_at", "ended_at", "duration_seconds", "is_hangup",
)
PIVOT_COLUMNS = (
    "call_id", "started_at", "ended_at", "agent_name", "agent_company",
    "caller_name", "caller_company",
)

# Columns the reports read.
REPORT_COLUMNS = ("call_id", "caller_name", "caller_company", "duration_seconds", "is_hangup")

# JSON call document: one call with its events in spoken order.
DOCUMENT_EVENT_TYPE = T.StructType([
    T.StructField("name", T.StringType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("transcript", T.StringType(), True),
    T.StructField("company", T.StringType(), True),
])
CALL_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType(), True),
    T.StructField("call_id", T.StringType(), True),
    T.StructField("events", T.ArrayType(DOCUMENT_EVENT_TYPE, True), True),
])
