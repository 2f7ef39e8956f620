"""Call sessions: pivot staged events into one row per call.

The six role columns are independent conditional maxima, so a name and its
company may come from different rows and a repeated ``call_initiated`` gives
the latest start. ``max`` combines map-side, so the single NULL-key call and
very long calls are reduced in every task before the shuffle on call_id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions import duration_seconds, hangup_flag
from callscope.schemas import (
    CALL_ANSWERED,
    CALL_ENDED,
    CALL_INITIATED,
    HANGUP_THRESHOLD_SECONDS,
    PIVOT_COLUMNS,
    SESSION_COLUMNS,
)


def _when_type(event_type: str, value: str):
    return F.when(F.col("event_type") == F.lit(event_type), F.col(value))


def pivot_sessions(
    staged: DataFrame,
    agent_event: str = CALL_INITIATED,
    caller_event: str = CALL_ANSWERED,
    end_event: str = CALL_ENDED,
    keys: Sequence[str] = ("call_id",),
) -> DataFrame:
    """One row per call_id (all NULL call_ids form one row), or other ``keys``, with six conditional maxima.

    Event types compare exactly; strings compare in binary order; NULL is ignored.
    """
    return (
        staged.groupBy(*keys)
        .agg(
            F.max(_when_type(agent_event, "timestamp")).alias("started_at"),
            F.max(_when_type(end_event, "timestamp")).alias("ended_at"),
            F.max(_when_type(agent_event, "name")).alias("agent_name"),
            F.max(_when_type(agent_event, "company")).alias("agent_company"),
            F.max(_when_type(caller_event, "name")).alias("caller_name"),
            F.max(_when_type(caller_event, "company")).alias("caller_company"),
        )
        .select(*keys, *[c for c in PIVOT_COLUMNS if c != "call_id"])
    )


def add_duration_and_hangup(pivoted: DataFrame, threshold_seconds: int = HANGUP_THRESHOLD_SECONDS) -> DataFrame:
    """Signed decimal duration and the three-valued hang-up flag, in session column order."""
    return pivoted.select(
        "call_id", "agent_name", "agent_company", "caller_name", "caller_company",
        "started_at", "ended_at",
        duration_seconds("started_at", "ended_at").alias("duration_seconds"),
        hangup_flag("started_at", "ended_at", threshold_seconds).alias("is_hangup"),
    )


def call_sessions(staged: DataFrame, threshold_seconds: int = HANGUP_THRESHOLD_SECONDS) -> DataFrame:
    """Staged events to one row per call: agent, caller, start, end, duration, hang-up flag."""
    return add_duration_and_hangup(pivot_sessions(staged), threshold_seconds).select(*SESSION_COLUMNS)
