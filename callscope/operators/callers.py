"""Caller and agent behaviour: history, repeats, chains and agent performance.

A caller is (caller_company, caller_name), compared exactly. Per-caller
sequences go through ``sequence_in_groups``, so a caller who calls very often
is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions import safe_ratio, seconds_between
from callscope.operators.sequence import DEFAULT_BUCKET_SECONDS, runs_in_groups, sequence_in_groups

CALLER = ["caller_company", "caller_name"]
WEEK_SECONDS = 604_800
DAY_SECONDS = 86_400


def _caller_calls(sessions: DataFrame) -> DataFrame:
    return sessions.where(
        F.col("call_id").isNotNull()
        & F.col("caller_name").isNotNull()
        & F.col("caller_company").isNotNull()
        & F.col("started_at").isNotNull()
    ).select("call_id", "caller_company", "caller_name", "started_at")


def caller_sequence(sessions: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each identified caller's calls in (started_at, call_id) order with the previous call."""
    return sequence_in_groups(_caller_calls(sessions), CALLER, "started_at", "call_id", bucket_seconds)


def caller_history(sessions: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """For each call: its position in the caller's history, the previous call and the gap."""
    seq = caller_sequence(sessions, bucket_seconds)
    return seq.select(
        "call_id",
        "caller_company",
        "caller_name",
        F.col("seq").alias("call_seq"),
        F.col("prev_tie").alias("prev_call_id"),
        seconds_between("prev_ts", "started_at").alias("seconds_since_prev"),
    )


def repeat_callers(
    sessions: DataFrame, within_seconds: int = WEEK_SECONDS, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Callers with at least one call starting at most ``within_seconds`` after their previous one.

    Equal start times order by call_id, so the later call_id is the repeat.
    """
    seq = caller_sequence(sessions, bucket_seconds)
    is_repeat = F.col("prev_ts").isNotNull() & (
        seconds_between("prev_ts", "started_at") <= within_seconds
    )
    return (
        seq.groupBy(*CALLER)
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(is_repeat).alias("repeats"),
            F.min("started_at").alias("first_call"),
            F.max("started_at").alias("last_call"),
        )
        .where(F.col("repeats") > 0)
    )


def call_chains(
    sessions: DataFrame, gap_seconds: int = DAY_SECONDS, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Chains of a caller's calls, each starting within ``gap_seconds`` of the previous start."""
    seq = caller_sequence(sessions, bucket_seconds)
    starts = F.col("prev_ts").isNull() | (seconds_between("prev_ts", "started_at") > gap_seconds)
    runs = runs_in_groups(seq, "started_at", "call_id", starts)
    return runs.select("call_id", F.col("run_id").alias("chain_id"), F.col("run_pos").alias("chain_pos"))


def agent_performance(sessions: DataFrame) -> DataFrame:
    """Per agent (company, name): calls, hang-ups and rate, open calls and mean known length."""
    calls = sessions.where(F.col("call_id").isNotNull() & F.col("agent_name").isNotNull())
    return calls.groupBy("agent_company", "agent_name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("is_hangup")).alias("hangups"),
        F.count_if(F.col("ended_at").isNull()).alias("open_calls"),
        F.try_divide(
            F.sum("duration_seconds").cast("double"), F.count("duration_seconds").cast("double")
        ).alias("avg_duration_seconds"),
    ).select(
        "agent_company", "agent_name", "calls", "hangups",
        safe_ratio("hangups", "calls").alias("hangup_rate"),
        "open_calls", "avg_duration_seconds",
    )
