"""Analysis jobs over a data folder: activity, callers, agents and company links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import activity, callers
from callscope.operators.components import company_components
from callscope.operators.hygiene import company_name_variants as name_variants
from callscope.operators.hygiene import key_repairs, repair_keys
from callscope.operators.hygiene import split_call_keys as key_variants
from callscope.operators.hygiene import transcript_lengths_by_company as transcript_sizes
from callscope.operators.sessions import call_sessions
from callscope.operators.staging import conflicting_duplicates as payload_conflicts
from callscope.operators.staging import stage_events
from callscope.operators.transcripts import transcript_word_trends as word_trends
from callscope.plans import document_calls
from callscope.plans.models import sessions, staged_events, staged_steps, typed_events
from callscope.plans.storage import job_database, store
from callscope.schemas import SESSION_COLUMNS
from callscope.sources.catalog import call_events, csv_event_rows, landed_events, load


def daily_call_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_call_volume(sessions(spark, data_dir))


def hourly_call_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.hourly_call_volume(sessions(spark, data_dir))


def busiest_hour_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.busiest_hour_by_company(sessions(spark, data_dir))


def rolling_hangup_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.rolling_hangup_rate(activity.daily_call_volume(sessions(spark, data_dir)))


def call_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.call_funnel(staged_steps(spark, data_dir))


def answer_delay_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.answer_delay_by_company(staged_steps(spark, data_dir))


def event_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.event_order_violations(staged_steps(spark, data_dir))


def open_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.open_calls(sessions(spark, data_dir))


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.peak_concurrent_calls(sessions(spark, data_dir))


def agent_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time agents spend on calls each day, and on several calls at once."""
    return activity.agent_busy_time(sessions(spark, data_dir))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = typed_events_with_file(spark, data_dir)
    return activity.late_events(typed, load(spark, data_dir, "landing_files"))


def typed_events_with_file(spark: SparkSession, data_dir: str) -> DataFrame:
    from callscope.functions import parse_event_time

    rows = csv_event_rows(call_events(spark, data_dir))
    return rows.select(parse_event_time("timestamp").alias("timestamp"), "source_file")


def agent_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return callers.agent_performance(sessions(spark, data_dir))


def repeat_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    return callers.repeat_callers(sessions(spark, data_dir))


def caller_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return callers.caller_history(sessions(spark, data_dir))


def call_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return callers.call_chains(sessions(spark, data_dir))


def caller_agent_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_components(sessions(spark, data_dir))


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_conflicts(typed_events(spark, data_dir))


def split_call_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_variants(csv_event_rows(call_events(spark, data_dir)))


def repair_broken_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejoin calls whose keys or event types were written in several ways; store the calls and the repaired keys.

    ``repaired_calls`` holds the call facts with ``raw_keys``, the number of spellings a call came under (0 for the call
    without a key); ``call_key_repairs`` maps each changed spelling to its key. Transcripts are left unread.
    """
    raw = landed_events(spark, data_dir).withColumn("transcript", F.lit(None).cast("string"))
    repaired = repair_keys(raw)
    spellings = repaired.where("call_id is not null").select("call_id", "raw_key").distinct().groupBy("call_id").agg(
        F.count("raw_key").alias("raw_keys")
    )
    store(key_repairs(repaired), "call_key_repairs")
    calls = call_sessions(stage_events(repaired)).join(spellings, "call_id", "left")
    return store(calls.select(*SESSION_COLUMNS, F.coalesce("raw_keys", F.lit(0)).alias("raw_keys")), "repaired_calls")


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_variants(csv_event_rows(call_events(spark, data_dir)))


def calls_by_landing_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.calls_by_landing_file(landed_events(spark, data_dir, keep=("source_file",)))


def transcript_lengths_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcript_sizes(staged_events(spark, data_dir))


def transcript_word_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """New topics and problems: how many calls speak of each word in a week, against the week before."""
    return word_trends(staged_events(spark, data_dir), sessions(spark, data_dir))


def export_call_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all calls as JSON documents with their conversations, for tools that work on whole calls."""
    return document_calls.export_call_documents(staged_events(spark, data_dir), f"`{job_database(spark)}`.`call_documents`")


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.redelivered_files(landed_events(spark, data_dir, keep=("record_no", "source_file")))
