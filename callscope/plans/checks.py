"""Data-quality jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import quality
from callscope.operators.marts import fct_calls as call_fact
from callscope.operators.marts import fct_events as event_fact
from callscope.plans.models import raw_table, sessions, staged_events, staged_steps
from callscope.operators.sessions import call_sessions
from callscope.sources.catalog import call_events, landed_events, load
from callscope.sources.scratch import ensure_checkpoint_dir


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(call_events(spark, data_dir), quality.RAW_REQUIRED)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(load(spark, data_dir, "call_durations"), "call_id")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(call_events(spark, data_dir), "event_type")


def check_duration_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_duration_positive(call_fact(sessions(spark, data_dir)))


def check_ended_after_started(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_ended_after_started(call_fact(sessions(spark, data_dir)))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose call has no ended call in the call fact (parent: calls with an end)."""
    staged = staged_events(spark, data_dir)
    parent = call_fact(call_sessions(staged)).where(F.col("ended_at").isNotNull())
    return quality.check_relationships(event_fact(staged), parent)


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22 data tests. Staging is stored once (a checkpoint in the shared folder) and every
    rule over staging, the event fact and the call fact reads that copy instead of deduplicating again.
    No rule reads transcripts, and without them the event fact is staging itself."""
    ensure_checkpoint_dir(spark)
    raw = raw_table(spark, data_dir)
    staged = staged_steps(spark, data_dir).checkpoint(eager=True)
    return quality.data_test_report(raw, staged, staged, call_fact(call_sessions(staged)))


def quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store loadable and quarantined raw rows in the job database; return the quarantined ones."""
    from callscope.plans.loading import quarantine_bad_events as split_and_store
    from callscope.plans.storage import job_database

    db = job_database(spark)
    raw = landed_events(spark, data_dir, keep=("source_file", "record_no"))
    return split_and_store(raw, f"`{db}`.`raw_loadable`", f"`{db}`.`raw_quarantine`").quarantined
