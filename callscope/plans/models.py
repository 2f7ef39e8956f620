"""The layered models every job builds on, read from a data folder.

raw (landing load) -> staged events -> call sessions -> cleaned report calls.
Each function is lazy: it returns a plan, and nothing runs until an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.operators.reports import clean_calls
from callscope.operators.sessions import call_sessions
from callscope.operators.staging import dedup_events, enforce_schema, stage_events
from callscope.sources.catalog import csv_event_rows, call_events, landed_events


def raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table as a landing load yields it (``.csv`` records, empty fields NULL)."""
    return landed_events(spark, data_dir)


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """``.csv`` records typed by the schema step, text kept as delivered ('' stays '')."""
    return enforce_schema(csv_event_rows(call_events(spark, data_dir)))


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, deduplicated events: the staging model."""
    return stage_events(raw_table(spark, data_dir))


def staged_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging model without transcripts, which are left unread.

    Among rows of one event that differ in nothing else any may be kept, so all other columns are those of staging.
    """
    return dedup_events(enforce_schema(raw_table(spark, data_dir)).drop("transcript"))


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per call: the session model."""
    return call_sessions(staged_steps(spark, data_dir))


def cleaned_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls prepared for reporting."""
    return clean_calls(sessions(spark, data_dir))
