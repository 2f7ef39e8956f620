"""Model jobs over a data folder: typed and staged events, sessions and the two facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import marts
from callscope.operators.sessions import call_sessions as sessionize
from callscope.operators.sessions import pivot_sessions as pivot
from callscope.operators.staging import dedup_events as dedup
from callscope.plans.models import staged_events, staged_steps, typed_events
from callscope.plans.storage import store


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_events(spark, data_dir)


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup(typed_events(spark, data_dir))


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landed events and store them as the staging table, replacing the previous one."""
    return store(staged_events(spark, data_dir), "stg_deduplicate_raw")


def pivot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot(staged_steps(spark, data_dir))


def call_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessionize(staged_steps(spark, data_dir))


def fct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event fact as the view ``fct_events``."""
    marts.fct_events(staged_events(spark, data_dir)).createOrReplaceTempView("fct_events")
    return spark.table("fct_events")


def fct_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the call fact as the view ``fct_calls``."""
    marts.fct_calls(sessionize(staged_steps(spark, data_dir))).createOrReplaceTempView("fct_calls")
    return spark.table("fct_calls")
