"""Landing-zone jobs over a data folder's listing, load log and event records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.sources import landing
from callscope.sources.catalog import call_events, load
from callscope.sources.documents import document_event_types, flatten_call_documents


def file_manifest_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.file_manifest_diff(load(spark, data_dir, "landing_files"), load(spark, data_dir, "load_manifest"))


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.ingest_stats(load(spark, data_dir, "landing_files"), call_events(spark, data_dir))


def json_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_event_types(flatten_call_documents(load(spark, data_dir, "call_documents")))
