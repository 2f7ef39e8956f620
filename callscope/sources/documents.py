"""JSON call documents: one call per document with its events in spoken order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators.staging import dedup_events
from callscope.schemas import ALLOWED_EVENT_TYPES, CALL_DOCUMENT_SCHEMA

DOCUMENT_EVENT_ORDER = ("timestamp", "name", "event_type", "transcript", "company")


def read_call_documents(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read (possibly pretty-printed) JSON call documents with a fixed schema.

    Each file holds one document (or an array of them) when ``multi_line``;
    nested events are kept as an array of structs, NULL and empty kept apart.
    """
    return (
        spark.read.schema(CALL_DOCUMENT_SCHEMA)
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .json(path)
    )


def flatten_call_documents(docs: DataFrame) -> DataFrame:
    """One row per document event with its 0-based ``event_index``.

    Documents with NULL or empty events give no rows. No event time is
    invented: ``timestamp`` is the document's text. A document delivered twice
    gives its rows once: rows sharing (call_id, event_index) collapse to the
    first by timestamp, name, event_type, transcript, company (NULL last).
    """
    exploded = docs.select(
        "timestamp", "call_id", F.posexplode("events").alias("event_index", "e")
    ).select(
        "timestamp",
        "call_id",
        F.col("e.name").alias("name"),
        F.col("e.event_type").alias("event_type"),
        F.col("e.transcript").alias("transcript"),
        F.col("e.company").alias("company"),
        F.col("event_index").cast("long").alias("event_index"),
    )
    unique = dedup_events(exploded, key=("call_id", "event_index"), tiebreak=DOCUMENT_EVENT_ORDER)
    return unique.select(
        "timestamp", "call_id", "name", "event_type", "transcript", "company", "event_index"
    )


def document_event_types(flat: DataFrame) -> DataFrame:
    """Event types found in call documents: rows, distinct calls and whether allowed."""
    return flat.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("call_id").alias("calls"),
    ).withColumn(
        "allowed", F.coalesce(F.col("event_type").isin(list(ALLOWED_EVENT_TYPES)), F.lit(False))
    )
