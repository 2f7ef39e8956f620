"""Calls as JSON documents: publish those that arrive so, one row per call, and export staged calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions import parse_event_time
from callscope.schemas import CALL_ANSWERED, CALL_ENDED, CALL_INITIATED
from callscope.sources.tables import overwrite_table


def document_calls(documents: DataFrame) -> DataFrame:
    """One row per call key: when it was, who spoke to whom, how many events it had, and whether it ended.

    Each document is reduced by itself before those of a call meet, so neither their order nor repeats matter. Names and
    companies are the greatest values of their event type, each on its own. Documents without a key are left out.
    """

    def greatest(event_type: str, field: str) -> Column:
        return F.array_max(F.transform(F.filter("events", lambda e: e.event_type == event_type), lambda e: e[field]))

    parts = documents.where("call_id is not null").select(
        "call_id",
        parse_event_time("timestamp").alias("called_at"),
        greatest(CALL_INITIATED, "name").alias("agent_name"),
        greatest(CALL_INITIATED, "company").alias("agent_company"),
        greatest(CALL_ANSWERED, "name").alias("caller_name"),
        greatest(CALL_ANSWERED, "company").alias("caller_company"),
        F.when(F.col("events").isNull(), 0).otherwise(F.size("events")).cast("long").alias("event_count"),
        F.coalesce(F.exists("events", lambda e: e.event_type.eqNullSafe(CALL_ENDED)), F.lit(False)).alias("has_ended"),
    )
    others = [c for c in parts.columns if c not in ("call_id", "called_at")]
    return parts.groupBy("call_id").agg(F.min("called_at").alias("called_at"), *[F.max(c).alias(c) for c in others])


def build_json_call_mart(documents: DataFrame, calls_table: str, rejects_table: str) -> DataFrame:
    """Store the calls of all documents, and the documents without a call key as rejects; both replace earlier ones."""
    overwrite_table(documents.where("call_id is null"), rejects_table)
    return overwrite_table(document_calls(documents), calls_table)


def conversations(staged: DataFrame) -> DataFrame:
    """One document per call key: its earliest event time as text, and its events in order of time, those without one last.

    Fractions of a second are dropped from the text. Events without a call key are left out. A document holds its whole
    call, so all events of one call meet in one task.
    """
    said = F.struct("name", "event_type", "transcript", "company")
    event = F.struct(F.col("timestamp").isNull().alias("untimed"), F.col("timestamp").alias("at"), said.alias("said"))
    first = F.substring(F.min("timestamp").cast("string"), 1, 19)
    return staged.where("call_id is not null").groupBy("call_id").agg(
        F.concat(F.translate(first, " ", "T"), F.lit("Z")).alias("timestamp"),
        F.transform(F.sort_array(F.collect_list(event)), lambda e: e.said).alias("events"),
    ).select("timestamp", "call_id", "events")


def export_call_documents(staged: DataFrame, table: str) -> DataFrame:
    """Write every call as one JSON document, a line each, in the files of ``table``; return them as read back.

    An earlier export stays until the new one is complete, and is then replaced.
    """
    return overwrite_table(conversations(staged), table, file_format="json")
