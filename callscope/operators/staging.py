"""Staging model: type raw events, then keep one event per (call_id, timestamp).

Dedup numbers the rows of each key by the tie-break columns (NULLs last) and
keeps the first. Spark plans ``row_number() ... = 1`` with a group limit on
both sides of the shuffle, so every task first cuts each key down to one row:
a key holding many rows (for example a run of NULL keys) never reaches one
reducer whole, and the result does not depend on input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions import parse_event_time
from callscope.schemas import DEDUP_TIEBREAK, EVENT_KEY, STAGED_COLUMNS


def enforce_schema(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Keep the six event columns; the text stays as written and the time is parsed.

    Output order: call_id, event_type, timestamp, name, company, transcript.
    Invalid time text gives NULL (or raises with ``strict``).
    """
    return raw.select(
        F.col("call_id").cast("string").alias("call_id"),
        F.col("event_type").cast("string").alias("event_type"),
        parse_event_time(F.col("timestamp").cast("string"), strict=strict).alias("timestamp"),
        F.col("name").cast("string").alias("name"),
        F.col("company").cast("string").alias("company"),
        F.col("transcript").cast("string").alias("transcript"),
    )


def dedup_events(
    typed: DataFrame,
    key: tuple[str, ...] = EVENT_KEY,
    tiebreak: tuple[str, ...] = DEDUP_TIEBREAK,
) -> DataFrame:
    """One row per key (NULL equal to NULL); the first row by ``tiebreak`` wins.

    Every payload column takes part in the order, so rows still tied are
    identical and the choice is fixed. ``rn`` is 1 on every output row.
    """
    payload = [c for c in typed.columns if c not in key]
    order_cols = [c for c in tiebreak if c in payload] + [c for c in payload if c not in tiebreak]
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    first = typed.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1)
    out = first.withColumn("rn", F.col("rn").cast("long"))
    ordered = [c for c in STAGED_COLUMNS if c in out.columns]
    rest = [c for c in out.columns if c not in ordered]
    return out.select(*ordered, *rest)


def stage_events(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Raw landing rows to typed, unique events: ``enforce_schema`` then ``dedup_events``."""
    return dedup_events(enforce_schema(raw, strict=strict))


def conflicting_duplicates(typed: DataFrame) -> DataFrame:
    """Event keys delivered with at least two different payloads.

    ``rows`` is the key's row count and ``variants`` its number of distinct
    (event_type, name, company, transcript) combinations, NULL equal to NULL.
    Two combinable aggregates: payload groups first, then keys.
    """
    per_payload = typed.groupBy(*EVENT_KEY, *DEDUP_TIEBREAK).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_payload.groupBy(*EVENT_KEY)
        .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
        .select("call_id", "timestamp", "rows", "variants")
    )
