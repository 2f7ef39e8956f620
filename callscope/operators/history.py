"""Versions of call facts, as files that landed later changed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions import duration_seconds, hangup_flag
from callscope.operators.sessions import pivot_sessions
from callscope.schemas import EVENT_KEY, SESSION_COLUMNS

FACT_EVENT_COLUMNS = ("event_type", "name", "company")


def first_payloads(events: DataFrame) -> DataFrame:
    """For each event and landing date, the payload that staging prefers among those landed on that date.

    Takes typed events with their date ``landed``; transcripts play no part in call facts. ``payload`` sorts as staging orders
    the columns, NULL last.
    """
    payload = F.struct(*[x for c in FACT_EVENT_COLUMNS for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    return events.groupBy(*EVENT_KEY, "landed").agg(F.min(payload).alias("payload"))


def fact_versions(payloads: DataFrame) -> DataFrame:
    """Every version of each call's facts, from the rows of ``first_payloads``.

    An event shows its first payload by the staging order among all that had landed, so it may change from one landing date to
    a later one. Payloads valid over the same dates are reduced per call before they meet the dates on which the call
    changed; so even a call with very many events brings few rows to each date.
    """
    by_event = Window.partitionBy(*EVENT_KEY).orderBy("landed")
    best = F.min("payload").over(by_event.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    shown = (
        payloads.withColumn("payload", best)
        .withColumn("_before", F.lag("payload").over(by_event))
        .where(F.col("_before").isNull() | (F.col("_before") != F.col("payload")))
        .withColumn("_until", F.lead("landed").over(by_event))
    )
    spans = ["call_id", "landed", "_until"]
    events = shown.select(*EVENT_KEY, "landed", "_until", *[F.col(f"payload.{c}").alias(c) for c in FACT_EVENT_COLUMNS])
    parts = pivot_sessions(events, keys=spans)
    dates = parts.groupBy(F.col("call_id").alias("_call")).agg(
        F.array_union(F.collect_set("landed"), F.collect_set("_until")).alias("_dates")
    )
    valid = F.filter("_dates", lambda d: (d >= F.col("landed")) & (F.col("_until").isNull() | (d < F.col("_until"))))
    roles = [c for c in parts.columns if c not in spans]
    facts = (
        parts.join(dates, F.col("call_id").eqNullSafe(F.col("_call")))
        .withColumn("valid_from", F.explode(valid))
        .groupBy("call_id", "valid_from")
        .agg(*[F.max(c).alias(c) for c in roles])
        .withColumns({"duration_seconds": duration_seconds(), "is_hangup": hangup_flag()})
    )
    by_call = Window.partitionBy("call_id").orderBy("valid_from")
    fact = F.struct(*[c for c in SESSION_COLUMNS if c != "call_id"])
    return (
        facts.withColumn("_first", F.row_number().over(by_call) == 1)
        .withColumn("_same", fact.eqNullSafe(F.lag(fact).over(by_call)))
        .where("_first or not _same")
        .withColumn("valid_to", F.lead("valid_from").over(by_call))
        .select(*SESSION_COLUMNS, "valid_from", "valid_to")
    )
