"""Key, name and text hygiene: spellings that split one call or one company, and
transcript sizes that point to truncated or oversized text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions import fill_unknown, safe_ratio


def normalized_key(column: str) -> Column:
    """Lower case, without outer spaces; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(F.col(column))), F.lit(""))


def repair_keys(raw: DataFrame) -> DataFrame:
    """Raw events with ``call_id`` and ``event_type`` normalised, and ``raw_key``: the call key as it was written."""
    return raw.withColumns({
        "raw_key": F.col("call_id"), "call_id": normalized_key("call_id"), "event_type": normalized_key("event_type")
    })


def key_repairs(repaired: DataFrame) -> DataFrame:
    """Each spelling that ``repair_keys`` changed, with its repaired key."""
    changed = F.col("raw_key").isNotNull() & ~F.col("raw_key").eqNullSafe(F.col("call_id"))
    return repaired.where(changed).select("raw_key", "call_id").distinct()


def erased(events: DataFrame, company: str) -> DataFrame:
    """Raw events without what an erasure request of ``company`` covers, and ``changed``: whether a row lost anything.

    All calls with an event of the company are affected; spellings that differ in case or outer spaces name the same company
    and the same call, and an event without a call key is a call of its own. In affected rows the transcript goes, and so does
    the name, unless the row names another company.
    """
    own = F.coalesce(normalized_key("company") == F.lower(F.trim(F.lit(company))), F.lit(False))
    affected = events.where(own).select(normalized_key("call_id").alias("_call")).where("_call is not null").distinct()
    found = events.join(affected, normalized_key("call_id") == F.col("_call"), "left").withColumn(
        "_hit", own | F.col("_call").isNotNull()
    )
    no_name = F.col("_hit") & (own | normalized_key("company").isNull())
    changed = (F.col("_hit") & F.col("transcript").isNotNull()) | (no_name & F.col("name").isNotNull())
    blanked = {"transcript": F.col("_hit"), "name": no_name}
    columns = [F.when(~blanked[c], F.col(c)).alias(c) if c in blanked else c for c in events.columns]
    return found.select(*columns, changed.alias("changed"))


def _variants(df: DataFrame, raw: str, norm_name: str, count_name: str) -> DataFrame:
    """Normalised values with at least two raw spellings; spellings reduced map-side first."""
    norm = F.lower(F.trim(F.col(raw)))
    per_spelling = df.groupBy(norm.alias(norm_name), F.col(raw)).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_spelling.groupBy(norm_name)
        .agg(F.count(F.lit(1)).alias(count_name), F.sum("_n").cast("long").alias("rows"))
        .where(F.col(count_name) >= 2)
    )


def split_call_keys(events: DataFrame) -> DataFrame:
    """Call keys that differ only by case or outer spaces, with variant and row counts."""
    keyed = events.where(F.col("call_id").isNotNull())
    return _variants(keyed, "call_id", "norm_key", "variants").select("norm_key", "variants", "rows")


def company_name_variants(events: DataFrame) -> DataFrame:
    """Company names written several ways (case, outer spaces), with spellings and row counts."""
    named = events.where(F.col("company").isNotNull() & (F.trim(F.col("company")) != ""))
    return _variants(named, "company", "norm_company", "spellings").select("norm_company", "spellings", "rows")


def transcript_lengths_by_company(events: DataFrame) -> DataFrame:
    """Transcript size per speaker company: events, calls, characters, largest event and call.

    ``events`` holds staged ``call_id``, ``company`` and ``transcript``.
    Characters are Unicode code points; a missing transcript counts 0 and a
    missing company is reported as 'Unknown'. Per-call figures leave out
    events without a call key. Sizes are summed per (company, call) first and
    then per company, so a company with a large share of the calls is
    reduced map-side.
    """
    chars = F.coalesce(F.length("transcript"), F.lit(0))
    per_call = events.groupBy(fill_unknown("company").alias("company"), "call_id").agg(
        F.count(F.lit(1)).alias("_events"),
        F.count("transcript").alias("_with_text"),
        F.sum(chars).alias("_chars"),
        F.max(chars).alias("_max_event"),
    )
    call_chars = F.when(F.col("call_id").isNotNull(), F.col("_chars"))
    totals = per_call.groupBy("company").agg(
        F.sum("_events").cast("long").alias("events"),
        F.sum("_with_text").cast("long").alias("transcript_events"),
        F.sum("_chars").cast("long").alias("transcript_chars"),
        F.max("_max_event").cast("long").alias("max_event_chars"),
        F.count("call_id").alias("calls"),
        F.max(call_chars).cast("long").alias("max_call_chars"),
        F.sum(call_chars).alias("_keyed_chars"),
    )
    return totals.select(
        "company",
        "events",
        "transcript_events",
        "transcript_chars",
        "max_event_chars",
        "calls",
        "max_call_chars",
        safe_ratio("_keyed_chars", "calls").alias("avg_call_chars"),
    )
