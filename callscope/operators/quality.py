"""Data-quality checks. Each returns the violating rows (or values), never filters the models.

NULL passes every check except not-null, because a NULL predicate selects no
row. ``data_test_report`` runs the project's 22 rules with one aggregate per
relation for the row rules and adds the value-level rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions import parse_event_time
from callscope.schemas import ALLOWED_EVENT_TYPES


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (input row, checked column) where that column is NULL.

    ``column_name`` names the column; the other columns copy the row. One scan,
    no shuffle: the NULL column names of a row are exploded in place.
    """
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull(),
    )
    return df.select(F.explode(missing).alias("column_name"), *df.columns)


def check_unique(df: DataFrame, key: str, count_name: str = "n_rows") -> DataFrame:
    """Non-NULL key values occurring in more than one row, with their row counts."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def check_accepted_values(
    df: DataFrame, column: str, allowed: Sequence[str] = ALLOWED_EVENT_TYPES, count_name: str = "n_rows"
) -> DataFrame:
    """Distinct non-NULL values outside ``allowed`` (exact match), with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def check_duration_positive(calls: DataFrame) -> DataFrame:
    """Calls with a zero or negative duration."""
    return calls.where(F.col("duration_seconds") <= 0)


def check_ended_after_started(calls: DataFrame) -> DataFrame:
    """Calls that end strictly before they start."""
    return calls.where(F.col("ended_at") < F.col("started_at"))


def check_relationships(child: DataFrame, parent: DataFrame, key: str = "call_id") -> DataFrame:
    """Child rows whose non-NULL key matches no parent key (an anti-join on the key)."""
    orphans = child.where(F.col(key).isNotNull()).join(
        parent.select(key).where(F.col(key).isNotNull()), key, "left_anti"
    )
    return orphans.select(*child.columns)


def check_row_count(df: DataFrame, expected: int, label: str = "head_it") -> DataFrame:
    """One row: the row count, whether it equals ``expected`` and a failure message."""
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    passed = F.col("row_count") == F.lit(expected)
    return counted.select(
        "row_count",
        passed.alias("passed"),
        F.when(passed, F.lit("")).otherwise(
            F.concat(F.lit(f"Failed because {label} has wrong count: "), F.col("row_count").cast("string"))
        ).alias("message"),
    )


def _rule_rows(counts: DataFrame, relation: str, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Unpivot one aggregate row into (relation, check, column, failures) rows."""
    parts = ", ".join(f"'{check}', '{column}', `{field}`" for check, column, field in rules)
    return counts.selectExpr(
        f"stack({len(rules)}, {parts}) as (check, column, failures)"
    ).select(F.lit(relation).alias("relation"), "check", "column", F.col("failures").cast("long"))


RAW_REQUIRED = ("call_id", "event_type", "timestamp", "name", "company")
EVENT_FACT_REQUIRED = ("call_id", "timestamp", "event_type", "name")
CALL_FACT_REQUIRED = ("call_id", "started_at", "is_hangup")


def data_test_report(raw: DataFrame, staged: DataFrame, events: DataFrame, calls: DataFrame) -> DataFrame:
    """The 22 data tests as (relation, check, column, failures, passed), one row per rule."""
    raw_counts = raw.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in RAW_REQUIRED],
        F.count_distinct(
            F.when(~F.col("event_type").isin(list(ALLOWED_EVENT_TYPES)), F.col("event_type"))
        ).alias("bad_types"),
    )
    raw_rules = [("not_null", c, f"nn_{c}") for c in RAW_REQUIRED] + [
        ("accepted_values", "event_type", "bad_types")
    ]
    stg_counts = staged.agg(*[F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in RAW_REQUIRED])
    evt_counts = events.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in EVENT_FACT_REQUIRED]
    )
    orphans = check_relationships(events, calls).agg(F.count(F.lit(1)).alias("orphans"))
    call_counts = calls.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in CALL_FACT_REQUIRED],
        F.count_if(F.col("duration_seconds") <= 0).alias("non_positive"),
        F.count_if(F.col("ended_at") < F.col("started_at")).alias("ended_early"),
    )
    repeated = check_unique(calls, "call_id").agg(F.count(F.lit(1)).alias("repeated"))
    parts = [
        _rule_rows(raw_counts, "raw_table", raw_rules),
        _rule_rows(stg_counts, "stg_deduplicate_raw", [("not_null", c, f"nn_{c}") for c in RAW_REQUIRED]),
        _rule_rows(evt_counts, "fct_events", [("not_null", c, f"nn_{c}") for c in EVENT_FACT_REQUIRED]),
        _rule_rows(orphans, "fct_events", [("relationships", "call_id", "orphans")]),
        _rule_rows(repeated, "fct_calls", [("unique", "call_id", "repeated")]),
        _rule_rows(
            call_counts,
            "fct_calls",
            [("not_null", c, f"nn_{c}") for c in CALL_FACT_REQUIRED]
            + [
                ("assert_duration_positive", "duration_seconds", "non_positive"),
                ("assert_ended_after_started", "ended_at", "ended_early"),
            ],
        ),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)


QUARANTINE_REASONS = (
    "null_call_id", "null_event_type", "null_timestamp", "bad_timestamp", "unknown_event_type",
)


def quarantine_reason(allowed: Sequence[str] = ALLOWED_EVENT_TYPES):
    """The first failing load test of a raw row, or NULL for a loadable row."""
    return (
        F.when(F.col("call_id").isNull(), "null_call_id")
        .when(F.col("event_type").isNull(), "null_event_type")
        .when(F.col("timestamp").isNull(), "null_timestamp")
        .when(parse_event_time("timestamp").isNull(), "bad_timestamp")
        .when(~F.col("event_type").isin(list(allowed)), "unknown_event_type")
    )


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, quarantined rows with ``reason``); together they are the input."""
    tagged = raw.withColumn("reason", quarantine_reason())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()).select("reason", *raw.columns)
    return good, bad
