"""Dashboard reports over cleaned calls.

Every report is one ``groupBy`` with combinable aggregates, so the hot caller
company (one company may hold a large share of all calls) is pre-aggregated
in every task before the shuffle. Durations are summed as decimals and turned
into doubles only at the output; averages divide that double by the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions import coerce_boolean, coerce_numeric, fill_unknown, hangup_rate
from callscope.operators.ordering import head_rows, sort_report, with_positions
from callscope.schemas import REPORT_COLUMNS
from callscope.sources.scratch import ensure_checkpoint_dir


def clean_calls(sessions: DataFrame) -> DataFrame:
    """Five report columns; unknown callers labelled, missing durations 0, missing flags false."""
    return sessions.select(
        F.col("call_id"),
        fill_unknown("caller_name").alias("caller_name"),
        fill_unknown("caller_company").alias("caller_company"),
        coerce_numeric("duration_seconds").alias("duration_seconds"),
        coerce_boolean("is_hangup").alias("is_hangup"),
    ).select(*REPORT_COLUMNS)


def filter_companies(calls: DataFrame, selection: Sequence[str] | None = None) -> DataFrame:
    """Keep calls whose caller company is selected, compared exactly.

    ``None`` keeps every row; an empty selection keeps none.
    """
    if selection is None:
        return calls
    if len(selection) == 0:
        return calls.where(F.lit(False))
    return calls.where(F.col("caller_company").isin(list(selection)))


def _length_measures():
    total = F.sum("duration_seconds").cast("double")
    return [
        F.count("call_id").alias("total_calls"),
        (total / F.count(F.lit(1))).alias("avg_duration_seconds"),
        total.alias("total_duration_seconds"),
    ]


def call_lengths_by_company(calls: DataFrame) -> DataFrame:
    """Per caller company: calls, average and total length; largest total first."""
    report = calls.groupBy("caller_company").agg(*_length_measures())
    return sort_report(report, "total_duration_seconds", "caller_company")


def call_lengths_by_caller(calls: DataFrame) -> DataFrame:
    """Per (caller company, caller name): calls, average and total length; largest total first."""
    report = calls.groupBy("caller_company", "caller_name").agg(*_length_measures())
    return sort_report(report, "total_duration_seconds", "caller_company", "caller_name")


def hangups_by_company(calls: DataFrame) -> DataFrame:
    """Per caller company: hang-ups, calls and the unrounded hang-up rate; most hang-ups first."""
    report = calls.groupBy("caller_company").agg(
        F.count_if(F.col("is_hangup")).alias("hangups"),
        F.count("call_id").alias("total_calls"),
    ).withColumn("hangup_rate", hangup_rate("hangups", "total_calls"))
    return sort_report(report, "hangups", "caller_company")


def call_counts_by_company(calls: DataFrame, metric: str = "All calls") -> DataFrame:
    """Per caller company: the call count with a constant metric label; largest first."""
    report = calls.groupBy("caller_company").agg(F.count("call_id").alias("call_count"))
    report = report.withColumn("metric", F.lit(metric))
    return sort_report(report, "call_count", "caller_company")


def call_kpis(calls: DataFrame) -> DataFrame:
    """Exactly one row: all rows, mean length (NULL when empty) and hang-ups."""
    return calls.agg(
        F.count(F.lit(1)).alias("total_calls"),
        (F.sum("duration_seconds").cast("double") / F.count(F.lit(1))).alias("avg_duration"),
        F.count_if(F.col("is_hangup")).alias("hangup_count"),
    ).select(
        "total_calls",
        F.when(F.col("total_calls") > 0, F.col("avg_duration")).alias("avg_duration"),
        "hangup_count",
    )


def distinct_companies(calls: DataFrame) -> DataFrame:
    """Distinct caller companies, ascending in binary order."""
    return calls.select("caller_company").where(F.col("caller_company").isNotNull()).distinct().orderBy(
        "caller_company"
    )


def positioned_report(report: DataFrame, measure: str, *tiebreak: str) -> DataFrame:
    """A report ordered by ``measure`` descending with a 1-based ``position`` per row."""
    return with_positions(
        report, [F.col(measure).desc()] + [F.col(c).asc() for c in tiebreak], "position"
    )


def top_companies_by_volume(calls: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` caller companies with most calls, with their share of all non-NULL calls."""
    ensure_checkpoint_dir(calls.sparkSession)
    keyed = calls.where(F.col("call_id").isNotNull())
    # One row per company, stored once: the top-n and the total both read it.
    per_company = keyed.groupBy("caller_company").agg(F.count(F.lit(1)).alias("calls")).checkpoint(eager=True)
    total = per_company.agg(F.sum("calls")).scalar()
    top = head_rows(per_company, [F.col("calls").desc(), F.col("caller_company").asc()], n, rank="rank")
    return top.select(
        F.col("rank").cast("int").alias("rank"),
        "caller_company",
        "calls",
        (F.col("calls").cast("double") / total.cast("double")).alias("share"),
    ).orderBy("rank")


def duration_histogram(calls: DataFrame) -> DataFrame:
    """Calls per (caller company, length band) for bands with at least one call."""
    d = F.col("duration_seconds")
    band = (
        F.when(d < 0, "negative")
        .when(d == 0, "zero")
        .when(d < 15, "under_15")
        .when(d < 60, "15_to_60")
        .when(d < 300, "60_to_300")
        .when(d < 900, "300_to_900")
        .when(d < 3600, "900_to_3600")
        .otherwise("3600_plus")
    )
    return (
        calls.where(F.col("call_id").isNotNull())
        .groupBy("caller_company", band.alias("band"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )
