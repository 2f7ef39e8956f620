"""Report jobs over a data folder: cleaned calls, company reports and the dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import reports
from callscope.operators.ordering import head_rows as first_rows
from callscope.operators.quantiles import approx_percentiles, exact_percentiles
from callscope.operators.sketches import approx_distinct, frequent_items
from callscope.plans.models import cleaned_calls, sessions
from callscope.plans.storage import store
from callscope.sources.catalog import load
from callscope.sources.scratch import ensure_checkpoint_dir

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def clean_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_calls(spark, data_dir)


def filter_companies(
    spark: SparkSession, data_dir: str, selection: Sequence[str] | None = ("Halvora Freight", "Unknown")
) -> DataFrame:
    return reports.filter_companies(cleaned_calls(spark, data_dir), selection)


def call_lengths_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.call_lengths_by_company(cleaned_calls(spark, data_dir))


def call_lengths_by_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.call_lengths_by_caller(cleaned_calls(spark, data_dir))


def hangups_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hangups_by_company(cleaned_calls(spark, data_dir))


def call_counts_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.call_counts_by_company(cleaned_calls(spark, data_dir))


def call_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.call_kpis(cleaned_calls(spark, data_dir))


def distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_companies(cleaned_calls(spark, data_dir))


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company length report with a 1-based position by total length (ties by company)."""
    report = reports.call_lengths_by_company(cleaned_calls(spark, data_dir))
    return reports.positioned_report(report, "total_duration_seconds", "caller_company")


def top_companies_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_companies_by_volume(cleaned_calls(spark, data_dir), 10)


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duration_histogram(cleaned_calls(spark, data_dir))


def duration_percentiles_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = sessions(spark, data_dir).where(F.col("call_id").isNotNull())
    return exact_percentiles(calls, ["caller_company"], "duration_seconds", PERCENTILES)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = sessions(spark, data_dir).where(F.col("call_id").isNotNull())
    return approx_percentiles(calls, ["caller_company"], "duration_seconds", PERCENTILES)


def approx_distinct_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = sessions(spark, data_dir).where(F.col("caller_name").isNotNull())
    return approx_distinct(calls, ["agent_company"], ["caller_company", "caller_name"], "distinct_callers")


def approx_top_callers(spark: SparkSession, data_dir: str, min_share: float = 0.0005) -> DataFrame:
    calls = sessions(spark, data_dir).where(F.col("call_id").isNotNull() & F.col("caller_name").isNotNull())
    return frequent_items(calls, ["caller_company", "caller_name"], min_share, "calls")


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows of the duration export in file order (record_no)."""
    durations = load(spark, data_dir, "call_durations")
    return first_rows(durations.select("record_no", "call_id", "duration_seconds"), ["record_no"], 5).select(
        "rank", "call_id", "duration_seconds"
    )


@dataclass
class Dashboard:
    """Everything the company dashboard shows."""

    companies: DataFrame
    kpis: DataFrame
    lengths_by_company: DataFrame
    lengths_by_caller: DataFrame
    hangups: DataFrame
    counts: DataFrame


def build_dashboard(calls: DataFrame, selection: Sequence[str] | None) -> Dashboard:
    """Company list over all calls (taken before filtering), then KPIs and four reports over the selection."""
    companies = reports.distinct_companies(calls)
    selected = reports.filter_companies(calls, selection)
    return Dashboard(
        companies=companies,
        kpis=reports.call_kpis(selected),
        lengths_by_company=reports.call_lengths_by_company(selected),
        lengths_by_caller=reports.call_lengths_by_caller(selected),
        hangups=reports.hangups_by_company(selected),
        counts=reports.call_counts_by_company(selected),
    )


def store_dashboard(calls: DataFrame, selection: Sequence[str] | None) -> Dashboard:
    """Store all six results as tables ``dashboard_<part>`` of the job database; ``calls`` is worked out once."""
    ensure_checkpoint_dir(calls.sparkSession)
    board = build_dashboard(calls.checkpoint(eager=True), selection)
    return Dashboard(**{part.name: store(getattr(board, part.name), f"dashboard_{part.name}") for part in fields(board)})


def company_dashboard(
    spark: SparkSession, data_dir: str, selection: Sequence[str] | None = ("Halvora Freight",)
) -> DataFrame:
    """Store the whole dashboard for the selected companies and return its headline numbers."""
    return store_dashboard(cleaned_calls(spark, data_dir), selection).kpis
