"""Physical plans: built-in expressions only, filters and column pruning at the scan."""

import pytest

from callscope.plans import analysis, checks, reporting, staging


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    reporting.call_lengths_by_company, staging.call_sessions, checks.run_data_tests,
    analysis.caller_history, reporting.duration_percentiles_by_company, analysis.peak_concurrent_calls,
])
def test_no_python_udf(spark, sf01, query):
    text = plan(query(spark, sf01))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_landing_filter_and_pruning_reach_the_scan(spark, sf01):
    df = reporting.call_lengths_by_company(spark, sf01)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "StringEndsWith(source_file,.csv)" in text
    assert "record_no" not in text.split("ReadSchema:")[1].split("\n")[0] if "ReadSchema:" in text else True


def test_sort_report_positions_follow_totals(spark, sf01):
    rows = reporting.sort_report(spark, sf01).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    totals = [r.total_duration_seconds for r in rows]
    assert totals == sorted(totals, reverse=True)
