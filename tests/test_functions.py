"""Column helpers and the dashboard bundle."""

from decimal import Decimal

from pyspark.sql import functions as F

from callscope.functions import (
    blank_to_null, call_key_date, coerce_boolean, coerce_numeric, fill_unknown, hangup_rate, safe_ratio,
)
from callscope.operators import reports
from callscope.plans.reporting import build_dashboard


def test_scalar_helpers(spark):
    df = spark.createDataFrame(
        [("", "12.5", None, None, 3, 0, "call_20260309_101010_1"), (" ", "abc", "true", "Ann", 1, 4, None),
         ("x", None, "false", "", 0, 2, "CALL_2026x309")],
        "s string, n string, b string, name string, a int, z int, cid string")
    rows = df.select(
        blank_to_null("s").alias("s"), coerce_numeric("n").alias("n"), coerce_boolean("b").alias("b"),
        fill_unknown("name").alias("name"), safe_ratio("a", "z").alias("r"), call_key_date("cid").alias("k"),
        hangup_rate("a", "z").alias("rate"),
    ).collect()
    assert [r.s for r in rows] == [None, " ", "x"]
    assert [r.n for r in rows] == [Decimal("12.5"), Decimal("0"), Decimal("0")]
    assert [r.b for r in rows] == [False, True, False]
    assert [r.name for r in rows] == ["Unknown", "Ann", ""]
    assert [r.r for r in rows] == [None, 0.25, 0.0]
    assert [r.rate for r in rows] == [None, 0.25, 0.0]
    assert [r.k for r in rows] == ["20260309", "other", "other"]


def test_dashboard_lists_companies_before_filtering(spark):
    calls = spark.createDataFrame(
        [("c1", "A", "Alpha", Decimal("10"), False), ("c2", "B", "Beta", Decimal("5"), True),
         ("c3", "C", "Beta", Decimal("20"), False), (None, "D", "Gamma", Decimal("0"), False)],
        "call_id string, caller_name string, caller_company string, duration_seconds decimal(20,6), "
        "is_hangup boolean")
    board = build_dashboard(calls, ["Beta"])
    assert [r.caller_company for r in board.companies.collect()] == ["Alpha", "Beta", "Gamma"]
    k = board.kpis.first()
    assert (k.total_calls, k.avg_duration, k.hangup_count) == (2, 12.5, 1)
    assert [(r.caller_company, r.total_calls) for r in board.lengths_by_company.collect()] == [("Beta", 2)]
    assert [r.caller_name for r in board.lengths_by_caller.collect()] == ["C", "B"]
    assert [(r.hangups, r.hangup_rate) for r in board.hangups.collect()] == [(1, 0.5)]
    assert [(r.call_count, r.metric) for r in board.counts.collect()] == [(2, "All calls")]
    everyone = build_dashboard(calls, None)
    assert everyone.kpis.first().total_calls == 4
    nobody = reports.call_counts_by_company(reports.filter_companies(calls, []))
    assert nobody.count() == 0 and nobody.where(F.col("call_count") > 0).count() == 0
