"""Edge cases of staging, sessions and reports on small invented rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql.utils import AnalysisException

from callscope.operators import quality, reports
from callscope.operators.sessions import call_sessions
from callscope.operators.staging import enforce_schema, stage_events
from callscope.schemas import RAW_SCHEMA


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def ev(ts, cid, name, et, company, transcript=None):
    return (ts, cid, name, et, transcript, company)


def test_conflicting_duplicates_collapse_independent_of_order(spark):
    rows = [
        ev("2026-03-02T10:00:00Z", "c1", "Bo", "call_answered", "B Co", "second"),
        ev("2026-03-02T10:00:00Z", "c1", "Al", "call_answered", "A Co", "first"),
        ev("2026-03-02T10:00:00", "c1", "Zed", "information_provided", "Z Co"),
    ]
    a = stage_events(raw(spark, rows)).collect()
    b = stage_events(raw(spark, list(reversed(rows))).repartition(3)).collect()
    assert len(a) == 1 and a == b
    assert a[0]["name"] == "Al" and a[0]["rn"] == 1


def test_blank_timestamps_of_one_call_collapse_to_one_null_row(spark):
    rows = [ev(None, "c1", "A", "call_initiated", "X"), ev(None, "c1", "B", "call_ended", "Y")]
    out = stage_events(raw(spark, rows)).collect()
    assert len(out) == 1 and out[0]["timestamp"] is None and out[0]["event_type"] == "call_ended"


def test_timestamp_parsing_keeps_wall_clock_and_nulls_junk(spark):
    df = raw(spark, [ev(t, "c", "n", "call_initiated", "x") for t in
                     ["2026-03-02T10:00:00+02:00", "2026-03-02 10:00:00.123456", "junk", "2026-02-30T10:00:00", ""]])
    got = [r["timestamp"] for r in enforce_schema(df).collect()]
    assert got[0] == dt.datetime(2026, 3, 2, 10, 0)
    assert got[1] == dt.datetime(2026, 3, 2, 10, 0, 0, 123456)
    assert got[2:] == [None, None, None]


def test_strict_parsing_raises_on_junk(spark):
    df = raw(spark, [ev("junk", "c", "n", "call_initiated", "x")])
    with pytest.raises(Exception):
        enforce_schema(df, strict=True).collect()


def sessions_of(spark, rows):
    return {r["call_id"]: r for r in call_sessions(stage_events(raw(spark, rows))).collect()}


def test_role_maxima_are_independent_and_latest_start_wins(spark):
    s = sessions_of(spark, [
        ev("2026-03-02T10:00:00Z", "c1", "Agent", "call_initiated", "AgentCo"),
        ev("2026-03-02T10:00:05Z", "c1", "Agent", "call_initiated", "AgentCo"),
        ev("2026-03-02T10:00:10Z", "c1", "Ann", "call_answered", "Zeta"),
        ev("2026-03-02T10:00:11Z", "c1", "Zed", "call_answered", "Alpha"),
        ev("2026-03-02T10:01:05Z", "c1", "Zed", "call_ended", "Alpha"),
    ])
    c = s["c1"]
    assert c["started_at"] == dt.datetime(2026, 3, 2, 10, 0, 5)
    assert (c["caller_name"], c["caller_company"]) == ("Zed", "Zeta")
    assert c["duration_seconds"] == Decimal("60.000000") and c["is_hangup"] is False


def test_only_information_events_still_make_a_call(spark):
    s = sessions_of(spark, [ev("2026-03-02T10:00:00Z", "c1", "A", "information_provided", "X")])
    c = s["c1"]
    assert c["agent_name"] is None and c["started_at"] is None and c["is_hangup"] is False


@pytest.mark.parametrize("end,hangup", [("09:59:59", True), ("10:00:14.999999", True), ("10:00:15", False)])
def test_hangup_threshold(spark, end, hangup):
    s = sessions_of(spark, [
        ev("2026-03-02T10:00:00", "c1", "A", "call_initiated", "X"),
        ev(f"2026-03-02T{end}", "c1", "A", "call_ended", "X"),
    ])
    assert s["c1"]["is_hangup"] is hangup


def test_end_without_start_gives_null_flag_and_fails_not_null(spark):
    rows = [ev("2026-03-02T10:00:00", "k1", "A", "call_initiated", "X"),
            ev("2026-03-02T10:05:00", "K1", "A", "call_ended", "X")]
    calls = call_sessions(stage_events(raw(spark, rows)))
    s = {r["call_id"]: r for r in calls.collect()}
    assert s["K1"]["is_hangup"] is None and s["k1"]["is_hangup"] is False
    failed = quality.check_not_null(calls, ["started_at", "is_hangup"]).collect()
    assert sorted((r["call_id"], r["column_name"]) for r in failed) == [("K1", "is_hangup"), ("K1", "started_at")]


def test_negative_and_zero_durations_in_checks(spark):
    calls = spark.createDataFrame([
        Row(call_id="neg", started_at=dt.datetime(2026, 1, 1, 10), ended_at=dt.datetime(2026, 1, 1, 9, 59, 59),
            duration_seconds=Decimal("-1"), is_hangup=True),
        Row(call_id="zero", started_at=dt.datetime(2026, 1, 1, 10), ended_at=dt.datetime(2026, 1, 1, 10),
            duration_seconds=Decimal("0"), is_hangup=True),
        Row(call_id="null", started_at=None, ended_at=None, duration_seconds=None, is_hangup=None),
    ])
    assert sorted(r.call_id for r in quality.check_duration_positive(calls).collect()) == ["neg", "zero"]
    assert [r.call_id for r in quality.check_ended_after_started(calls).collect()] == ["neg"]


def test_open_calls_count_as_zero_in_averages_and_empty_selection(spark):
    s = call_sessions(stage_events(raw(spark, [
        ev("2026-03-02T10:00:00", "c1", "A", "call_initiated", "X"),
        ev("2026-03-02T10:00:10", "c1", "B", "call_answered", "Y"),
        ev("2026-03-02T10:01:00", "c1", "A", "call_ended", "X"),
        ev("2026-03-02T11:00:00", "c2", "A", "call_initiated", "X"),
    ])))
    clean = reports.clean_calls(s)
    k = reports.call_kpis(clean).first()
    assert (k.total_calls, k.avg_duration, k.hangup_count) == (2, 30.0, 0)
    none = reports.filter_companies(clean, [])
    k0 = reports.call_kpis(none).first()
    assert (k0.total_calls, k0.avg_duration, k0.hangup_count) == (0, None, 0)
    assert reports.call_lengths_by_company(none).count() == 0
    assert reports.filter_companies(clean, None).count() == 2
    assert {r.caller_company for r in reports.filter_companies(clean, ["Unknown"]).collect()} == {"Unknown"}


def test_row_count_check_fails_with_message(spark):
    df = spark.range(3)
    r = quality.check_row_count(df, 5).first()
    assert (r.row_count, r.passed, r.message) == (3, False, "Failed because head_it has wrong count: 3")
    assert quality.check_row_count(spark.range(5), 5).first().message == ""


def test_relationships_ignore_null_keys_and_keep_columns(spark):
    child = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "call_id string, v int")
    parent = spark.createDataFrame([("a",)], "call_id string")
    out = quality.check_relationships(child.select("v", "call_id"), parent)
    assert out.columns == ["v", "call_id"] and [tuple(r) for r in out.collect()] == [(2, "b")]
