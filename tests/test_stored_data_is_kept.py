"""Loading jobs keep every landed file and stored row, whatever names, ages and keys look like."""

import datetime as dt
import os
import threading
import time

import pytest
from pyspark.sql import functions as F

from callscope.functions import parse_event_time
from callscope.operators.reports import call_kpis, distinct_companies
from callscope.plans import analysis, loading, staging
from callscope.plans.incremental import backfill_date_range, merge_staged_events, reload_changed_files, upsert_call_facts
from callscope.plans.loading import build_call_marts, ingest_landing_zone
from callscope.plans.models import sessions
from callscope.plans.reporting import store_dashboard
from callscope.sources import tables
from callscope.sources.csv_files import read_landing_zone

HEADER = "timestamp,call_id,name,event_type,transcript,company\n"
RAW = "timestamp string, call_id string, name string, event_type string, transcript string, company string"


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def event(spark, call_id, minute="00"):
    return spark.createDataFrame([(f"2026-03-02T10:{minute}:00Z", call_id, "Ann", "call_initiated", "hi", "Co")], RAW)


def test_merge_keeps_events_whose_key_date_has_leading_zeros(spark, scratch):
    path = f"{scratch}/staged"
    merge_staged_events(spark, event(spark, "call_00000001"), path, buckets=1)
    merge_staged_events(spark, event(spark, "call_00000001", "05"), path, buckets=1)
    merge_staged_events(spark, event(spark, "call_00000001", "05"), path, buckets=1)
    assert spark.read.parquet(path).count() == 2


def test_merge_stops_at_an_unreadable_table_and_changes_nothing(spark, scratch):
    path = f"{scratch}/staged"
    write(f"{path}/key_date=20260302/key_bucket=0/broken.parquet", "not a table, made up for this test")
    with pytest.raises(Exception):
        merge_staged_events(spark, event(spark, "call_20260302_1"), path, buckets=1)
    assert os.listdir(f"{path}/key_date=20260302/key_bucket=0") == ["broken.parquet"]


def test_failed_overwrite_leaves_the_old_table(spark, scratch):
    tables.ensure_database(spark, "kept", f"{scratch}/kept")
    tables.overwrite_table(spark.range(3), "kept.numbers")
    failing = spark.range(3).select(F.raise_error(F.lit("made up for this test")).cast("long").alias("id"))
    with pytest.raises(Exception):
        tables.overwrite_table(failing, "kept.numbers")
    assert spark.table("kept.numbers").count() == 3
    assert tables.overwrite_table(spark.range(5), "`kept`.`numbers`").count() == 5


def test_time_text_with_a_line_break_is_no_time(spark):
    texts = ["2026-03-02T10:00:00Z", "2026-03-02T10:00:00Z\n", "2026-03-02T10:00:00\r\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_event_time("t").alias("t")).collect()
    assert [r.t is None for r in rows] == [False, True, True]


def test_partitioned_writes_make_one_file_for_each_small_folder(spark, scratch):
    rows = spark.range(4000).repartition(8).withColumn("day", F.col("id") % 20)
    tables.write_partitioned(rows, f"{scratch}/days", ["day"])
    files = [f for _, _, names in os.walk(f"{scratch}/days") for f in names if f.endswith(".parquet")]
    assert len(files) == 20


@pytest.mark.parametrize("query", [
    sessions, staging.pivot_sessions, staging.call_sessions, staging.fct_calls,
    analysis.call_funnel, analysis.answer_delay_by_company, analysis.event_order_violations,
])
def test_calls_are_built_without_reading_transcripts(spark, sf01, query):
    plan = query(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "transcript" not in plan


def test_backfill_removes_calls_that_left_the_raw_data_and_no_others(spark, scratch):
    staged, calls = f"{scratch}/staged", f"{scratch}/calls"
    first, second, other = (event(spark, f"call_{key}") for key in ("20260302_1", "20260303_2", "20260401_3"))
    upsert_call_facts(spark, first.union(second).union(other), staged, calls)
    backfill_date_range(spark, first, "20260301", "20260331", staged, calls)
    for path in (staged, calls):
        assert {r.call_id for r in spark.read.parquet(path).collect()} == {"call_20260302_1", "call_20260401_3"}
    backfill_date_range(spark, first.limit(0), "20260301", "20260331", staged, calls)
    assert [r.call_id for r in spark.read.parquet(calls).collect()] == ["call_20260401_3"]
    upsert_call_facts(spark, second, staged, calls)
    assert {r.call_id for r in spark.read.parquet(calls).collect()} == {"call_20260303_2", "call_20260401_3"}


def test_calls_are_refreshed_with_one_intermediate_copy_at_most(spark, scratch, monkeypatch):
    staged, calls = f"{scratch}/staged", f"{scratch}/calls"
    batch = event(spark, "call_20260302_1").union(event(spark, "call_20260302_1"))
    made, kept = [], type(batch).checkpoint
    monkeypatch.setattr(type(batch), "checkpoint", lambda df, *a, **k: made.append(df) or kept(df, *a, **k))
    for copies in (0, 1):
        made.clear()
        upsert_call_facts(spark, batch, staged, calls)
        assert len(made) == copies
        assert [spark.read.parquet(path).count() for path in (staged, calls)] == [1, 1]


def test_first_mart_build_of_an_empty_zone_reports_no_files(spark, scratch):
    os.makedirs(f"{scratch}/zone")
    tables.ensure_database(spark, "empty_marts", f"{scratch}/db")
    built = build_call_marts(spark, f"{scratch}/zone", "empty_marts")
    assert built.load.files == 0 and built.fct_calls is None


def test_reload_takes_files_with_odd_and_long_names(spark, scratch):
    names = ["a+b.csv", "a b.csv", "50%.csv", "x[1]{2}.csv", "/".join(["d" * 100] * 4) + "/long.csv"]
    for name in names:
        write(f"{scratch}/zone/{name}", HEADER + "t,c,n,call_initiated,x,co\n")
    write(f"{scratch}/header/only.csv", HEADER)
    log = "path string, modified_at timestamp_ntz, loaded_at timestamp_ntz"
    spark.createDataFrame([], log).write.parquet(f"{scratch}/log")

    def reload(zone, files, day, buckets=2):
        listing = spark.createDataFrame([(f, dt.datetime(2026, 1, day)) for f in files], "path string, modified_at timestamp_ntz")
        return reload_changed_files(spark, zone, listing, f"{scratch}/log", f"{scratch}/raw", buckets=buckets)

    assert reload(f"{scratch}/header", ["only.csv"], 1).count() == 0
    assert {r.source_file for r in reload(f"{scratch}/zone", names, 1).collect()} == set(names)
    assert {r.source_file for r in reload(f"{scratch}/zone", names[:2], 2).collect()} == set(names[:2])
    assert sorted(r.source_file for r in spark.read.parquet(f"{scratch}/raw").collect()) == sorted(names)


def test_the_whole_dashboard_is_stored(spark):
    columns = "call_id string, caller_name string, caller_company string, duration_seconds decimal(20,6), is_hangup boolean"
    calls = spark.createDataFrame([], columns).union(spark.sql(
        "SELECT * FROM VALUES ('1', 'Ann', 'Alpha', 20, false), ('2', 'Bo', 'Beta', 5, true), ('3', 'Bo', 'Beta', 30, false)"
    ))
    board = store_dashboard(calls, ["Beta"])
    assert board.companies.collect() == distinct_companies(calls).collect()
    assert board.kpis.collect() == call_kpis(calls.where("caller_company = 'Beta'")).collect()
    for part in ("lengths_by_company", "lengths_by_caller", "hangups", "counts"):
        stored = spark.table(f"callscope.dashboard_{part}")
        assert [r.caller_company for r in stored.collect()] == ["Beta"]


def test_files_with_hidden_names_are_reported_and_stay_due(spark, scratch):
    zone, manifest, raw = f"{scratch}/zone", f"{scratch}/manifest", f"{scratch}/raw"
    paths = ["a.csv", "_b.csv", "x/.c.csv", "_d/e.csv"]
    for path in paths:
        write(f"{zone}/{path}", HEADER + f"t,{path},n,call_initiated,x,co\n")
    tables.ensure_database(spark, "hidden", f"{scratch}/db")
    report = ingest_landing_zone(spark, zone, "hidden.raw")
    assert (report.files, report.rows, sorted(report.unread)) == (1, 1, ["_b.csv", "_d", "x/.c.csv"])
    listing = spark.createDataFrame([(p, dt.datetime(2026, 3, 2)) for p in paths], "path string, modified_at timestamp_ntz")
    spark.createDataFrame([], "path string, modified_at timestamp_ntz, loaded_at timestamp_ntz").write.parquet(manifest)
    assert {r.call_id for r in reload_changed_files(spark, zone, listing, manifest, raw).collect()} == {"a.csv", "_d/e.csv"}
    assert {r.path for r in spark.read.parquet(manifest).collect()} == {"a.csv", "_d/e.csv"}


def test_load_does_not_wait_for_the_search_for_unread_files(spark, scratch, monkeypatch):
    stored = threading.Event()

    def store(*args):
        tables.overwrite_table(*args)
        stored.set()

    monkeypatch.setattr(loading, "overwrite_table", store)
    monkeypatch.setattr(loading, "unread_files", lambda *_: ["found later"] if stored.wait(60) else ["found before"])
    write(f"{scratch}/zone/a.csv", HEADER + "t,c,n,call_initiated,x,co\n")
    tables.ensure_database(spark, "walked", f"{scratch}/db")
    report = ingest_landing_zone(spark, f"{scratch}/zone", "walked.raw")
    assert (report.files, report.rows, report.unread) == (1, 1, ["found later"])
