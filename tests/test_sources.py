"""Files, tables and incremental loads on small invented inputs."""

import datetime as dt
import json
import os

import pytest

from callscope.plans import incremental, loading
from callscope.sources import csv_files, documents, tables

HEADER = "timestamp,call_id,name,event_type,transcript,company\n"


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up transcripts with separators, quotes, a line break and outer spaces.
    rows = [("2026-03-02T10:00:00Z", "c1", "Ö’Neil", "call_initiated", '  he said "hi", then\nleft  ', "NA"),
            ("2026-03-02T10:00:01Z", "c1", "007", "call_ended", "", None)]
    df = spark.createDataFrame(rows, "timestamp string, call_id string, name string, event_type string, "
                                     "transcript string, company string")
    target = f"{scratch}/out"
    csv_files.write_csv(df.limit(1), target)
    csv_files.write_csv(df, target)
    back = sorted(csv_files.read_event_csv(spark, target).collect(), key=lambda r: r.timestamp)
    assert back[0].transcript == '  he said "hi", then\nleft  ' and back[0].company == "NA"
    assert back[0].name == "Ö’Neil" and back[1].name == "007"
    assert back[1].transcript is None and back[1].company is None
    assert len(back) == 2


def test_reordered_header_is_an_error(spark, scratch):
    write(f"{scratch}/a.csv", "call_id,timestamp,name,event_type,transcript,company\nc1,t1,n,e,x,co\n")
    with pytest.raises(Exception):
        csv_files.read_event_csv(spark, f"{scratch}/a.csv").collect()


def test_line_numbers_follow_records_not_lines(spark, scratch):
    write(f"{scratch}/a.csv", HEADER + 't1,c1,n,e,"two\nlines",co\nt2,c2,n,e,x,co\n')
    rows = csv_files.read_event_csv_in_order(spark, f"{scratch}/a.csv").collect()
    assert [(r.call_id, r.line_no) for r in rows] == [("c1", 1), ("c2", 2)]


def test_empty_zone_leaves_table_unchanged(spark, scratch):
    tables.ensure_database(spark, "t_empty_zone", f"{scratch}/db")
    name = "t_empty_zone.raw_table"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    os.makedirs(f"{scratch}/zone/empty", exist_ok=True)
    write(f"{scratch}/zone/notes.txt", "x")
    before = spark.createDataFrame([("t", "c", "n", "e", "x", "co")],
                                   "timestamp string, call_id string, name string, event_type string, "
                                   "transcript string, company string")
    tables.overwrite_table(before, name)
    report = loading.ingest_landing_zone(spark, f"{scratch}/zone", name)
    assert report.files == 0 and spark.table(name).count() == 1
    write(f"{scratch}/zone/a.csv", HEADER + "t1,c1,n,e,x,co\nt2,c2,n,e,x,co\n")
    report = loading.ingest_landing_zone(spark, f"{scratch}/zone", name)
    assert (report.files, report.rows) == (1, 2) and spark.table(name).count() == 2


def test_append_creates_then_appends(spark, scratch):
    tables.ensure_database(spark, "t_append", f"{scratch}/db")
    name = "t_append.raw"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    write(f"{scratch}/a.csv", HEADER + "t1,c1,n,e,x,co\n")
    loading.append_csv_upload(spark, f"{scratch}/a.csv", name)
    assert loading.append_csv_upload(spark, f"{scratch}/a.csv", name).count() == 2


def test_json_documents_flatten_with_positions(spark, scratch):
    # Made-up call document.
    doc = {"timestamp": "2026-03-02T10:00:00Z", "call_id": "c1", "events": [
        {"name": "A", "event_type": "call_initiated", "transcript": "hi", "company": "X"},
        {"name": "B", "event_type": "call_answered", "transcript": None, "company": "Y"},
        {"name": "B", "event_type": "agent_response", "transcript": "ok", "company": "Y"},
        {"name": "A", "event_type": "call_ended", "transcript": "bye", "company": "X"}]}
    for i, d in enumerate([doc, doc, {"timestamp": "t", "call_id": "c2", "events": []},
                           {"timestamp": "t", "call_id": "c3", "events": None}]):
        write(f"{scratch}/d{i}.json", json.dumps(d, indent=2))
    docs = documents.read_call_documents(spark, scratch)
    assert docs.count() == 4
    assert {r.call_id: r.events for r in docs.collect()}["c3"] is None
    flat = documents.flatten_call_documents(docs).orderBy("event_index").collect()
    assert [(r.call_id, r.event_index, r.event_type) for r in flat] == [
        ("c1", 0, "call_initiated"), ("c1", 1, "call_answered"), ("c1", 2, "agent_response"), ("c1", 3, "call_ended")]


def test_reload_changed_files_replaces_rewritten_file(spark, scratch):
    zone = f"{scratch}/zone"
    write(f"{zone}/a.csv", HEADER + "t1,c1,n,e,x,co\n")
    write(f"{zone}/b.csv", HEADER + "t2,c2,n,e,x,co\n")
    manifest, raw = f"{scratch}/manifest", f"{scratch}/raw"
    listing = spark.createDataFrame([("a.csv", dt.datetime(2026, 1, 1)), ("b.csv", dt.datetime(2026, 1, 1))],
                                    "path string, modified_at timestamp_ntz")
    spark.createDataFrame([], "path string, modified_at timestamp_ntz, loaded_at timestamp_ntz").write.parquet(manifest)
    first = incremental.reload_changed_files(spark, zone, listing, manifest, raw)
    assert sorted(r.call_id for r in first.collect()) == ["c1", "c2"]
    write(f"{zone}/a.csv", HEADER + "t3,c3,n,e,x,co\nt4,c4,n,e,x,co\n")
    listing2 = spark.createDataFrame([("a.csv", dt.datetime(2026, 1, 2)), ("b.csv", dt.datetime(2026, 1, 1))],
                                     "path string, modified_at timestamp_ntz")
    second = incremental.reload_changed_files(spark, zone, listing2, manifest, raw)
    assert sorted(r.call_id for r in second.collect()) == ["c3", "c4"]
    assert sorted(r.call_id for r in spark.read.parquet(raw).collect()) == ["c2", "c3", "c4"]
    again = incremental.reload_changed_files(spark, zone, listing2, manifest, raw)
    assert again.count() == 0 and spark.read.parquet(manifest).count() == 3
    write(f"{zone}/b.csv", HEADER)
    listing3 = spark.createDataFrame([("a.csv", dt.datetime(2026, 1, 2)), ("b.csv", dt.datetime(2026, 1, 3))],
                                     "path string, modified_at timestamp_ntz")
    assert incremental.reload_changed_files(spark, zone, listing3, manifest, raw).count() == 0
    assert sorted(r.call_id for r in spark.read.parquet(raw).collect()) == ["c3", "c4"]


def test_mart_build_is_rerunnable_and_can_stop_on_failed_tests(spark, scratch):
    zone = f"{scratch}/zone"
    write(f"{zone}/d1/a.csv", HEADER +
          "2026-03-02T10:00:00Z,c1,Agent,call_initiated,hi,AgentCo\n"
          "2026-03-02T10:00:05Z,c1,Bob,call_answered,hey,BobCo\n"
          "2026-03-02T10:01:00Z,c1,Bob,call_ended,bye,BobCo\n")
    # A re-sent copy of the same file must not change the facts.
    write(f"{zone}/resend/d1/a_r.csv", HEADER +
          "2026-03-02T10:00:00Z,c1,Agent,call_initiated,hi,AgentCo\n"
          "2026-03-02T10:00:05Z,c1,Bob,call_answered,hey,BobCo\n"
          "2026-03-02T10:01:00Z,c1,Bob,call_ended,bye,BobCo\n")
    tables.ensure_database(spark, "t_marts", f"{scratch}/db")
    first = loading.build_call_marts(spark, zone, "t_marts")
    calls1 = sorted(tuple(r) for r in first.fct_calls.collect())
    events1 = sorted(tuple(r) for r in first.fct_events.collect())
    assert first.load.files == 2 and first.load.rows == 6
    assert len(calls1) == 1 and len(events1) == 3
    assert first.tests.where("not passed").count() == 0
    second = loading.build_call_marts(spark, zone, "t_marts")
    assert sorted(tuple(r) for r in second.fct_calls.collect()) == calls1
    assert sorted(tuple(r) for r in second.fct_events.collect()) == events1
    write(f"{zone}/d2/b.csv", HEADER + "2026-03-03T09:00:00Z,,Agent,call_initiated,hi,AgentCo\n")
    with pytest.raises(loading.DataTestFailure):
        loading.build_call_marts(spark, zone, "t_marts", stop_on_test_failure=True)
    assert spark.table("t_marts.stg_deduplicate_raw").count() == 3
    assert sorted(tuple(r) for r in spark.table("t_marts.fct_events").collect()) == events1
    assert sorted(tuple(r) for r in spark.table("t_marts.fct_calls").collect()) == calls1


def test_line_numbers_across_many_splits(spark, scratch):
    lines = "".join(f"2024-01-01 00:00:00,c{i:05d},n,e,text {i},co\n" for i in range(1, 3001))
    write(f"{scratch}/big.csv", HEADER + lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = csv_files.read_event_csv_in_order(spark, f"{scratch}/big.csv", multi_line=False)
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.call_id, r.line_no) for r in rows] == [(f"c{i:05d}", i) for i in range(1, 3001)]


def test_daily_copy_keeps_record_order_across_part_files(spark, scratch):
    import csv

    lines = "".join(f"2024-01-01 00:00:{i % 60:02d},c{i:04d},n,e,\"line {i}\nmore\",co\n" for i in range(1, 401))
    write(f"{scratch}/day.csv", HEADER + lines)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        result = loading.daily_copy_and_head(
            spark, f"{scratch}/day.csv", f"{scratch}/head", n=5, copy_path=f"{scratch}/copy"
        )
    finally:
        spark.conf.set(key, before)
    parts = sorted(f for f in os.listdir(f"{scratch}/copy") if f.endswith(".csv"))
    assert len(parts) > 1
    copied = []
    for name in parts:
        with open(f"{scratch}/copy/{name}", newline="") as fh:
            copied.extend(r["call_id"] for r in csv.DictReader(fh))
    assert copied == [f"c{i:04d}" for i in range(1, 401)]
    assert [r.call_id for r in result.head.collect()] == [f"c{i:04d}" for i in range(1, 6)]
