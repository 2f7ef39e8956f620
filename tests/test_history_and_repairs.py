"""Versioned facts, the archive, erasure, repairs and busy time against plain versions; all rows are made up for the tests."""

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from callscope.operators.activity import agent_busy_time
from callscope.operators.hygiene import key_repairs, repair_keys
from callscope.operators.sessions import call_sessions
from callscope.operators.staging import stage_events
from callscope.plans.analysis import repair_broken_calls
from callscope.plans.archive import archive_landing_zone, read_archive
from callscope.plans.document_calls import build_json_call_mart
from callscope.plans.erasure import erase_company_data
from callscope.plans.history import call_fact_history, update_call_history
from callscope.plans.models import sessions
from callscope.schemas import CALL_DOCUMENT_SCHEMA, RAW_COLUMNS, SESSION_COLUMNS
from callscope.sources import tables

RAW = ", ".join(f"{c} string" for c in RAW_COLUMNS)
DAY = dt.datetime(2026, 3, 2)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def made_up_landing(spark):
    rng = random.Random(1)
    files = [(f"f{i}.csv", DAY + dt.timedelta(days=rng.randrange(7), hours=i % 20)) for i in range(20)] + [("g.txt", DAY)]
    events = [
        (f"2026-03-01T10:0{rng.randrange(6)}:00Z" if rng.random() < 0.9 else "n/a",
         rng.choice(["call_20260301_a", "call_20260301_b", "call_20260302_c", "call_x", "", None]), rng.choice(["Ann", "Bo", "", None]),
         rng.choice(["call_initiated", "call_answered", "call_ended", None]), rng.choice(["hi", None]), rng.choice(["Co", "Di", None]),
         rng.choice(files)[0], i)
        for i in range(160)
    ]
    events += [(*e[:6], "again.csv", i) for i, e in enumerate(events) if e[6] == "f3.csv"]
    files.append(("again.csv", DAY + dt.timedelta(days=9)))
    return (
        spark.createDataFrame(events, f"{RAW}, source_file string, record_no long"),
        spark.createDataFrame(files, "path string, modified_at timestamp_ntz"),
    )


def rebuilt_history(events, listing):
    """Rebuild all facts for every landing date and keep what changed."""
    landed = {r.path: r.modified_at.date() for r in listing.collect() if r.path.endswith(".csv")}
    last, out = {}, []
    for day in sorted(set(landed.values())):
        here = events.where(F.col("source_file").isin([p for p, d in landed.items() if d <= day]))
        raw = here.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in RAW_COLUMNS])
        for fact in map(tuple, call_sessions(stage_events(raw)).collect()):
            before = last.get(fact[0])
            if before is None or before[:9] != fact:
                if before:
                    out.append((*before, day))
                last[fact[0]] = (*fact, day)
    return sorted([*out, *[(*v, None) for v in last.values()]], key=str)


def test_history_equals_a_rebuild_for_every_landing_date(spark, scratch):
    events, listing = made_up_landing(spark)
    expected = rebuilt_history(events, listing)
    assert len(expected) > 15
    late = F.col("path").isin("f1.csv", "f2.csv", "f9.csv")  # taken last, though some landed earlier than others
    update_call_history(events, listing.where(~late), scratch)
    assert rows(update_call_history(events, listing, scratch)) == expected
    assert rows(update_call_history(events, listing, scratch)) == expected
    assert update_call_history(events, listing.limit(0), f"{scratch}/none").count() == 0


def test_latest_versions_are_the_current_calls(spark, sf01):
    latest = call_fact_history(spark, sf01).where("valid_to is null").select(*SESSION_COLUMNS)
    now = sessions(spark, sf01)
    assert latest.exceptAll(now).count() == 0 and now.exceptAll(latest).count() == 0


def test_archive_restores_every_file(spark, scratch):
    zone, archive = f"{scratch}/zone", f"{scratch}/archive"
    header = ",".join(RAW_COLUMNS) + "\n"
    texts = {f"d{i % 3}/{i}.csv": "".join(f't{k},c,"n ""x"", {k}",e,"a\nb",\n' for k in range(i % 5)) for i in range(30)}
    for path, text in {**texts, "skip.CSV": "t,c,n,e,x,co\n"}.items():
        os.makedirs(os.path.dirname(f"{zone}/{path}"), exist_ok=True)
        with open(f"{zone}/{path}", "w", encoding="utf-8", newline="") as file:
            file.write(header + text)
    assert archive_landing_zone(spark, zone, archive) == 30
    expected = sorted(
        [(f"t{k}", "c", f'n "x", {k}', "e", "a\nb", None, path, k + 1) for i, path in enumerate(texts) for k in range(i % 5)], key=str
    )
    assert rows(read_archive(spark, archive)) == expected
    assert archive_landing_zone(spark, zone, archive) == 0
    with open(f"{zone}/new.csv", "w", encoding="utf-8") as file:
        file.write(header + "t,c,n,e,x,co\n")
    assert archive_landing_zone(spark, zone, archive) == 1
    assert rows(read_archive(spark, archive)) == sorted([*expected, ("t", "c", "n", "e", "x", "co", "new.csv", 1)], key=str)
    index = spark.read.parquet(f"{archive}/files")
    assert index.count() == 31 and index.where("records = 0").count() == 6 and os.path.exists(f"{zone}/d0/0.csv")
    assert sum(name.endswith(".parquet") for _, _, names in os.walk(f"{archive}/records") for name in names) < 15


def test_erasure_removes_names_and_transcripts_of_the_companys_calls(spark, scratch):
    tables.ensure_database(spark, "erasure", f"{scratch}/db")
    given = [
        ("t", "C1", "Ann", "e", "hi", " acme "), ("t", "c1 ", "Bo", "e", "hi", "Other"), ("t", "c1", "Cy", "e", "", ""),
        ("t", "c2", "Di", "e", "hi", "Other"), ("t", None, "Ed", "e", "hi", "ACME"), ("t", None, "Fo", "e", "hi", None),
        ("t", " ", "Gi", "e", "hi", None), ("t", "c3", None, "e", None, "Acme"),
    ]
    spark.createDataFrame(given, RAW).write.mode("overwrite").saveAsTable("erasure.raw")
    assert erase_company_data(spark, "erasure.raw", "Acme") == 4
    left = [list(r) for r in given]
    left[0][2] = left[0][4] = left[1][4] = left[2][2] = left[2][4] = left[4][2] = left[4][4] = None
    assert rows(spark.table("erasure.raw")) == sorted(map(tuple, left), key=str)
    assert erase_company_data(spark, "erasure.raw", "Acme") == 0
    assert [t.name for t in spark.catalog.listTables("erasure")] == ["raw"]


def test_repaired_calls_come_under_one_key(spark, sf01):
    given = [
        ("2026-03-02T10:00:00Z", "C1", "Ann", "Call_Initiated ", "x", "Co"), ("2026-03-02T10:01:00Z", " c1", "Bo", "call_ended", "x", "Co"),
        ("2026-03-02T10:01:00Z", "c1", "Bo", "call_ended", "x", "Co"), ("2026-03-02T10:01:00Z", " ", "Bo", "call_ended", "x", "Co"),
    ]
    once = repair_keys(spark.createDataFrame(given, RAW))
    assert rows(key_repairs(once)) == [(" ", None), (" c1", "c1"), ("C1", "c1")]
    calls = call_sessions(stage_events(once))
    assert {(r.call_id, r.duration_seconds) for r in calls.collect()} == {("c1", Decimal(60)), (None, None)}
    assert rows(call_sessions(stage_events(repair_keys(once)))) == rows(calls)
    found = repair_broken_calls(spark, sf01)
    split = spark.table("callscope.call_key_repairs")
    assert split.count() > 0 and found.where("raw_keys > 1").count() > 0
    assert [r.raw_keys for r in found.where("call_id is null").collect()] == [0]


def test_busy_time_equals_a_count_of_every_second(spark):
    rng = random.Random(2)
    calls = []
    for i in range(300):
        start = DAY + dt.timedelta(seconds=rng.randrange(100_000))
        end = start + dt.timedelta(seconds=rng.choice([-5, 0, 1, 100, 5000, 40_000]))
        calls.append((f"c{i}" if i % 50 else None, rng.choice(["Co", None]), rng.choice(["Ann", "Bo", None]), start, end))
    table = spark.createDataFrame(calls, "call_id string, agent_company string, agent_name string, started_at timestamp_ntz, ended_at timestamp_ntz")
    expected = {}
    for call, company, name, start, end in calls:
        if call and name and end > start:
            seconds = expected.setdefault((company, name, start.date()), [0, {}])
            seconds[0] += 1
            for s in range(int((start - DAY).total_seconds()), int((end - DAY).total_seconds())):
                seconds[1][s] = seconds[1].get(s, 0) + 1
    want = {(*k, n, len(s), sum(v > 1 for v in s.values())) for k, (n, s) in expected.items()}
    for size in (7, 3600, 10**7):
        assert {tuple(r) for r in agent_busy_time(table, size).collect()} == want


def test_calls_of_documents_ignore_order_and_repeats(spark, scratch):
    tables.ensure_database(spark, "document_calls", f"{scratch}/db")
    first = [("Ann", "call_initiated", "x", "Co"), ("Zed", "call_initiated", "x", None), None, ("Bo", "call_answered", "x", "Di")]
    given = [
        ("2026-03-02T10:00:00+02:00", "c1", first), ("2026-03-02 09:00:00", "c1", [("Cy", "call_ended", None, None)]),
        ("n/a", "c2", None), ("n/a", "c3", []), ("2026-03-02T10:00:00Z", None, first),
    ]
    documents = spark.createDataFrame(given * 2, CALL_DOCUMENT_SCHEMA)
    found = build_json_call_mart(documents, "document_calls.calls", "document_calls.rejects")
    assert rows(found) == [
        ("c1", DAY + dt.timedelta(hours=9), "Zed", "Co", "Bo", "Di", 4, True),
        ("c2", None, None, None, None, None, 0, False), ("c3", None, None, None, None, None, 0, False),
    ]
    assert spark.table("document_calls.rejects").count() == 2
