"""Per-file call impact and transcript sizes on small invented rows, checked by hand and by brute force."""

import random
from collections import defaultdict

from pyspark.sql import types as T

from callscope.operators.activity import calls_by_landing_file, redelivered_files
from callscope.operators.hygiene import transcript_lengths_by_company

FILE_ROWS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("call_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
])
DELIVERED = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("timestamp", "call_id", "name", "event_type", "transcript", "company")]
    + [T.StructField("record_no", T.LongType()), T.StructField("source_file", T.StringType())]
)
TEXT_ROWS = T.StructType([
    T.StructField("call_id", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("transcript", T.StringType()),
])


def test_file_opens_completes_and_only_updates(spark):
    rows = [
        ("a.csv", "c1", "call_initiated"),
        ("a.csv", "c1", "call_answered"),
        ("a.csv", "c2", "call_initiated"),
        ("a.csv", "c2", "call_ended"),
        ("a.csv", None, "call_initiated"),
        ("a.csv", None, None),
        ("b.csv", "c1", "call_ended"),
        ("b.csv", "c2", "information_provided"),
        ("b.csv", "c3", "Call_Initiated"),
        ("b.csv", "c3", None),
    ]
    out = {r["source_file"]: r.asDict() for r in calls_by_landing_file(spark.createDataFrame(rows, FILE_ROWS)).collect()}
    assert out["a.csv"] == {
        "source_file": "a.csv", "records": 6, "calls": 2, "opened": 2, "completed": 1,
        "updated_only": 0, "keyless_records": 2,
    }
    # A case variant of an event type is not the event type, as in the session model.
    assert out["b.csv"] == {
        "source_file": "b.csv", "records": 4, "calls": 3, "opened": 0, "completed": 1,
        "updated_only": 2, "keyless_records": 0,
    }


def test_file_impact_matches_brute_force(spark):
    rng = random.Random(7)
    types = ["call_initiated", "call_answered", "information_provided", "call_ended", "hold_started", None]
    # A hot file holds most of the rows.
    rows = [
        (rng.choice(["hot.csv"] * 6 + ["f1.csv", "f2.csv"]), rng.choice([None] + [f"c{i}" for i in range(40)]), rng.choice(types))
        for _ in range(3000)
    ]
    got = {r["source_file"]: tuple(r)[1:] for r in calls_by_landing_file(spark.createDataFrame(rows, FILE_ROWS).repartition(5)).collect()}
    by_file = defaultdict(lambda: defaultdict(set))
    records = defaultdict(int)
    keyless = defaultdict(int)
    for f, c, t in rows:
        records[f] += 1
        if c is None:
            keyless[f] += 1
        else:
            by_file[f][c].add(t)
    want = {}
    for f in records:
        calls = by_file[f]
        opened = sum("call_initiated" in ts for ts in calls.values())
        completed = sum("call_ended" in ts for ts in calls.values())
        only = sum("call_initiated" not in ts and "call_ended" not in ts for ts in calls.values())
        want[f] = (records[f], len(calls), opened, completed, only, keyless[f])
    assert got == want


def test_transcript_sizes_count_characters_and_unknown_company(spark):
    rows = [
        ("c1", "Ölund AB", "Hej då’"),
        ("c1", "Ölund AB", None),
        ("c2", "Ölund AB", "x" * 40_000),
        (None, "Ölund AB", "abc"),
        ("c3", None, "no company"),
    ]
    out = {r["company"]: r.asDict() for r in transcript_lengths_by_company(spark.createDataFrame(rows, TEXT_ROWS)).collect()}
    a = out["Ölund AB"]
    assert (a["events"], a["transcript_events"], a["transcript_chars"]) == (4, 3, 7 + 40_000 + 3)
    assert (a["max_event_chars"], a["calls"], a["max_call_chars"]) == (40_000, 2, 40_000)
    assert a["avg_call_chars"] == (7 + 40_000) / 2
    u = out["Unknown"]
    assert (u["events"], u["calls"], u["transcript_chars"], u["avg_call_chars"]) == (1, 1, 10, 10.0)


def test_company_without_keyed_calls_has_no_call_figures(spark):
    rows = [(None, "Solo", "hello"), (None, "Solo", None)]
    (r,) = transcript_lengths_by_company(spark.createDataFrame(rows, TEXT_ROWS)).collect()
    assert (r["events"], r["transcript_chars"], r["calls"]) == (2, 5, 0)
    assert r["max_call_chars"] is None and r["avg_call_chars"] is None


def rec(n, f, text="hi", cid="c1"):
    return ("2026-03-02T10:00:00Z", cid, "Al", "call_initiated", text, None, n, f)


def test_resent_file_is_a_full_copy_and_nulls_match(spark):
    rows = [
        rec(1, "a.csv"), rec(2, "a.csv", text=None),
        rec(1, "resend/a.csv"), rec(2, "resend/a.csv", text=None),
        # Same text at another position is another record.
        rec(1, "b.csv", text="other"), rec(3, "b.csv"),
        # Shares one record with a.csv and one with b.csv: tie, the smaller path wins.
        rec(1, "c.csv"), rec(2, "c.csv", text="other", cid="c9"), rec(3, "c.csv", cid="c1"),
    ]
    out = {r["source_file"]: tuple(r)[1:] for r in redelivered_files(spark.createDataFrame(rows, DELIVERED)).collect()}
    assert out["a.csv"] == (2, 2, None, 0, False)
    assert out["resend/a.csv"] == (2, 2, "a.csv", 2, True)
    assert out["b.csv"] == (2, 1, None, 0, False)
    assert out["c.csv"] == (3, 2, "a.csv", 1, False)


def test_redelivery_matches_brute_force_with_a_hot_record(spark):
    rng = random.Random(11)
    files = [f"f{i:02d}.csv" for i in range(12)]
    rows, seen = [], set()
    for f in files:
        # One record sits in nearly every file; the rest are drawn from a small pool.
        picks = {(0, "hot")} if rng.random() < 0.9 else set()
        picks |= {(rng.randrange(1, 30), rng.choice(["x", None])) for _ in range(rng.randrange(1, 25))}
        for n, text in picks:
            if (f, n) not in seen:
                seen.add((f, n))
                rows.append(rec(n, f, text=text))
    got = {r["source_file"]: tuple(r)[1:] for r in redelivered_files(spark.createDataFrame(rows, DELIVERED).repartition(4)).collect()}
    holders = defaultdict(set)
    for r in rows:
        holders[r[:7]].add(r[7])
    want = {}
    for f in {r[7] for r in rows}:
        mine = [r[:7] for r in rows if r[7] == f]
        shared = sum(len(holders[k]) > 1 for k in mine)
        counts = defaultdict(int)
        for k in mine:
            first = min(holders[k])
            if first != f:
                counts[first] += 1
        if counts:
            best = min(counts, key=lambda g: (-counts[g], g))
            want[f] = (len(mine), shared, best, counts[best], counts[best] == len(mine))
        else:
            want[f] = (len(mine), shared, None, 0, False)
    assert got == want
