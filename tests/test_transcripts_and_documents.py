"""Words by week and exported calls against plain versions; all rows are made up for the tests."""

import datetime as dt
import random

import pytest
import regex

from callscope.operators.transcripts import transcript_word_trends
from callscope.plans.document_calls import export_call_documents
from callscope.sources.tables import ensure_database

EVENTS = "call_id string, event_type string, timestamp timestamp_ntz, name string, company string, transcript string"
TEXTS = ['He said "no",\nthen left', "Größe, can't!", "café CAFÉ", "line\r\nbreak   here", "42", " ", "", "\\n {}", None, "ÉTÉ été"]


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(3)
    calls = ["a", "b", "c", "d", "e f", "E", None]
    rows = {
        (c, at): (c, rng.choice(["x", "call_initiated", None]), at, rng.choice(["Ann", None]), rng.choice(["Co", None]), rng.choice(TEXTS))
        for c in calls
        for at in [None, *(dt.datetime(2026, 3, 2, 9, 0, rng.randrange(60), rng.randrange(10**6)) for _ in range(6))]
    }
    rows["g", None] = ("g", None, None, None, None, None)
    return spark.createDataFrame(list(rows.values()), EVENTS)


def test_exported_calls_hold_all_events_in_order(spark, events, scratch):
    ensure_database(spark, "exports", f"{scratch}/exports.db")
    export_call_documents(events.limit(3), "exports.calls")
    found = export_call_documents(events, "exports.calls")
    assert found.dtypes == [
        ("timestamp", "string"), ("call_id", "string"),
        ("events", "array<struct<name:string,event_type:string,transcript:string,company:string>>"),
    ]
    expected = {}
    for r in sorted(events.collect(), key=lambda r: (r.timestamp is None, r.timestamp or dt.datetime.min)):
        if r.call_id is not None:
            first = r.timestamp and r.timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")
            expected.setdefault(r.call_id, (first, []))[1].append((r.name, r.event_type, r.transcript, r.company))
    assert {r.call_id: (r.timestamp, [tuple(e) for e in r.events]) for r in found.collect()} == expected
    assert found.count() == len(expected)
    assert export_call_documents(events.limit(0), "exports.calls").count() == 0


def test_word_trends_compare_with_the_calendar_week_before(spark, events):
    starts = {"a": dt.datetime(2026, 3, 1, 23, 59), "b": dt.datetime(2026, 3, 2), "c": dt.datetime(2026, 3, 8, 12),
              "d": dt.datetime(2026, 3, 9), "e f": dt.datetime(2026, 3, 30), "E": None, None: dt.datetime(2026, 3, 3)}
    sessions = spark.createDataFrame(list(starts.items()), "call_id string, started_at timestamp_ntz")
    said = {}
    for r in events.collect():
        if r.call_id and starts.get(r.call_id) and r.transcript is not None:
            at = starts[r.call_id].date()
            week = said.setdefault(at - dt.timedelta(days=at.weekday()), {})
            week.setdefault(r.call_id, set()).update(regex.findall(r"[\p{L}\p{M}]+", r.transcript.lower()))
    expected = {}
    for week, calls in said.items():
        before = said.get(week - dt.timedelta(days=7))
        for word in set().union(*calls.values()):
            n = sum(word in words for words in calls.values())
            prev = before and sum(word in words for words in before.values()) / len(before)
            expected[word, week] = (n, n / len(calls), prev)
    found = transcript_word_trends(events, sessions)
    assert {(r.word, r.week_start): (r.calls, r.share, r.prev_share) for r in found.collect()} == expected
    assert {p is None for *_, p in expected.values()} == {True, False} and 0 in {p for *_, p in expected.values()}
    assert transcript_word_trends(events.limit(0), sessions).count() == 0
