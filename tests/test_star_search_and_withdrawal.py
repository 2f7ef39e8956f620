"""The star schema, the transcript index and withdrawn files against plain versions; all rows are made up for the tests."""

import datetime as dt
import random
from collections import Counter

import pyarrow as pa
import pytest
import regex

from callscope.operators.sessions import call_sessions
from callscope.operators.staging import stage_events
from callscope.plans import retraction, transcript_search
from callscope.plans.retraction import TABLES, land_files, withdraw_files
from callscope.plans.star_schema import publish_star_schema
from callscope.plans.transcript_search import index_transcripts, search_transcripts
from callscope.schemas import RAW_COLUMNS, SESSION_COLUMNS, STAGED_COLUMNS
from callscope.sources.tables import ensure_database

CALLS = (
    "call_id string, agent_name string, agent_company string, caller_name string, caller_company string, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, duration_seconds decimal(20,6), is_hangup boolean"
)


def plain(text):
    return (text or "").strip(" ").lower() or None


def test_star_lists_companies_and_persons_once_and_keeps_their_keys(spark, scratch):
    rng = random.Random(8)
    names, companies = ["Ann", " ann", "ANN ", "Bo", "", " ", None], ["Acme", "acme ", "ACME", "Zed", "", None]
    rows = [
        (None if i == 0 else f"c{i}", *(rng.choice(v) for _ in range(2) for v in (names, companies)), None, None, None, i % 2 == 0)
        for i in range(120)
    ]
    rows.append(("late", "Aaron", "Aardvark", "Bo", "Zed", None, None, None, None))
    ensure_database(spark, "star_test", f"{scratch}/star.db")
    first = {r.call_id: r for r in publish_star_schema(spark.createDataFrame(rows[:-1], CALLS), "star_test").collect()}
    found = publish_star_schema(spark.createDataFrame(rows, CALLS), "star_test").collect()
    assert len(found) == len(rows) and {r.call_id for r in found} == {r[0] for r in rows}
    uses = [(r[i], r[i + 1]) for r in rows for i in (1, 3)]
    spelt, called = {}, {}
    for name, company in uses:
        spelt.setdefault(plain(company), Counter())[(company or "").strip(" ")] += 1
        called.setdefault((plain(company), plain(name)), Counter())[(name or "").strip(" ")] += 1
    usual = lambda counts: min(counts, key=lambda s: (-counts[s], s))
    given, keys = {r[0]: r for r in rows}, {}
    for r in found:
        for side, i in (("agent", 1), ("caller", 3)):
            name, company = plain(given[r.call_id][i]), plain(given[r.call_id][i + 1])
            assert r[f"{side}_company"] == (company and usual(spelt[company]))
            assert r[f"{side}_name"] == (name and usual(called[company, name]))
            assert (r[f"{side}_company_key"] is None, r[f"{side}_key"] is None) == (company is None, name is None)
            keys.setdefault(("company", company), set()).add(r[f"{side}_company_key"])
            keys.setdefault(("person", company if name else None, name), set()).add(r[f"{side}_key"])
            if r.call_id in first:
                assert r[f"{side}_key"] == first[r.call_id][f"{side}_key"]
                assert r[f"{side}_company_key"] == first[r.call_id][f"{side}_company_key"]
    for kind in ("company", "person"):
        own = [k for names, k in keys.items() if names[0] == kind]
        assert all(len(k) == 1 for k in own) and len(set.union(*own)) == len(own)
    ensure_database(spark, "star_empty", f"{scratch}/empty.db")
    assert publish_star_schema(spark.createDataFrame([], CALLS), "star_empty").count() == 0


def test_phrases_are_found_from_the_index_alone(spark, scratch):
    schema = "call_id string, timestamp timestamp_ntz, transcript string, company string"
    texts = ["I was Charged, twice!", "charged\r\ntwice charged twice", "recharged twice", "twice charged", "ÉTÉ 42", "", None, "no no no"]
    rng, at = random.Random(9), [None, *(dt.datetime(2026, 3, 2, 9, 0, s) for s in range(5))]
    events = {(c, t): rng.choice(texts) for c in ["a", "b", "A", "c", None] for t in at}
    searches = ("charged twice", "Été", "no no", "42", "...", "absent")

    def expected():
        hits = {}
        for (call, when), text in events.items():
            said = regex.findall(r"[\p{L}\p{M}\p{Nd}]+", (text or "").lower())
            for s in searches:
                phrase = regex.findall(r"[\p{L}\p{M}\p{Nd}]+", s.lower())
                n = sum(said[i : i + len(phrase)] == phrase for i in range(len(said))) if phrase else 0
                if n and call is not None:
                    hits.setdefault((s, call), []).append((n, when))
        return {k: (sum(n for n, _ in v), min((t for _, t in v if t), default=None)) for k, v in hits.items()}

    def found():
        return {(r.search, r.call_id): (r.hits, r.first_said_at) for r in search_transcripts(spark, scratch, searches).collect()}

    def frame(some):
        return spark.createDataFrame([(*k, v, "x") for k, v in some.items()], schema)

    assert found() == {}
    index_transcripts(frame(events), scratch)
    assert found() == expected() and len(expected()) > 5
    changed = {k: rng.choice(texts) for k in list(events)[::3]} | {("new", at[1]): "charged twice", ("a", at[2]): None}
    events |= changed
    for _ in range(2):
        index_transcripts(frame(changed), scratch)
        assert found() == expected()


def test_words_are_sorted_where_their_events_are(spark):
    at = dt.datetime(2026, 3, 2)
    rows = [("b", at, "no yes no"), ("a", None, None), ("a", at, ""), ("c", at, "Yes, no"), ("a", at, "no")]
    events = spark.createDataFrame(rows, "call_id string, timestamp timestamp_ntz, transcript string")
    wanted = [("no", "a", 0), ("no", "b", 0), ("no", "b", 2), ("no", "c", 1), ("yes", "b", 1), ("yes", "c", 0)]
    places = transcript_search.word_places(events.coalesce(1))
    assert [(r.word, r.call_id, r.place) for r in places.collect()] == wanted
    assert "Exchange" not in places._jdf.queryExecution().executedPlan().toString()
    # Few words at once: the stretches end after the events "b" and "c".
    said = [("b", ["no", "yes", "no"]), ("c", ["yes", "no"]), ("a", ["no"])]
    batches = [pa.record_batch([[c], pa.array([at], pa.timestamp("us")), [w]], names=["call_id", "timestamp", "words"])
               for c, w in said]
    found = [(r["word"], r["call_id"]) for b in transcript_search._places(2)(batches) for r in b.to_pylist()]
    assert found == [("no", "b"), ("no", "b"), ("yes", "b"), ("no", "c"), ("yes", "c"), ("no", "a")]


@pytest.mark.parametrize("gone", [["f1", "f3"], ["f0", "f1", "f2", "f3"], ["absent"]])
def test_withdrawn_files_leave_no_trace_and_can_land_again(spark, scratch, gone):
    rng = random.Random(10)
    keys = [None, *(f"call_2026030{d}_{k}" for d in range(1, 5) for k in "ab"), "call_20260309_only-f1"]
    rows = [
        (rng.choice([None, "2026-03-02T09:00:00Z", "2026-03-02T09:00:20Z"]), key, rng.choice(["Ann", "Bo", None]),
         rng.choice(["call_initiated", "call_answered", "call_ended"]), None, "Co", "f1" if key and "only" in key else f"f{rng.randrange(4)}")
        for key in keys for _ in range(6)
    ]
    rows += [(*r[:-1], "f2") for r in rows[::5] if r[-1] == "f1" and "only" not in (r[1] or "")]
    columns = ("timestamp", "call_id", "name", "event_type", "transcript", "company", "source_file")
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))

    def check(kept):
        staged = stage_events(kept)
        wanted = [kept.select(*RAW_COLUMNS, "source_file"), staged.select(*STAGED_COLUMNS), call_sessions(staged).select(*SESSION_COLUMNS)]
        for table, want in zip(TABLES, wanted):
            got = spark.read.parquet(f"{scratch}/{table}").select(*want.columns)
            assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect())), table

    land_files(raw, scratch)
    check(raw)
    files = spark.createDataFrame([(f,) for f in gone], "source_file string")
    for _ in range(2):
        withdraw_files(files, scratch)
        check(raw.where(~raw.source_file.isin(gone)))
    if gone != ["absent"]:
        land_files(raw.where(raw.source_file.isin(gone)), scratch)
        check(raw)


def test_withdrawal_looks_for_touched_calls_in_their_partitions_only(spark, scratch, monkeypatch):
    columns = ", ".join(f"{c} string" for c in (*RAW_COLUMNS, "source_file"))
    rows = [{**dict.fromkeys(RAW_COLUMNS, "x"), "call_id": f"call_2026030{d}_a", "source_file": f"f{d}"} for d in (1, 2)]
    land_files(spark.createDataFrame(rows, columns), scratch)
    seen = []
    monkeypatch.setattr(retraction, "stage_events", lambda left: seen.append(left) or stage_events(left))
    withdraw_files(spark.createDataFrame([("f1",)], "source_file string"), scratch)
    plan = seen[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "20260301/" in plan and "20260302/" not in plan
    assert [r.call_id for r in spark.read.parquet(f"{scratch}/calls").collect()] == ["call_20260302_a"]
