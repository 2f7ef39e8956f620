"""Distributed operators agree with brute-force versions on invented rows, odd ones included."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from callscope.operators.activity import peak_concurrent_calls
from callscope.operators.callers import call_chains, caller_history
from callscope.operators.components import company_components
from callscope.operators.ordering import with_positions
from callscope.operators.quantiles import exact_percentiles
from callscope.operators.staging import stage_events
from callscope.plans.models import raw_table
from callscope.operators import reports
from callscope.operators.sessions import call_sessions

BASE = dt.datetime(2026, 3, 1)


def test_exact_percentiles_match_numpy(spark):
    rnd = random.Random(7)
    rows = []
    for g, n in [("big", 400), ("small", 3), (None, 10), ("one", 1)]:
        for _ in range(n):
            rows.append((g, Decimal(rnd.choice([rnd.randint(-5, 50), rnd.randint(0, 5)])) / 4))
    rows.append(("big", None))
    df = spark.createDataFrame(rows, "g string, v decimal(20,6)").repartition(5)
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9, "p99": 0.99}).collect()}
    for g in ["big", "small", None, "one"]:
        vals = np.array([float(v) for gg, v in rows if gg == g and v is not None])
        assert got[g].calls == len(vals)
        for name, p in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            assert got[g][name] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)


def _calls(spark, spec):
    return spark.createDataFrame(spec, "call_id string, caller_company string, caller_name string, "
                                       "started_at timestamp_ntz")


def test_caller_sequences_cross_time_slices(spark):
    rnd = random.Random(3)
    spec = []
    for i in range(300):
        who = rnd.choice([("Hot", "H"), ("Hot", "H"), ("Hot", "H"), ("Co", "x"), ("Co", "y")])
        spec.append((f"c{i:04d}", who[0], who[1], BASE + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 9))))
    spec.append(("tie_b", "Co", "z", BASE))
    spec.append(("tie_a", "Co", "z", BASE))
    df = _calls(spark, spec)
    got = {r.call_id: r for r in caller_history(df, bucket_seconds=600).collect()}
    chains = {r.call_id: (r.chain_id, r.chain_pos) for r in call_chains(df, bucket_seconds=600).collect()}
    by_caller = {}
    for cid, co, name, ts in spec:
        by_caller.setdefault((co, name), []).append((ts, cid))
    for calls in by_caller.values():
        calls.sort()
        chain_id, pos = None, 0
        for i, (ts, cid) in enumerate(calls):
            r = got[cid]
            assert r.call_seq == i + 1
            prev = calls[i - 1] if i else None
            assert r.prev_call_id == (prev[1] if prev else None)
            if prev is None or (ts - prev[0]).total_seconds() > 86400:
                chain_id, pos = cid, 1
            else:
                pos += 1
            assert chains[cid] == (chain_id, pos)


def test_peak_concurrency_matches_brute_force(spark):
    rnd = random.Random(5)
    spec = []
    for i in range(120):
        s = BASE + dt.timedelta(minutes=rnd.randint(0, 60 * 48))
        e = s + dt.timedelta(minutes=rnd.randint(1, 60 * 30))
        spec.append((f"c{i}", rnd.choice(["A", "B", None]), s, e))
    spec.append(("edge1", "A", BASE + dt.timedelta(hours=5), BASE + dt.timedelta(hours=6)))
    spec.append(("edge2", "A", BASE + dt.timedelta(hours=6), BASE + dt.timedelta(hours=7)))
    df = spark.createDataFrame(spec, "call_id string, agent_company string, started_at timestamp_ntz, "
                                     "ended_at timestamp_ntz")
    got = {(r.agent_company, r.call_date): r.peak_calls for r in peak_concurrent_calls(df).collect()}
    want = {}
    for _, co, s, e in spec:
        d = s.date()
        while dt.datetime.combine(d, dt.time()) < e:
            lo = max(s, dt.datetime.combine(d, dt.time()))
            hi = min(e, dt.datetime.combine(d + dt.timedelta(days=1), dt.time()))
            points = [lo] + [x for _, c2, s2, _ in spec if c2 == co for x in [s2] if lo <= x < hi]
            for p in points:
                n = sum(1 for _, c2, s2, e2 in spec if c2 == co and s2 <= p < e2)
                want[(co, d)] = max(want.get((co, d), 0), n)
            d += dt.timedelta(days=1)
    assert got == want


def test_components_match_union_find(spark):
    pairs = [("c1", "a1"), ("c2", "a1"), ("c2", "a2"), ("c3", "a3"), ("c4", None), ("a1", "c9")]
    df = spark.createDataFrame(pairs, "caller_company string, agent_company string")
    got = {(r.role, r.company): (r.component, r.size) for r in company_components(df).collect()}
    assert got[("caller", "c1")] == ("a1", 4) and got[("agent", "a2")] == ("a1", 4)
    assert got[("agent", "c9")] == ("a1", 2) and got[("caller", "a1")] == ("a1", 2)
    assert got[("caller", "c3")] == ("a3", 2) and ("caller", "c4") not in got


def test_positions_are_gap_free_in_order(spark):
    df = spark.createDataFrame([(f"k{i}", i % 7) for i in range(50)], "k string, v int").repartition(4)
    rows = with_positions(df, ["v", "k"]).collect()
    assert [r.position for r in rows] == list(range(1, 51))
    assert [(r.v, r.k) for r in rows] == sorted((r.v, r.k) for r in rows)


def test_staging_ignores_replays_order_and_partitioning(spark, sf01):
    raw = raw_table(spark, sf01)
    once = stage_events(raw)
    twice = stage_events(raw.unionByName(raw).repartition(13))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_company_totals_add_up_to_global(spark, sf01):
    clean = reports.clean_calls(call_sessions(stage_events(raw_table(spark, sf01))))
    by_company = reports.call_lengths_by_company(clean)
    tot = by_company.agg(F.sum("total_calls"), F.sum("total_duration_seconds")).first()
    k = clean.agg(F.count("call_id"), F.sum("duration_seconds")).first()
    assert tot[0] == k[0]
    assert float(tot[1]) == pytest.approx(float(k[1]))


def test_distinct_sketch_is_exact_for_small_groups_and_close_for_large(spark):
    from callscope.operators.sketches import approx_distinct

    rows = []
    for g, n in enumerate([1, 5, 37, 99, 150, 1000, 5000]):
        rows += [(f"g{g}", f"co{i % 13}", f"name{i}") for i in range(n)] + [(f"g{g}", None, "name0")]
    df = spark.createDataFrame(rows, "g string, c string, n string")
    est = {r.g: r.d for r in approx_distinct(df, ["g"], ["c", "n"], "d").collect()}
    for g, n in enumerate([1, 5, 37, 99, 150, 1000, 5000]):
        exact = n + 1
        if exact < 100:
            assert est[f"g{g}"] == exact
        else:
            assert abs(est[f"g{g}"] - exact) <= 0.05 * exact


def test_approx_percentiles_stay_within_rank_error(spark):
    from callscope.operators.quantiles import approx_percentiles

    rng = random.Random(7)
    rows = [("hot", float(rng.randint(1, 900))) for _ in range(6000)]
    rows += [("cold", float(v)) for v in (5, 5, 9, 300)] + [("cold", None), ("one", 42.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p50": 0.5, "p90": 0.9}
    got = {r.g: r for r in approx_percentiles(df, ["g"], "v", probs, accuracy=1000).collect()}
    for g in ("hot", "cold", "one"):
        vals = sorted(v for k, v in rows if k == g and v is not None)
        assert got[g].calls == len(vals)
        for name, p in probs.items():
            rank = sum(1 for v in vals if v <= got[g][name])
            assert got[g][name] in vals
            assert abs(rank - p * len(vals)) <= len(vals) / 1000 + 1


def test_frequent_items_equal_brute_force_with_a_hot_key(spark):
    from collections import Counter

    from callscope.operators.sketches import frequent_items

    keys = ["hot"] * 400 + [f"k{i % 50}" for i in range(780)] + [None] * 20
    df = spark.createDataFrame([(k,) for k in keys], "caller string")
    got = {r.caller: r.calls for r in frequent_items(df, ["caller"], 0.015).collect()}
    want = {k: n for k, n in Counter(keys).items() if n > 0.015 * len(keys)}
    assert got == want
    assert got["hot"] == 400 and got[None] == 20
