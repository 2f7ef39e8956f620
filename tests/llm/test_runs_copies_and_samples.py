"""Periodic runs, copies of earlier documents and importance samples against brute-force versions, on made-up texts."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from callscope.llm import earlier_copies, queries
from callscope.llm.earlier_copies import common_prefix_intervals, without_earlier_copies
from callscope.llm.importance_sample import importance_sample, ranked
from callscope.llm.periodic_runs import collapse_periodic_runs, periodic_runs

DOCS = "doc_id long, text string, key string, runs int, score string"  # the last three clash with names used inside


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, "x") for i, t in texts], DOCS)


def expected_runs(words, shortest=6, repeats=4):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(shortest, repeats * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 50])
def test_periodic_runs_equal_brute_force(letters):
    rng = random.Random(letters)
    for _ in range(400):
        words = []
        while len(words) < rng.randrange(1, 90):
            unit = [rng.randrange(letters) for _ in range(rng.choice([1, 1, 2, 3, 5, 7, 8, 9, 16, 17]))]
            words += (unit * rng.randrange(1, 7))[: rng.randrange(1, 80)]
        assert periodic_runs(np.array(words)) == expected_runs(words), words
        assert periodic_runs(np.array(words), 3, 3) == expected_runs(words, 3, 3), words


def test_periodic_runs_of_one_word_a_million_times():
    assert periodic_runs(np.zeros(1_000_000, np.int64)) == [(0, 1_000_000, 1)]


def test_runs_are_collapsed_to_their_first_period(spark):
    texts = [(1, "a  b c a b c a b c\na b c a d"), (2, "x X x X x X x X"), (3, None), (4, " \t"), (5, "no no no no no"), (1, "é " * 9), (None, "e")]
    found = {(r.doc_id, r.text): [tuple(x) for x in r.runs] for r in collapse_periodic_runs(docs(spark, texts)).collect()}
    assert found == {
        (1, "a b c d"): [(0, 13, 3)], (2, "x X"): [(0, 8, 2)], (3, ""): [], (4, ""): [], (5, "no no no no no"): [], (1, "é"): [(0, 9, 1)],
        (None, "e"): [],
    }
    assert collapse_periodic_runs(docs(spark, [])).count() == 0
    told = {r.collapsed_sha256: r for r in queries.described_runs(docs(spark, texts)).collect()}
    row = told[hashlib.sha256(b"a b c d").hexdigest()]
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (1, 0, 13, 3, 4333)
    assert row.runs_sha256 == hashlib.sha256(b"0,13,3\n").hexdigest()
    row = told[hashlib.sha256(b"").hexdigest()]
    assert (row.n_runs, row.start, row.exponent_milli, row.runs_sha256) == (0, None, None, hashlib.sha256(b"").hexdigest())


def expected_rest(texts, length):
    raw = [(-(1 << 63) if i is None else i, (t or "").encode()) for i, t in texts]
    first = {}
    for key, text in raw:
        for at in range(len(text) - length + 1):
            part = text[at : at + length]
            first[part] = min(first.get(part, key), key)
    out = []
    for (key, text), (given, _) in zip(raw, texts):
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < key:
                gone[at : at + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((given is None, given, kept, int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum())))
    return sorted(out, key=str)


def _repeats_in_parts_are_the_same(monkeypatch):
    rng = np.random.default_rng(1)
    data, offsets, keys = rng.integers(0, 2, 4000).astype(np.uint8), np.arange(0, 4001, 40), rng.integers(0, 60, 100)
    whole = set(zip(*earlier_copies._repeats(data, offsets, keys, 12)))
    with monkeypatch.context() as few:
        few.setattr(earlier_copies, "SUFFIXES", 100)
        return whole and whole == set(zip(*earlier_copies._repeats(data, offsets, keys, 12)))


@pytest.mark.parametrize("length, block", [(50, 50_000), (20, 50_000), (50, 3)])
def test_earlier_copies_equal_brute_force(spark, monkeypatch, length, block):
    monkeypatch.setattr(earlier_copies, "BLOCK_TEXTS", block)
    assert _repeats_in_parts_are_the_same(monkeypatch)
    rng = random.Random(length + block)
    letters = "abcdefghij é日"
    passages = ["".join(rng.choices(letters, k=rng.randrange(length - 8, 3 * length))) for _ in range(12)]
    texts = []
    for i in range(150):
        text = ""
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            if rng.random() < 0.5:
                at = rng.randrange(len(passage))
                passage = passage[:at] + rng.choice("XYZ") + passage[at + 1 :]
            text += "".join(rng.choices(letters, k=rng.randrange(30))) + passage[rng.randrange(9) :]
        texts.append((rng.randrange(120), text))
    texts += [(200, None), (201, ""), (202, "a" * 300), (203, "ba" + "a" * 70), (204, "ab" * 80), (205, "b" + "ab" * 40), (None, passages[0])]
    texts += [(300 + i, passages[1] + "same end") for i in range(20)]
    found = without_earlier_copies(docs(spark, texts), length).collect()
    got = sorted(((r.doc_id is None, r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in found), key=str)
    assert got == expected_rest(texts, length)


def test_cores_are_counted_by_short_hashes_and_compared_by_whole_ones(spark, monkeypatch):
    rng = random.Random(4)
    texts = [(i, "".join(rng.choices("abcdef", k=300))) for i in range(40)]
    texts += [(100 + i, text[i : i + 120] + text[200:]) for i, text in texts]
    batch = pa.RecordBatch.from_pydict({"key": [i for i, _ in texts], "text": [t for _, t in texts]})
    (cores,) = earlier_copies._cores(50)(iter([batch, batch]))
    counted = cores.column("core").to_numpy().view(np.uint64)
    assert len(set(counted.tolist())) == len(counted) > 500 and not (counted << np.uint64(40)).any()
    monkeypatch.setattr(earlier_copies, "COUNTED", np.uint64(0xFC << 56))  # most cores share theirs with others
    found = without_earlier_copies(docs(spark, texts)).collect()
    got = sorted(((r.doc_id is None, r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in found), key=str)
    assert got == expected_rest(texts, 50)


def test_earlier_copies_of_nothing(spark):
    assert without_earlier_copies(docs(spark, [])).count() == 0
    assert [bytes(r.kept) for r in without_earlier_copies(docs(spark, [(1, "short")])).collect()] == [b"short"]


def test_intervals_hold_all_places_with_a_common_prefix():
    rng = random.Random(3)
    text = "".join(rng.choices("ab", k=200))
    order = sorted(range(200), key=lambda i: text[i:])

    def common(a, b):
        return next((k for k, (x, y) in enumerate(zip(text[a:], text[b:])) if x != y), 200 - max(a, b))

    found = list(common_prefix_intervals(np.array([0, *map(common, order, order[1:])])))
    assert len(found) == len(set(found))
    for depth, first, last in found:
        start = text[order[first] :][:depth]
        assert sorted(order[first : last + 1]) == [i for i in range(200) if text.startswith(start, i)]
    wanted = {text[a : a + common(a, b)] for a in range(200) for b in range(a)} - {""}
    assert {text[order[first] :][:depth] for depth, first, _ in found} == wanted


def expected_sample(texts, target):
    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]

    counts = [np.bincount([b for t in side for b in features(t)] + [0], minlength=10_000) for side in ([t for _, t in texts], target)]
    counts = [c - (np.arange(10_000) == 0) for c in counts]
    (s, t), (all_s, all_t) = counts, [int(c.sum()) for c in counts]
    rows = []
    for key, text in texts:
        own = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in own)
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        rows.append([key, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    best = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    for i, row in enumerate(best[: 10 * len(best) // 100]):
        row[4] = i + 1
    return sorted(map(tuple, rows))


def test_importance_sample_equals_brute_force(spark):
    rng = random.Random(9)
    texts = [(i, " ".join(rng.choices(["Alpha", "beta-gamma", "été", "x1", "o'clock", "w%d" % rng.randrange(99)], k=rng.randrange(60)))) for i in range(700)]
    texts += [(1000, None), (1001, ""), (1002, "?! .")]
    target = ["alpha beta x1 alpha", None, "w7 w8 alpha"]
    found = importance_sample(docs(spark, texts), spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, found.collect())) == expected_sample(texts, target)
    assert importance_sample(docs(spark, []), docs(spark, texts)).count() == 0
    odd = importance_sample(docs(spark, [(None, "a " * 30)] * 10 + [(1, "a " * 30)] * 10), docs(spark, []), percent=50)
    assert sorted(r["rank"] for r in odd.collect() if r["rank"]) == list(range(1, 11))


def test_ranks_are_exact_with_ties(spark):
    rng = random.Random(10)
    rows = [(rng.randrange(5), i, "x") for i in range(5000)]
    table = spark.createDataFrame(rows, "score long, id long, segment string").repartition(7)
    got = {r.id: r["rank"] for r in ranked(table.withColumnRenamed("segment", "kept"), "score", "id", segments=13).collect()}
    assert got == {r[1]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])))}
