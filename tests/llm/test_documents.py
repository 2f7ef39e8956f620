"""Operators on document collections against brute-force versions, on small made-up texts."""

import itertools
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from callscope.llm import decontamination
from callscope.llm.decontamination import benchmark_overlaps
from callscope.llm.hilbert_shards import hilbert_index, hilbert_shards, shared_by_group
from callscope.llm.near_duplicates import near_duplicates
from callscope.llm.repeated_passages import without_repeated_passages
from callscope.llm.source_mix import emitted, mix_sources

DOCS = "doc_id long, text string, source string, bucket string, n int"  # the last two clash with names used inside


def words(rng, n, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "web", "x", 1) for i, t in texts], DOCS)


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def expected_groups(texts, percent):
    ids = [i for i, _ in texts]
    sets, group = {i: shingles(t) for i, t in texts}, {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {(i, len(sets[i]), group[i], group[i] == i) for i in ids}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [(900, None), (901, ""), (902, " \t "), (903, "One two"), (904, "one  TWO"), (905, "É two")]
    for base in range(12):
        text = words(rng, rng.choice([30, 120, 400]))
        for copy in range(5):
            changed = list(text)
            for at in rng.sample(range(len(text)), copy * len(text) // 150):
                changed[at] = "new"
            texts.append((base * 10 + copy, " ".join(changed)))
    got = {tuple(r) for r in near_duplicates(docs(spark, texts), percent=85).collect()}
    assert got == expected_groups(texts, 85)


def test_near_duplicates_split_large_groups_without_losing_links(spark, monkeypatch):
    from callscope.llm import near_duplicates as module

    monkeypatch.setattr(module, "BLOCK_ROWS", 8)
    text = words(random.Random(2), 200)
    texts = [(i, " ".join([*text[:i], "new", *text[i + 1 :]])) for i in range(60)]
    assert {r.component_id for r in near_duplicates(docs(spark, texts)).collect()} == {0}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(docs(spark, [])).count() == 0


def test_decontamination_finds_passages_with_changed_words(spark, monkeypatch):
    rng = random.Random(3)
    item, other = words(rng, 40), words(rng, 40)
    changed = list(item[5:25])
    changed[9] = "different"
    texts = [
        (1, " ".join(words(rng, 50) + item[:15] + words(rng, 50))),
        (2, " ".join(words(rng, 30) + changed)),
        (3, " ".join(words(rng, 300))),
        (4, " ".join(item[:8] + words(rng, 30))),
        (5, None), (6, ""), (7, "Short, item of just SIX words!"),
    ]
    benchmark = spark.createDataFrame(
        [("a", " ".join(item)), ("b", " ".join(other)), ("c", "short item of just six words"), ("d", None), ("e", "too short")],
        "item_id string, text string",
    )
    found = {(r.doc_id, r.item_id) for r in benchmark_overlaps(docs(spark, texts), benchmark).collect()}
    assert found == {(1, "a"), (2, "a"), (7, "c")}
    monkeypatch.setattr(decontamination, "BROADCAST_HASHES", 0)  # as for a large benchmark, whose hashes are shuffled
    assert {(r.doc_id, r.item_id) for r in benchmark_overlaps(docs(spark, texts), benchmark).collect()} == found
    assert benchmark_overlaps(docs(spark, []), benchmark).count() == 0
    assert benchmark_overlaps(docs(spark, texts), benchmark.limit(0)).count() == 0


def test_decontamination_finds_every_window_with_enough_equal_words(spark):
    rng = random.Random(8)
    item = words(rng, 40)

    def changed(at):
        return " ".join(words(rng, 9) + ["new" if k in at else w for k, w in enumerate(item)][: 12 if max(at) < 12 else 40])

    texts = [(n, changed(set(range(n, 40, n)))) for n in (4, 5)]
    texts += [(100 + i, changed(set(at))) for i, at in enumerate(itertools.combinations(range(12), 3))]
    texts += [(1000 + i, changed(set(at))) for i, at in enumerate(itertools.combinations(range(12), 4))]
    benchmark = spark.createDataFrame([("a", " ".join(item))], "item_id string, text string")
    found = {r.doc_id: (r.windows, r.first_word) for r in benchmark_overlaps(docs(spark, texts), benchmark).collect()}
    assert found.keys() == {i for i, _ in texts if i < 1000}
    for i, text in texts[:2]:
        given = text.split()
        equal = [a for a in range(len(given) - 11) if any(sum(map(str.__eq__, given[a:], item[b : b + 12])) >= 9 for b in range(29))]
        assert found[i] == (len(equal), equal[0])


def test_decontamination_reports_every_item_that_holds_a_window(spark):
    shared, own = words(random.Random(9), 20), words(random.Random(10), 20)
    benchmark = spark.createDataFrame(
        [("a", " ".join(shared)), ("b", " ".join(shared)), ("c", " ".join(own + shared)), ("d", " ".join(own))],
        "item_id string, text string",
    )
    found = benchmark_overlaps(docs(spark, [(1, " ".join(["start", *shared, "end"]))]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, "a"), (1, "b"), (1, "c")}


def test_repeated_passages_keep_their_first_place(spark):
    rng = random.Random(4)

    def sentence():
        return " ".join(words(rng, 12)) + ". "

    passage, own = sentence() + sentence() + sentence(), [sentence() for _ in range(6)]
    texts = [(1, own[0] + passage + own[1]), (2, own[2] + passage + own[3]), (3, passage), (4, own[4] + own[5]), (5, None), (6, "")]
    got = {r.doc_id: (r.text, r.removed_sentences, r.first_keys) for r in without_repeated_passages(docs(spark, texts)).collect()}
    assert got == {2: (own[2] + own[3], 3, [1]), 3: ("", 3, [1])}
    assert without_repeated_passages(docs(spark, [])).count() == 0


def test_repeated_passages_may_begin_within_a_sentence(spark):
    rng = random.Random(5)
    texts, passages = [], {}
    for i in range(0, 200, 2):
        passage = words(rng, 50, 10**9)
        for at in rng.sample(range(50), i % 4):
            passage[at] += "."
        passages[i + 1] = passage
        for k in (i, i + 1):
            texts.append((k, " ".join(words(rng, rng.randrange(1, 30), 10**9) + passage + words(rng, rng.randrange(1, 30), 10**9))))
    texts.append((500, " ".join(["again"] * 100)))
    got = {r.doc_id: r for r in without_repeated_passages(docs(spark, texts)).collect()}
    assert got.keys() == {*passages, 500}
    given = dict(texts)
    for key, passage in passages.items():
        left = got[key].text.split()
        assert len(set(passage) - set(left)) >= 20 and got[key].removed_sentences > 0 and got[key].first_keys == [key - 1]
        assert set(given[key].split()) - set(left) <= set(passage)
    assert 20 <= len(got[500].text.split()) < 100


def test_repeated_passages_are_found_whatever_their_line_breaks(spark):
    rng = random.Random(6)
    texts, passages = [], {}
    for i in range(0, 100, 2):
        passage = [w + rng.choice(["", "", "", "", "."]) for w in words(rng, 60, 10**9)]
        passages[i + 1] = set(passage)
        for k, width in ((i, 10**6), (i + 1, rng.choice([20, 40, 72]))):
            before, after = (" ".join(words(rng, 30, 10**9)) for _ in range(2))
            texts.append((k, before + ".\n" + textwrap.fill(" ".join(passage), width) + rng.choice(["\n\n", " "]) + after))
    got = {r.doc_id: r.text.split() for r in without_repeated_passages(docs(spark, texts)).collect()}
    assert got.keys() == passages.keys()
    assert all(len(passages[k] - set(left)) >= 22 for k, left in got.items())


@pytest.mark.parametrize("bits, dimensions", [(2, 3), (4, 2)])
def test_hilbert_neighbours_differ_by_one_step(spark, bits, dimensions):
    names = [f"d{i}" for i in range(dimensions)]
    cells = spark.range(1 << bits * dimensions).select(
        *[F.shiftright("id", bits * i).bitwiseAND(F.lit((1 << bits) - 1)).cast("int").alias(n) for i, n in enumerate(names)],
    )
    kept = cells.select(*names, *[F.col(n).alias(f"at_{n}") for n in names])
    rows = hilbert_index(kept, names, bits, "curve").orderBy("curve").collect()
    assert [r.curve for r in rows] == list(range(1 << bits * dimensions))
    points = np.array([[r[f"at_{n}"] for n in names] for r in rows])
    assert (np.abs(np.diff(points, axis=0)).sum(1) == 1).all()


def test_shards_are_equal_and_gapless(spark):
    rows = spark.range(1003).select(
        F.when(F.col("id") % 7 > 0, F.concat(F.lit("s"), F.col("id") % 5)).alias("source"), (F.col("id") % 100).alias("size"), "id",
        F.lit("x").alias("shard"),
    )
    found = hilbert_shards(rows, ["source", "size"], shards=8, order=["id"]).collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(8)}
    assert sorted({len(s) for s in slots.values()}) == [125, 126] and all(s == list(range(len(s))) for s in slots.values())
    assert hilbert_shards(rows.limit(0), ["source", "size"]).count() == 0


def test_only_shard_borders_part_rows_of_one_group(spark):
    rows = spark.range(1000).select(
        F.when(F.col("id") % 9 > 0, F.col("id").cast("string")).alias("key"),
        F.when(F.col("id") < 300, "hot").when(F.col("id") < 980, (F.col("id") % 40).cast("string")).alias("group"),
        F.concat(F.lit("s"), F.col("id") % 5).alias("source"),
    )
    placed = shared_by_group(rows, "group", ["source"], first_by="key")
    assert placed.count() == 1000 and placed.where("group is null").where("source <> group_source").count() == 0
    groups = placed.where("group is not null").groupBy("group").agg(F.count_distinct("group_source").alias("n"))
    assert groups.where("n <> 1").count() == 0
    found = hilbert_shards(placed, ["group_source"], shards=8, order=["group", "key"])
    parted = found.where("group is not null").groupBy("group").agg(F.min("shard").alias("a"), F.max("shard").alias("b"))
    assert parted.where("a < b").count() <= 7
    assert shared_by_group(rows.limit(0), "group", ["source"], first_by="key").count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(words(rng, rng.randrange(1, 60))), rng.choice(["a", "b", "b", "c", None]), "x", 1) for i in range(3000)]
    rows += [(5000, None, "a", "x", 1), (5001, "", None, "x", 1)]
    table = spark.createDataFrame(rows, DOCS)
    found = mix_sources(table).collect()
    assert len(found) == len(rows) and found == mix_sources(table).collect() and max(r.copies for r in found) <= 3
    total = sum(r["size"] for r in found)
    targets = {r.source: r.target for r in found}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in found if r.source == source]
        assert target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r.copies * r["size"] for r in own) - target) <= 120
    assert emitted(mix_sources(table)).count() == sum(r.copies for r in found)
    assert mix_sources(table.limit(0)).count() == 0


TOKENS = "byte_bpe_50k.json"


def test_token_files_give_back_every_id(spark, scratch):
    import os

    from tokenizers import Tokenizer

    from callscope.llm.token_files import pack_ids, read_token_files, unpack_ids, write_token_files

    rng = np.random.default_rng(6)
    for ids in (np.empty(0), np.zeros(1), rng.integers(0, 1 << 32, 1000), rng.integers(0, 50_000, 129), np.full(300, 7)):
        ids = ids.astype(np.uint32)
        assert (unpack_ids(pack_ids(ids), len(ids)) == ids).all()
    odd = ["", None, " ", "a  b", " lead", "trail ", "tab\t x", "l\n\nx y", "\u00a0 x", "<|endoftext|> x", "a <|endoftext|> b<|endoftext|>c d <|endoftext|>", "it's 1234 don't", "日本 語 é", "x" * 5000]
    texts = [(30 - i, t) for i, t in enumerate(odd)] + [(100, " ".join(words(random.Random(7), 100_000)))]
    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENS)
    write_token_files(docs(spark, texts), f"{scratch}/tokens", file)
    whole = Tokenizer.from_file(file)
    start = 0
    for row, (key, text) in zip(read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect(), sorted(texts), strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.doc_id, row.start, zlib.crc32(row.ids)) == (key, start, zlib.crc32(ids.tobytes())), text
        start += len(ids)


def test_scoring_needs_little_memory_beside_the_texts():
    import tracemalloc

    from callscope.llm.toxicity import train

    model = train(pa.array([], pa.string()), np.empty(0, np.int64), np.empty(0, bool))
    texts = pa.array(["some plain words about nothing " * 60] * 2000)
    tracemalloc.start()
    try:
        assert len(model.scores(texts)) == 2000
        assert tracemalloc.get_traced_memory()[1] < 50_000_000
    finally:
        tracemalloc.stop()


def test_toxicity_learns_words_and_scores_held_out_texts(spark):
    from callscope.llm.toxicity import score_toxicity, train

    rng = random.Random(8)
    bad = [f"insult{i}" for i in range(10)]  # made-up words that stand for toxic ones

    def text(toxic):
        return " ".join(words(rng, 40, 300) + ([rng.choice(bad)] * 2 if toxic else []) + words(rng, 10, 300))

    labels = np.array([i % 4 == 0 for i in range(800)]).astype(np.int64)
    model = train(pa.array([text(y) for y in labels]), labels, np.arange(800) % 5 == 1)
    assert len(set(model.output.tolist())) > 1  # training lowered the loss; all are equal at its start
    held = [(i, text(i % 2)) for i in range(200)] + [(1000, None), (1002, "")]
    scores = {r.doc_id: r.score for r in score_toxicity(docs(spark, held), model).collect()}
    assert sum((scores[i] >= 0.5) == (i % 2 == 1) for i in range(200)) >= 190
    assert 0 <= scores[1000] == scores[1002] < 0.5


def test_toxicity_is_learned_outside_the_driver(spark, monkeypatch):
    from callscope.llm import toxicity

    rng = random.Random(9)
    texts = [(i, " ".join(words(rng, 40, 300) + ["insult"] * (i % 4 == 0))) for i in range(200)]  # made up for the test
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in texts], "doc_id long, toxic int")
    order = [r.doc_id for r in labels.orderBy(F.xxhash64("doc_id", F.lit(7))).collect()]
    expected = toxicity.train(
        pa.array([texts[i][1] for i in order]), np.array([int(i % 4 == 0) for i in order]), np.array([i % 5 == 1 for i in order])
    )
    learn = [docs(spark, texts), labels, F.lit(True), F.col("doc_id") % 5 == 1]
    model = toxicity.train_from_tables(*learn)
    assert np.allclose(model.vectors, expected.vectors, atol=1e-4)
    assert np.allclose(model.thresholds, expected.thresholds, atol=1e-3)
    monkeypatch.setattr(toxicity, "train", lambda *_: os.getpid())
    assert toxicity.train_from_tables(*learn) != os.getpid()
