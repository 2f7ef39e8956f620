"""Find training documents that hold benchmark passages, even with some words replaced.

A seed is a pattern of places, of which a hash covers the words. The seeds are chosen so that, however the words allowed
to differ lie in a window, one seed fits between them somewhere. So every window that counts as equal shares a hash with
the benchmark. Hashes of documents and benchmark are joined, and each hit is verified word by word.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: So many benchmark hashes, 8 bytes each, are sent to every executor; more are joined by a shuffle.
BROADCAST_HASHES = 1_000_000


def words_of(text: Column) -> Column:
    """Lower-case runs of letters, marks and digits; none for null."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


@lru_cache
def seeds_for(span: int, changes: int) -> tuple[tuple[int, ...], ...]:
    """Patterns of places, one of which lies, at some shift, free of any ``changes`` places out of ``span``."""
    while span > 12:  # one half of a long window holds at most half of the changes
        span, changes = span // 2, changes // 2
    changes = min(changes, span - 1)
    weight = max(min(span // 2, span - changes, 5), 1)
    missed = {sum(1 << k for k in places) for places in combinations(range(span), changes)}
    patterns = {}
    for rest in combinations(range(1, span), weight - 1):
        bits = 1 | sum(1 << k for k in rest)
        shifted = [bits << k for k in range(span - max(rest, default=0))]
        patterns[(0, *rest)] = {m for m in missed if any(not m & b for b in shifted)}
    chosen = []
    while missed:
        best = max(patterns, key=lambda p: len(patterns[p] & missed))
        chosen.append(best)
        missed -= patterns[best]
    return tuple(chosen)


def _hash(first: Column, seed: int, places: tuple[int, ...]) -> Column:
    return F.xxhash64(F.lit(seed), *[F.get(F.col("_words"), first + k) for k in places])


def _at_each_word(texts: DataFrame, span: int, reach: int, keep: list[str]) -> DataFrame:
    """A row for each word ``at`` that ``reach`` words begin with, in texts of ``span`` words or more."""
    return texts.where(F.size("_words") >= span).select(
        *keep, "_words", F.explode(F.sequence(F.lit(0), F.size("_words") - reach)).alias("at")
    )


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    span: int = 12,
    least_equal: float = 0.75,
    shortest: int = 6,
) -> DataFrame:
    """Documents that share a passage with a benchmark item.

    Returns a row per document and item: the two keys, ``windows`` (places in the document where a window of
    ``span`` words agrees with the item in at least ``least_equal`` of its words) and ``first_word`` (the first
    such place). Where several items hold the same window, it counts for each of them.

    Benchmark items of fewer than ``span`` words are sought by their whole text; those under ``shortest`` words
    are left out, because they occur by chance; set it to 1 to seek all. Case and punctuation don't count. Null or
    empty texts match nothing; documents without a key are reported together under null. Other columns are ignored.
    """
    documents = docs.select(F.col(key).alias("_key"), words_of(F.col(text)).alias("_words"))
    items = benchmark.select(F.col(item).alias("_item"), words_of(F.col(item_text)).alias("_words")).where(
        F.size("_words") >= shortest
    )
    short = [r.n for r in items.select(F.size("_words").alias("n")).where(F.col("n") < span).distinct().collect()]
    found = None
    for length in [span, *sorted(short)]:
        whole = items if length == span else items.where(F.size("_words") == length)
        seeds = seeds_for(length, length - math.ceil(length * least_equal))
        shifts = [(n, places, shift) for n, places in enumerate(seeds) for shift in range(length - places[-1])]
        # One row for each different window, seed and shift, however many items repeat the window.
        windows = (
            _at_each_word(whole, length, length, ["_item"])
            .select(F.slice("_words", F.col("at") + 1, length).alias("passage"), F.explode(F.array(*[
                F.struct(_hash(F.col("at") + shift, n, places).alias("seed"), F.lit(shift).alias("shift"))
                for n, places, shift in shifts
            ])).alias("_seed"))
            .select("_seed.seed", "_seed.shift", "passage")
            .distinct()
        )
        holders = (
            _at_each_word(whole, length, length, ["_item"])
            .select("_item", F.slice("_words", F.col("at") + 1, length).alias("passage"))
            .distinct()
        )
        distinct = windows.select("seed").distinct()
        hits = _at_each_word(documents, length, min(places[-1] for places in seeds) + 1, ["_key"]).select(
            "_key", "_words", "at", F.explode(F.array(*[_hash(F.col("at"), n, p) for n, p in enumerate(seeds)])).alias("seed")
        )
        if distinct.limit(BROADCAST_HASHES + 1).count() <= BROADCAST_HASHES:
            hits = hits.join(F.broadcast(distinct), "seed", "left_semi")
        # Only the words around a seed go on, so that a shuffle never repeats a whole text for each of them.
        reach = max(shift for _, _, shift in shifts)
        start = F.greatest(F.col("at") - reach, F.lit(0))
        hits = hits.select("_key", "at", "seed", start.alias("start"), F.slice("_words", start + 1, reach + length).alias("near"))
        begin = F.col("at") - F.col("shift")
        window = F.slice("near", F.greatest(begin - F.col("start"), F.lit(0)) + 1, length)
        equal = F.size(F.filter(F.zip_with(window, "passage", lambda a, b: a == b), lambda same: same))
        verified = (
            hits.join(windows, "seed")
            .where((begin >= 0) & (F.size(window) == length) & (equal >= length * least_equal))
            .select("_key", "passage", begin.alias("at"))
            .distinct()
            .join(holders, "passage")
            .select("_key", "_item", "at")
        )
        found = verified if found is None else found.unionByName(verified)
    return (
        found.groupBy("_key", "_item")
        .agg(F.countDistinct("at").alias("windows"), F.min("at").cast("long").alias("first_word"))
        .select(F.col("_key").alias(key), F.col("_item").alias(item), "windows", "first_word")
    )
