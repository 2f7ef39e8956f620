"""Group near-duplicate documents with b-bit MinHash.

1. Each text becomes its set of word shingles, and each set 140 minima under different hash functions. Full minima
   form 28 bands of 5; of each minimum 4 low bits are packed into a signature.
2. Texts with equal sets form a class, which goes on as one.
3. Classes that share a band are compared by their signatures: equal minima are counted in the bits, corrected for
   chance. A group of similar classes gives a tree of links, not all pairs.
4. Trees joined together are clusters of possible duplicates. Within a cluster, full sets are compared and give the
   true links, again as trees; their connected components are the result.

Buckets and clusters that outgrow a block are split into parts, and each pair of parts is compared in its own group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.word_hashes import mix, shingle_hashes, text_slices, word_hashes
from callscope.operators.graph import connected_components
from callscope.sources.scratch import ensure_checkpoint_dir

BANDS, ROWS, BITS = 28, 5, 4
MINIMA = BANDS * ROWS
#: Of pairs at the threshold, about one in a million is estimated lower than this below it.
MARGIN = 0.15
#: Rows and shingles that two parts of a group hold together, about.
BLOCK_ROWS, BLOCK_SHINGLES = 1_000, 4_000_000

_SEEDS = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64))
_ODD, _FLIP = _SEEDS[:MINIMA] | np.uint64(1), _SEEDS[MINIMA:]
_WORDS = -(-MINIMA * BITS // 64)


def _minima(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of minima for each non-empty run of shingles."""
    out = np.empty((len(first), MINIMA), np.uint64)
    for k in range(MINIMA):
        out[:, k] = np.minimum.reduceat(((shingles ^ _FLIP[k]) * _ODD[k]) >> np.uint64(32), first)
    return out


def _pack(minima: np.ndarray) -> np.ndarray:
    """The low bits of the minima, side by side in 64-bit words."""
    low = np.zeros((len(minima), _WORDS * 64 // BITS), np.uint64)
    low[:, :MINIMA] = minima & np.uint64((1 << BITS) - 1)
    shifts = np.arange(0, 64, BITS, dtype=np.uint64)
    return np.bitwise_or.reduce(low.reshape(len(low), _WORDS, -1) << shifts, axis=2)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from packed signatures: the share of equal minima, less those that are equal by chance."""
    unequal = a ^ b
    for shift in (1, 2):
        unequal = unequal | (unequal >> np.uint64(shift))
    unequal = np.bitwise_count(unequal & np.uint64(0x1111111111111111)).sum(-1, dtype=np.int64)
    chance = 1 / (1 << BITS)
    return (1 - unequal / MINIMA - chance) / (1 - chance)


def _sketch(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column(1)):
                shingles, first = shingle_hashes(*word_hashes(data, offsets), width)
                sets = [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:])]
                full = np.flatnonzero(np.diff(first))
                minima = _minima(shingles, first[full]) if len(full) else np.empty((0, MINIMA), np.uint64)
                banded = np.zeros((len(full), BANDS), np.uint64)
                for r in range(ROWS):
                    banded = mix(banded * np.uint64(31) + minima[:, r::ROWS] + np.arange(BANDS, dtype=np.uint64))
                bands: list[np.ndarray | None] = [None] * len(sets)
                signatures: list[bytes | None] = [None] * len(sets)
                for i, row, packed in zip(full, banded.view(np.int64), _pack(minima)):
                    bands[i], signatures[i] = row, packed.tobytes()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0)[begin:end],
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_a": pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                    "set_b": pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                    "bands": pa.array(bands, pa.list_(pa.int64())),
                    "signature": pa.array(signatures, pa.binary()),
                })

    return run


def _tree(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that connect whatever the symmetric matrix connects."""
    unseen = np.ones(len(linked), bool)
    near: list[int] = []
    far: list[int] = []
    for root in range(len(linked)):
        if unseen[root]:
            unseen[root] = False
            front = [root]
            while front:
                u = front.pop()
                found = np.flatnonzero(linked[u] & unseen).tolist()
                unseen[found] = False
                near += [u] * len(found)
                far += found
                front += found
    return near, far


def _in_groups(
    compare: Callable[[list[bytes]], np.ndarray],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare the members of each group and give a tree of links.

    Rows are (bucket, low, high, id, payload), and those of a group follow each other. ``compare`` gets the payloads
    and returns which members are linked.
    """

    def links(ids: list[int], payloads: list[bytes]) -> tuple[list[int], list[int]]:
        near, far = _tree(compare(payloads)) if len(ids) > 1 else ([], [])
        return [ids[i] for i in near], [ids[i] for i in far]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, payloads = None, [], []
        for batch in batches:
            a: list[int] = []
            b: list[int] = []
            for *key, node, payload in zip(*(c.to_pylist() for c in batch.columns)):
                if key != group:
                    near, far = links(ids, payloads)
                    a += near
                    b += far
                    group, ids, payloads = key, [], []
                ids.append(node)
                payloads.append(payload)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
        near, far = links(ids, payloads)
        yield pa.RecordBatch.from_arrays([pa.array(near, pa.int64()), pa.array(far, pa.int64())], ["a", "b"])

    return run


def _similar_signatures(least: float) -> Callable[[list[bytes]], np.ndarray]:
    def compare(payloads: list[bytes]) -> np.ndarray:
        packed = np.frombuffer(b"".join(payloads), np.uint64).reshape(-1, _WORDS)
        return np.stack([estimated_similarity(row, packed) >= least for row in packed])

    return compare


def _similar_sets(percent: int) -> Callable[[list[bytes]], np.ndarray]:
    def compare(payloads: list[bytes]) -> np.ndarray:
        sizes = np.array([len(p) // 8 for p in payloads])
        values, place = np.unique(np.frombuffer(b"".join(payloads), np.uint64), return_inverse=True)
        member = np.repeat(np.arange(len(sizes)), sizes)
        shared = np.bincount(place, minlength=len(values)) > 1
        column = np.cumsum(shared) - 1
        used = shared[place]
        member, column = member[used], column[place[used]]
        order = np.argsort(column, kind="stable")
        member, column = member[order], column[order]
        common = np.zeros((len(sizes), len(sizes)))
        for begin in range(0, int(shared.sum()), 2048):
            a, b = np.searchsorted(column, (begin, begin + 2048))
            holds = np.zeros((len(sizes), 2048), np.float32)
            holds[member[a:b], column[a:b] - begin] = 1
            common += holds @ holds.T
        return 100 * common >= percent * (sizes[:, None] + sizes - common)

    return compare


def _split(members: DataFrame, parts: Column) -> DataFrame:
    """Add ``low`` and ``high``: a member of a group with several parts joins a group for each other part."""
    part = F.pmod(F.xxhash64("id"), F.col("_parts"))
    others = F.when(F.col("_parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1), lambda p: p != F.col("_part"))
    )
    return (
        members.withColumn("_parts", F.greatest(F.lit(1), F.ceil(parts)).cast("long"))
        .withColumn("_part", part)
        .withColumn("_other", F.explode(others))
        .withColumn("low", F.least("_part", "_other"))
        .withColumn("high", F.greatest("_part", "_other"))
    )


def _compared(groups: DataFrame, compare: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    rows = groups.select("bucket", "low", "high", "id", "payload")
    rows = rows.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "id")
    return rows.mapInArrow(_in_groups(compare), "a long, b long")


def _shingle_sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column(1)):
                shingles, first = shingle_hashes(*word_hashes(data, offsets), width)
                sets = [np.unique(shingles[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[begin:end], pa.array(sets, pa.binary())], ["id", "payload"])

    return run


def near_duplicates(
    docs: DataFrame, percent: int = 85, width: int = 5, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose word shingles agree in at least ``percent`` of all that either has.

    Returns a row per input row: the key, ``n_shingles`` (different shingles of the text), ``component_id`` (the
    smallest key that links lead to, its own included) and ``kept`` (whether that is its own).

    Words are runs without white space, A-Z as a-z. A text with fewer than ``width`` words is one shingle; a text
    without words, or null, has none and links with nothing. Rows without a key link with nothing either and are kept.
    Rows that share a key are one node. Other columns are ignored. Links are confirmed on full sets of 64-bit hashes.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = texts.mapInArrow(
        _sketch(width), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary"
    ).checkpoint()
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = (
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same_set)
        .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("signature").alias("payload"))
        .checkpoint()
    )
    banded = classes.select("id", F.explode("bands").alias("bucket"))
    # Many bands hold the same members; one of them is enough.
    buckets = (
        banded.groupBy("bucket")
        .agg(F.count("id").alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
        .where("n > 1")
        .groupBy("n", "x", "y")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "n")
    )
    candidates = banded.join(buckets, "bucket").join(classes.select("id", "payload"), "id")
    possible = _compared(
        _split(candidates, 2 * F.col("n") / BLOCK_ROWS - 1), _similar_signatures(percent / 100 - MARGIN)
    )
    clusters = connected_components(possible).select(F.col("node").alias("id"), F.col("component").alias("bucket"))
    weights = (
        clusters.join(classes.select("id", "n_shingles"), "id")
        .groupBy("bucket")
        .agg(F.greatest(F.count("id") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    )
    sets = (
        texts.withColumnRenamed("doc_id", "id")
        .join(clusters.select("id"), "id", "left_semi")
        .mapInArrow(_shingle_sets(width), "id long, payload binary")
    )
    members = sets.join(clusters.join(weights, "bucket"), "id")
    true_links = _compared(_split(members, 2 * F.col("blocks") - 1), _similar_sets(percent))
    components = connected_components(true_links).select(F.col("node").alias("id"), "component")
    grouped = classes.select(*same_set, "id").join(components, "id", "left").select(
        *same_set, F.coalesce("component", "id").alias("component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        sketches.select("doc_id", *same_set)
        .join(grouped, same_set, "left")
        .select(
            F.col("doc_id").alias(key), "n_shingles", component.alias("component_id"),
            F.col("doc_id").eqNullSafe(component).alias("kept"),
        )
    )
