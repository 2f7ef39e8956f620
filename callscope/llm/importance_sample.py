"""Draw the documents that look most like a target collection, by importance weights on hashed word features.

Features are hashed into buckets. A bucket gains by how much more frequent it is in the target than in the documents, and
a document's weight is the sum of its features' gains. With Gumbel noise added, the highest scores are a sample without
replacement in proportion to the weights.

Ranks come from parallel sorting by regular sampling: every partition sorts its rows, regular samples of these runs give
the splitters, rows move to their segment and are merged there, and counts of the segments before it make ranks exact.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.sources.scratch import ensure_checkpoint_dir

#: Segments of the sorted table, at most; each sorted run sends one sample for each segment to Spark's driver.
SEGMENTS = 200
#: Words whose buckets a task remembers.
REMEMBERED = 500_000

#: A-Z as a-z; whatever is not a digit, an ASCII letter or part of a longer character separates words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


class _Buckets(dict):
    """The bucket of each feature, worked out once and remembered."""

    def __init__(self, size: int):
        self.size = size

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % self.size
        return bucket


def _features(texts: pa.Array, buckets: _Buckets, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each text: its number of words, and the buckets of all runs of up to ``longest`` words."""
    for text in texts.cast(pa.binary()):
        words = (text.as_py() or b"").translate(_WORD_BYTES).split()
        n = len(words)
        features = words
        for size in range(2, longest + 1):
            features = features + [b" ".join(words[i : i + size]) for i in range(n - size + 1)]
        yield n, np.fromiter(map(buckets.__getitem__, features), np.int64, len(features))


def feature_counts(texts: DataFrame, buckets: int, longest: int = 1) -> np.ndarray:
    """How many features of all texts (the only column) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            found = [f for _, f in _features(batch.column(0), known, longest)]
            total += np.bincount(np.concatenate([np.empty(0, np.int64), *found]), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counts = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight: 1000 times the log ratio of the smoothed shares, rounded down."""
    all_documents, all_target = int(documents.sum()) + len(documents), int(target.sum()) + len(target)
    return np.array([
        math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
        for s, t in zip(documents.tolist(), target.tolist())
    ], np.int64)


def _score(gains: np.ndarray, longest: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Buckets(len(gains))
        for batch in batches:
            keys = batch.column(0).to_pylist()
            found = [(n, len(b), int(gains[b].sum())) for n, b in _features(batch.column(1), known, longest)]
            noise = []
            for key in keys:
                digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
                noise.append(math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))))
            words, features, weights = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_pydict({
                "key": batch.column(0), "words": words, "n_features": features, "weight": weights,
                "score": weights + np.array(noise, np.int64),
            })

    return run


def _segments(
    splitters: np.ndarray, score: str, key: str
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add to each row the number of splitters at or before it; splitters are (-score, key) in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in (score, key))
            rows = np.concatenate((splitters, np.stack((-scores, keys), 1)))
            order = np.lexsort((rows[:, 1], rows[:, 0]))  # stable: a splitter comes before rows equal to it
            before = np.empty(len(rows), np.int64)
            before[order] = np.cumsum(order < len(splitters))
            yield batch.append_column("segment", pa.array(before[len(splitters) :]))

    return run


def ranked(rows: DataFrame, score: str, key: str, segments: int = SEGMENTS) -> DataFrame:
    """Add ``rank``, from 1, by ``score`` (longs) from the highest, then by ``key`` (longs) from the smallest.

    Rows equal in both take their ranks in any order. Neither column may hold nulls.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    order = [F.col(score).desc(), F.col(key).asc()]
    # The id counts the rows of each partition from 0, in its upper bits it holds the partition.
    runs = rows.sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    run, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = runs.groupBy(run.alias("_run")).agg(F.count("_at").alias("_size"))
    samples = (
        runs.select(score, key, run.alias("_run"), place.alias("_place"))
        .join(F.broadcast(sizes), "_run")  # a row for each partition
        .where(F.col("_place") * segments % F.col("_size") < segments)
        .select(-F.col(score), key)
        .collect()
    )
    regular = sorted(map(tuple, samples))[:: max(1, -(-len(samples) // segments))][1:]
    splitters = np.array(regular, np.int64).reshape(-1, 2)
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in runs.drop("_at").schema)
    placed = runs.drop("_at").mapInArrow(_segments(splitters, score, key), f"{kind}, segment long")
    counts = dict(placed.groupBy("segment").count().collect())
    before = np.cumsum([0, *(counts.get(i, 0) for i in range(len(splitters)))]).tolist()
    offset = F.element_at(F.lit(before), (F.col("segment") + 1).cast("int"))
    here = F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    return placed.withColumn("rank", (offset + here).cast("long")).drop("segment")


def importance_sample(
    docs: DataFrame, target: DataFrame, percent: int = 10, buckets: int = 10_000, longest: int = 1, least_words: int = 20,
    seed: int = 2024, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words`` words, those most like the texts of ``target`` first.

    Features are runs of 1 to ``longest`` words. Returns for every document its key, ``n_features``, ``weight``, ``score`` and
    ``rank`` in the sample, null if it isn't drawn. The same seed gives the same sample.

    Null and empty texts have no features and weigh 0. Ties go to the smaller key, a null key first. Rows that share a key
    are scored and ranked each by itself. Empty tables give an empty result, or gains from the other table alone.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(*[feature_counts(texts.select(text), buckets, longest) for texts in (docs, target)])
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    scored = rows.mapInArrow(
        _score(gains, longest, seed), "key long, words long, n_features long, weight long, score long"
    ).checkpoint()
    long_enough = F.col("words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    # Short texts and null keys sort as the least values of their columns.
    order = {"_order": F.when(long_enough, F.col("score")).otherwise(-(1 << 62)), "_key": F.coalesce("key", F.lit(-(1 << 63)))}
    return ranked(scored.withColumns(order), "_order", "_key").select(
        F.col("key").alias(key), "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    )
