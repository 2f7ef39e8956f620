"""Exact top-k search by inner product over sparse integer vectors.

Candidates lie in blocks, each with a posting list for every dimension. A query adds its weight times the postings of
its non-zero dimensions into a dense array of scores, one slot for each candidate of the block; the best of it are
selected by partition, and the blocks' lists are merged. Every query meets every block, so nothing is missed.

A task holds one block at a time and lets the queries stream past it. So candidates are shuffled once, and queries once
for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A block of candidates with 64 dimensions takes about 100 MB in its task.
CANDIDATES_PER_BLOCK = 100_000
QUERIES_AT_ONCE = 500


def _unpack(keys: np.ndarray, values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys in ascending order, and row, dimension and weight of all non-zero components."""
    order = np.argsort(keys, kind="stable")
    values = values.take(pa.array(order))
    sizes = values.value_lengths().to_numpy(zero_copy_only=False)
    flat = values.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    dimension = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    used = flat != 0
    return keys[order], row[used], dimension[used], flat[used]


class _Postings:
    """The candidates of one block, by dimension."""

    def __init__(self, rows: list[pa.RecordBatch]) -> None:
        table = pa.Table.from_batches(rows).combine_chunks()
        values = table["values"].chunk(0)
        self.keys, row, dimension, weight = _unpack(table["key"].to_numpy(), values)
        by_dimension = np.argsort(dimension, kind="stable")
        self.starts = np.searchsorted(dimension[by_dimension], np.arange(dimension.max(initial=-1) + 2))
        self.row, self.weight = row[by_dimension], weight[by_dimension]

    def best(self, own: int, dimensions: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and scores of the ``k`` best candidates with another key than ``own``; among equals the smaller keys."""
        scores = np.zeros(len(self.keys), np.int64)
        for d, w in zip(dimensions, weights):
            if d < len(self.starts) - 1:
                posting = slice(self.starts[d], self.starts[d + 1])
                scores[self.row[posting]] += w * self.weight[posting]
        best = np.flatnonzero(self.keys != own)
        if len(best) > k:
            kept = scores[best]
            least = np.partition(kept, len(kept) - k)[len(kept) - k]
            above = best[kept > least]
            best = np.concatenate((above, best[kept == least][: k - len(above)]))
        return self.keys[best], scores[best]


def _search(k: int):
    """Rows come sorted by block, the candidates of each before the queries."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, postings = None, [], None
        for batch in batches:
            kind = batch.column("block").to_numpy().astype(np.int64) * 2 + batch.column("is_query").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(kind)) + 1), len(kind)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                if kind[begin] // 2 != block:
                    block, rows, postings = kind[begin] // 2, [], None
                part = batch.slice(begin, end - begin)
                if kind[begin] % 2 == 0:
                    rows.append(part.select(["key", "values"]))
                    continue
                if not rows and postings is None:
                    continue  # no candidate fell into this block
                if postings is None:
                    postings, rows = _Postings(rows), []
                for at in range(0, len(part), QUERIES_AT_ONCE):
                    some = part.slice(at, QUERIES_AT_ONCE)
                    keys, row, dimension, weight = _unpack(some.column("key").to_numpy(), some.column("values"))
                    bounds = np.searchsorted(row, np.arange(len(keys) + 1))
                    found = []
                    for q, own in enumerate(keys):
                        used = slice(bounds[q], bounds[q + 1])
                        best, scores = postings.best(own, dimension[used], weight[used], k)
                        found.append((np.full(len(best), own), best, scores))
                    yield pa.record_batch([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)], schema)

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", values: str = "values") -> DataFrame:
    """The ``k`` best other rows for each row that ``is_query`` selects.

    ``values`` are arrays of long weights; a shorter array counts as filled up with 0. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, by falling score, ties by the smaller key. Rows without a key, without values or
    with a null among them take no part. Rows that repeat a key are all candidates, but never for their own key; a
    repeated query counts once, with its least values. Without queries or candidates the result is empty.
    """
    whole = vectors.where(
        F.col(key).isNotNull() & F.col(values).isNotNull() & ~F.exists(values, lambda v: v.isNull())
    )
    # Of rows that are equal in key and values, no more than k can be among the best.
    rows = (
        whole.groupBy(F.col(key).cast("long").alias("key"), F.col(values).alias("values"))
        .agg(F.count("*").alias("n"))
        .select("key", "values", F.explode(F.sequence(F.lit(1), F.least("n", F.lit(k)))).alias("n"))
    )
    queries = whole.where(is_query).groupBy(F.col(key).cast("long").alias("key")).agg(F.min(values).alias("values"))
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    total = whole.count()
    blocks = max(1, -(-total // CANDIDATES_PER_BLOCK), min(2 * tasks, total // 1000))
    block = F.pmod(F.xxhash64("key", "values", "n"), F.lit(blocks)).cast("int")
    meetings = rows.select(block.alias("block"), F.lit(False).alias("is_query"), "key", "values").unionByName(
        queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("is_query"), "key", "values")
    )
    found = (
        meetings.repartition(blocks, "block")
        .sortWithinPartitions("block", "is_query")
        .mapInArrow(_search(k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
