"""Remove passages that stand in more than one place of a collection.

Sentences end at ``.``, ``!`` or ``?`` before white space. Line breaks end none, so a copy whose lines are wrapped at
another width has the same sentences. From each sentence on, and up to each
sentence, the shortest run of several sentences that has enough words is hashed. In long sentences, runs of just enough
words also begin at words that are chosen by their neighbours alone, so that a passage is found wherever it begins and
ends. Hashes that occur again anywhere mark repeated passages; the first place, by key and position, keeps its text, and
the words in all others are removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.word_hashes import byte_values, span_hashes, text_slices, word_spans
from callscope.sources.scratch import ensure_checkpoint_dir

#: A passage with more than this share of all repeats is joined in ``SPLITS`` parts.
HOT_SHARE = 0.001
SPLITS = 64
#: Within a sentence, a run begins at the word with the least hash of every so many neighbours.
NEIGHBOURS = 20
#: A run begins at a sentence, too, if its shortest run of whole sentences has more words than this. So two texts that
#: share NEIGHBOURS - 1 + LONG_RUN = 50 words in a row always share a run.
LONG_RUN = 31


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For the texts of a slice: word hashes, first byte of each word, first word of each sentence and one past the last,
    and the index of each text's first word.
    """
    first, last = word_spans(data, offsets)
    words = span_hashes(byte_values(data), first, last + 1)
    ends = np.isin(data[last], np.frombuffer(b".!?", np.uint8))
    of_text = np.searchsorted(first, offsets)
    ends[(of_text[1:] - 1)[np.diff(of_text) > 0]] = True
    return words, first, np.concatenate(([0], np.flatnonzero(ends) + 1)), of_text


def _chosen(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Words with the least hash of any ``NEIGHBOURS`` words in a row within a sentence; of equal ones, the first."""
    windows = np.maximum(np.diff(starts) - NEIGHBOURS + 1, 0)
    at = np.arange(windows.sum()) + np.repeat(starts[:-1] - np.cumsum(windows) + windows, windows)
    least, place = words[at], at.copy()
    for k in range(1, NEIGHBOURS):
        value = words[at + k]
        less = value < least
        least[less], place[less] = value[less], at[less] + k
    return np.unique(place)


def _runs(sentences: int, words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hash the shortest runs of at least so many sentences and words from and up to each sentence, and runs of so many
    words in long sentences.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column(1)):
                hashes, _, starts, of_text = _sentences(data, offsets)
                bounds = np.searchsorted(starts, of_text)
                text = np.repeat(np.arange(end - begin), np.diff(bounds))
                here = np.arange(len(starts) - 1)
                forward = np.maximum(np.searchsorted(starts, starts[:-1] + words), here + sentences)
                backward = np.minimum(np.searchsorted(starts, starts[1:] - words, "right") - 1, here + 1 - sentences)
                ahead = forward <= bounds[text + 1]
                behind = backward >= bounds[text]
                far = ~ahead
                far[ahead] = starts[forward[ahead]] - starts[here[ahead]] > LONG_RUN
                inner = np.concatenate((starts[:-1][far], _chosen(hashes, starts)))
                inner = inner[inner + words <= of_text[np.searchsorted(of_text, inner, "right")]]
                both = np.unique(np.concatenate((
                    starts[here[ahead]] << 32 | starts[forward[ahead]],
                    starts[backward[behind]] << 32 | starts[here[behind] + 1],
                    inner << 32 | inner + words,
                )))
                opens, closes = both >> 32, both & 0xFFFFFFFF
                owner = np.searchsorted(of_text, opens, "right") - 1
                yield pa.RecordBatch.from_pydict({
                    "span": pa.array(span_hashes(hashes, opens, closes).view(np.int64)),
                    "key": batch.column(0)[begin:end].take(pa.array(owner)),
                    "first": pa.array((opens - of_text[owner]).astype(np.int32)),
                    "length": pa.array((closes - opens).astype(np.int32)),
                })

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the words of the given spans out of each text."""
    for batch in batches:
        spans = batch.column(2).to_pylist()
        for begin, end, data, offsets in text_slices(batch.column(1)):
            _, at, starts, bounds = _sentences(data, offsets)
            texts: list[str] = []
            removed: list[int] = []
            for i in range(end - begin):
                own = at[bounds[i] : bounds[i + 1]]
                edges = np.concatenate(([offsets[i]], own[1:], [offsets[i + 1]])) if len(own) else offsets[i : i + 2]
                gone = np.zeros(len(edges) - 1, bool)
                for span in spans[begin + i]:
                    gone[span["first"] : span["stop"]] = True
                turns = np.flatnonzero(np.diff(gone, prepend=True, append=True))  # where kept text begins and ends
                kept = [data[edges[a] : edges[b]].tobytes() for a, b in zip(turns[::2], turns[1::2])]
                texts.append(b"".join(kept).decode())
                removed.append(len(np.unique(np.searchsorted(starts, bounds[i] + np.flatnonzero(gone), "right"))))
            yield pa.RecordBatch.from_pydict({
                "key": batch.column(0)[begin:end],
                "text": pa.array(texts, pa.string()),
                "removed_sentences": pa.array(removed, pa.int64()),
                "first_keys": batch.column(3)[begin:end],
            })


def without_repeated_passages(
    docs: DataFrame, sentences: int = 2, words: int = 20, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents that lose sentences, with the text that is left.

    A passage counts from ``sentences`` whole sentences with ``words`` words in all. One that begins or ends within a
    sentence, or is a single one, is found for certain from 50 words; up to 19 words at either end of it may stay.
    Returns the key, ``text``, ``removed_sentences`` (those that lose words) and ``first_keys`` (documents that keep the
    removed passages). Case and white space don't count. Documents that are not returned stay as they are.

    Null and empty texts, and those with fewer words, are never changed. Where a passage overlaps its own first place, as
    in a row of equal words, that place stays whole. Rows without a key come first and are treated as one document, as
    are rows that share a key: each keeps what the other has at the same place.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    spans = texts.mapInArrow(_runs(sentences, words), "span long, key long, first int, length int")
    repeated = (
        spans.groupBy("span")
        .agg(F.count("first").alias("n"), F.min(F.struct("key", "first")).alias("original"))
        .where("n > 1")
        .checkpoint()
    )
    # At most 1 / HOT_SHARE spans can have such a share of all rows; they are spread over several tasks.
    total = repeated.agg(F.sum("n")).first()[0] or 0
    hot = F.col("n") > total * HOT_SHARE
    spread = F.when(F.col("hot"), F.pmod(F.xxhash64("key", "first"), F.lit(SPLITS))).otherwise(0).cast("int")
    split = F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(SPLITS - 1))).otherwise(F.array(F.lit(0))))
    placed = spans.join(F.broadcast(repeated.where(hot).select("span", F.lit(True).alias("hot"))), "span", "left")
    own_first = F.when(F.col("key").eqNullSafe(F.col("original.key")), F.col("original.first") + F.col("length"))
    begin = F.greatest("first", own_first)
    later = (
        placed.withColumn("split", spread)
        .join(repeated.select("span", "original", split.alias("split")), ["span", "split"])
        .select("key", "original", begin.alias("first"), (F.col("first") + F.col("length")).alias("stop"))
        .where("first < stop")
        .groupBy("key")
        .agg(
            F.collect_set(F.struct("first", "stop")).alias("spans"),
            F.sort_array(F.collect_set("original.key")).alias("first_keys"),
        )
    )
    changed = texts.join(later.withColumnRenamed("key", "own"), F.col("key").eqNullSafe(F.col("own")))
    return changed.select("key", "text", "spans", "first_keys").mapInArrow(
        _cut, "key long, text string, removed_sentences long, first_keys array<long>"
    ).withColumnRenamed("key", key)
