"""Find stretches of text that repeat themselves at a fixed distance, and collapse each to its first period.

The words of a text are scanned from left to right. A word that stood before, with the same words ahead of it, lengthens
the match at that distance (a diagonal of the text compared with itself). Where the next word breaks the match, the
diagonal ends, and if it is long enough its run is reported at once.

To keep the scan short in texts of few different words, a distance is followed by a context of its own size: for 1, 2, 4, ...
words of context, only the nearest earlier place counts, and only if it lies at most that many words back and more than
half as many. Inside a run this nearest place is always exactly one period back, so no run is missed, and the work
grows with n log n for n words, even if all of them are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = "struct<start: long, length: long, period: long>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _earlier_places(words: np.ndarray, farthest: int) -> Iterator[tuple[int, list[int], list[int]]]:
    """For each context size: places whose context stood before at a distance of that size, and the distances."""
    names, places, width = words, np.arange(len(words)), 1
    while len(places) and width // 2 < farthest:
        order = np.argsort(names, kind="stable")
        names, by_name = names[order], places[order]
        same = names[1:] == names[:-1]
        lags = np.zeros(len(words), np.int64)
        lags[by_name[1:][same]] = np.diff(by_name)[same]
        near = np.flatnonzero((lags > width // 2) & (lags <= width))
        yield width, near.tolist(), lags[near].tolist()
        # A context of twice the size can only stand twice if both of its halves do.
        repeated = np.append(same, False) | np.insert(same, 0, False)
        numbers = np.full(len(words), -1)
        numbers[by_name[repeated]] = np.cumsum(np.insert(~same, 0, True))[repeated]
        places = np.flatnonzero(numbers[width:] >= 0) + width
        places = places[numbers[places - width] >= 0]
        names = numbers[places - width] * (len(words) + 1) + numbers[places]
        width *= 2


def periodic_runs(words: np.ndarray, shortest: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    """All runs among numbered words as (start, length, period), by start, then period.

    A run has ``shortest`` words and ``repeats`` periods at least (3 or more), its smallest period, and can't be extended.
    """
    runs = []
    for width, places, lags in _earlier_places(words, len(words) // repeats):
        last = lag = matched = 0
        for place, distance in zip([*places, -1], [*lags, 0]):
            if distance == lag and place == last + 1:
                matched += 1
            else:
                if matched + lag >= max(shortest, repeats * lag) and lag:
                    runs.append((last + 1 - matched - lag, matched + lag, lag))
                lag, matched = distance, width
            last = place
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapse(shortest: int, repeats: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in batch.column(1).cast(pa.binary()):
                words = (text.as_py() or b"").split()
                numbers: dict[bytes, int] = {}
                ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
                runs = periodic_runs(ids, shortest, repeats)
                if runs:
                    kept = np.ones(len(words), bool)
                    for start, length, period in runs:
                        kept[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(_RUN)), pa.array(texts, pa.string())], ["key", "runs", "text"]
            )

    return run


def collapse_periodic_runs(
    docs: DataFrame, shortest: int = 6, repeats: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's periodic runs, and its words without their repeats.

    Words are what white space (space, tab, line breaks) separates, numbered from 0; case counts. A run is a stretch of at
    least ``shortest`` words and ``repeats`` periods. Returns the key, ``runs`` (start, length and smallest period, by start,
    then period) and ``text``: the words joined by single spaces, without those that a run holds after its first period.

    Null and empty texts have no runs and an empty text. Each row is treated by itself, so repeated rows and keys stay;
    an empty table gives an empty result; other columns are left out.
    """
    if repeats < 3:
        raise ValueError("runs need at least 3 repeats")
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(_collapse(shortest, repeats), f"key long, runs array<{RUN}>, text string").withColumnRenamed("key", key)
