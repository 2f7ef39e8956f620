"""Find calls by what was said in them, from a stored index of all words.

The index's folder holds two tables: ``words`` (each word with its place, in a folder for each batch of events) and ``updates``
(events that were indexed after the first time, with the time of their batch). An event that is indexed again replaces its
earlier words. The words of a file are sorted in long stretches, so a search skips all pages that lack its words.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.plans.incremental import is_stored
from callscope.plans.models import staged_events
from callscope.schemas import EVENT_KEY
from callscope.sources.scratch import work_dir

#: Everything between two words; words are runs of letters, combining marks and decimal digits.
BETWEEN_WORDS = r"[^\p{L}\p{M}\p{Nd}]+"
PLACES = "word string, call_id string, timestamp timestamp_ntz, place int"
#: So many words are sorted at once; a task holds no more of them in memory.
SORTED_WORDS = 1_000_000
SEARCHES = ("charged twice", "delivery address", "ending in 42")


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(text), BETWEEN_WORDS), lambda w: w != "")


def _places(at_once: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A step that gives the words of events, sorted in stretches of about ``at_once`` words."""

    def sorted_places(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words of these events with their places, sorted by word and event."""
        events = pa.Table.from_batches(batches).sort_by([(c, "ascending") for c in EVENT_KEY]).combine_chunks()
        lists = pa.concat_arrays(events["words"].chunks)
        event = pc.list_parent_indices(lists).to_numpy()
        place = np.arange(len(event)) - np.searchsorted(event, event)
        words = lists.flatten().dictionary_encode()
        rank = np.argsort(pc.sort_indices(words.dictionary).to_numpy())
        order = np.argsort(rank[words.indices.to_numpy()], kind="stable")
        for start in range(0, len(order), 50_000):
            part = order[start:start + 50_000]
            keys = events.select(EVENT_KEY).take(event[part]).combine_chunks()
            columns = [words.take(part).dictionary_decode(), *[pa.concat_arrays(keys[c].chunks) for c in EVENT_KEY]]
            yield pa.record_batch([*columns, pa.array(place[part], pa.int32())], names=["word", *EVENT_KEY, "place"])

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += pc.sum(pc.list_value_length(batch["words"])).as_py() or 0
            if n >= at_once:
                yield from sorted_places(held)
                held, n = [], 0
        if n:
            yield from sorted_places(held)

    return places


def word_places(events: DataFrame) -> DataFrame:
    """Each word of each event with its place from 0; every task sorts the words of its own events, so none are shuffled."""
    return events.select(*EVENT_KEY, _words("transcript").alias("words")).mapInArrow(_places(SORTED_WORDS), PLACES)


def index_transcripts(staged: DataFrame, folder: str) -> None:
    """Add staged events to the index in ``folder``; it is created if there is none.

    Pass the events as staging holds them after a landing, at least those whose keys the landing touched. Events without a
    call key are left out. One job at a time may write. If it stops midway, index the same events again.
    """
    spark = staged.sparkSession
    words_path, updates_path = (f"{folder.rstrip('/')}/{t}" for t in ("words", "updates"))
    events, batch = staged.where("call_id is not null"), time.time_ns()
    if is_stored(spark, words_path):
        events.select(*EVENT_KEY).write.parquet(f"{updates_path}/batch={batch}")
    # Neighbouring rows have similar keys, which this compression makes much smaller than the default does.
    word_places(events).write.option("compression", "zstd").parquet(f"{words_path}/batch={batch}")


def search_transcripts(spark: SparkSession, folder: str, searches: tuple[str, ...]) -> DataFrame:
    """Per search and call, the places where the search's words follow one another, and the earliest time of such an event.

    Case, punctuation and line breaks don't count; part of a word is no hit. A search without words finds nothing. Only the
    parts of the index that may hold the searched words are read.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string").withColumn("all", _words("search"))
    asked = asked.select("search", F.size("all").alias("length"), F.posexplode("all").alias("nth", "word"))
    wanted = [r.word for r in asked.select("word").distinct().collect()]
    if not wanted or not is_stored(spark, f"{folder.rstrip('/')}/words"):
        return spark.createDataFrame([], "search string, call_id string, hits long, first_said_at timestamp_ntz")
    stored = spark.read.schema(f"{PLACES}, batch long").parquet(f"{folder.rstrip('/')}/words")
    words = stored.where(F.col("word").isin(wanted))
    # The searches are the caller's few phrases. Words of one hit agree in the place where the phrase begins.
    found = (
        words.join(F.broadcast(asked), "word")
        .groupBy("search", "length", *EVENT_KEY, "batch", (F.col("place") - F.col("nth")).alias("begin"))
        .agg(F.count("*").alias("matched"))
        .where("matched = length")
    )
    if is_stored(spark, f"{folder.rstrip('/')}/updates"):
        latest = spark.read.parquet(f"{folder.rstrip('/')}/updates").groupBy(*[F.col(c).alias(f"_{c}") for c in EVENT_KEY]).agg(
            F.max("batch").alias("latest")
        )
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in EVENT_KEY]
        found = found.join(latest, same, "left").where("latest is null or batch = latest")
    return found.groupBy("search", "call_id").agg(F.count("*").alias("hits"), F.min("timestamp").alias("first_said_at"))


def find_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all transcripts and find the calls that speak of double charges, delivery addresses and a card number."""
    folder = work_dir(spark, "transcript-index")
    index_transcripts(staged_events(spark, data_dir), folder)
    return search_transcripts(spark, folder, SEARCHES)
