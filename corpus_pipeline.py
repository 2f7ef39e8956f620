"""Prepare the documents of a data folder for training, in stages.

Each stage takes the documents that the one before it kept, as ``(spark, docs, data_dir)``, and decides over all of them.
The first four return documents again; the last writes token files and describes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import queries
from callscope.llm.decontamination import benchmark_overlaps
from callscope.llm.near_duplicates import near_duplicates
from callscope.llm.source_mix import emitted, mix_sources
from callscope.llm.toxicity import score_toxicity
from callscope.sources.catalog import load
from callscope.sources.scratch import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold."""
    scored = score_toxicity(docs, queries.toxicity_model(spark, data_dir), name="_toxicity")
    return scored.where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group that shares four fifths of its runs of five words."""
    copies = near_duplicates(docs, percent=80).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents without passages of benchmark items."""
    leaks = benchmark_overlaps(docs, load(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source by its weight; a document may come up to three times or not at all."""
    # Columns of the documents that are called like those the mix adds go by other names meanwhile.
    other = {c: f"_kept_{c}" for c in docs.columns if c in ("size", "source_size", "target", "copies")}
    mixed = emitted(mix_sources(docs.withColumnsRenamed(other)))
    return mixed.withColumnsRenamed({new: old for old, new in other.items()}).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents as token files and return each one's place in them."""
    return queries.token_digest(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is stored before the next reads it."""
    docs = load(spark, data_dir, "documents")
    folder = work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
