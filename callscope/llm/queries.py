"""The operators of this package applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.decontamination import benchmark_overlaps
from callscope.llm.earlier_copies import without_earlier_copies
from callscope.llm.exact_search import top_k
from callscope.llm.hilbert_shards import hilbert_shards, shared_by_group
from callscope.llm.importance_sample import importance_sample
from callscope.llm.main_text import extract_main_text
from callscope.llm.near_duplicates import near_duplicates
from callscope.llm.periodic_runs import collapse_periodic_runs
from callscope.llm.repeated_passages import without_repeated_passages
from callscope.llm.source_mix import mix_sources
from callscope.llm.token_files import read_token_files, write_token_files
from callscope.llm.toxicity import ToxicityModel, score_toxicity, train_from_tables
from callscope.llm.url_rules import judge_urls
from callscope.sources.catalog import load
from callscope.sources.scratch import work_dir


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    return benchmark_overlaps(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 8 shards of equal row counts, close in language, source and size.

    Equal texts follow each other wherever they come from, so only the seven borders between shards can part them.
    """
    text = F.coalesce("text", F.lit(""))
    rows = load(spark, data_dir, "documents").select(
        "doc_id", "lang", "source",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    rows = shared_by_group(rows, "digest", ["lang", "source"], first_by="doc_id")
    return hilbert_shards(rows, ["group_lang", "group_source", "size"], shards=8, order=["digest", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve", "lang", "source",
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weights 5, 2, 1 takes."""
    return mix_sources(load(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others, over components in 1/64."""
    vectors = load(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = ~F.exists("x", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    weights = F.transform("x", lambda v: F.floor(v * 64).cast("long"))
    return top_k(vectors.where(finite).select("vec_id", weights.alias("values")), F.col("vec_id") % 20 == 0, k=20)


#: Hosts and paths to keep out, and exceptions from them.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(load(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the token files, read back from them."""
    return token_digest(spark, load(spark, data_dir, "documents"))


def token_digest(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write token files for the documents and describe what they hold, a row per document."""
    path = work_dir(spark, "tokens")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-duplicates, from 85 % shared runs of five words."""
    return near_duplicates(load(spark, data_dir, "documents"), percent=85)


def documents_with_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of earlier ones, and their text without these."""
    return without_repeated_passages(load(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without menus, adverts, footers and the like."""
    pages = extract_main_text(load(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def _fold() -> Column:
    """Documents are dealt into five folds by their id; the first is held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Learn from the labelled documents outside the held-out fold; the second fold sets the thresholds."""
    documents, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    return train_from_tables(documents, labels, usable=_fold() != 0, calibrates=_fold() == 1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(documents, toxicity_model(spark, data_dir)).select(
        "doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def described_runs(docs: DataFrame) -> DataFrame:
    """Each document's longest periodic run, and checksums of all its runs and of its text without their repeats."""
    found = collapse_periodic_runs(docs)
    line = F.concat_ws("\n", F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), F.lit(""))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.col3")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, line).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def documents_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document strings of 50 bytes share with documents of smaller ids, and a checksum of the rest."""
    left = without_earlier_copies(load(spark, data_dir, "documents"))
    return left.select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents of 20 words or more, by how much their words are like those of the benchmark."""
    return importance_sample(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
