"""Mix documents of several sources to target weights by systematic sampling.

Each source gets a share of all words by its weight. Inside a source every document has the same expected
number of copies; a running sum of these, shifted by one random offset for the source, emits a document once for
each whole number it passes. Documents are summed in the order of their size, so a source's sampled words stay
within about one document of its target.

The running sum has two levels: rows are numbered inside small groups (source, size class, hash split), and the
groups of a source are added up. So a source that holds most rows is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.operators.ordering import numbered
from callscope.sources.scratch import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words, runs without space or tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Share the total size among sources by weight, none above ``most`` times its own size.

    ``sizes`` has a row per source: ``source`` and ``source_size``. Sources in code-point order, null last, take
    the weights in turn. What a source cannot take is shared again among the others until nothing is left over.
    Adds ``target``.
    """
    placed = numbered(sizes, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int")
    )
    placed = placed.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("cap"))
    total, free = placed.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (total or 0) / free if free else 0.0
    while free:
        above = F.col("weight") * level >= F.col("cap")
        full, left = placed.agg(
            F.sum(F.when(above, F.col("cap")).otherwise(0.0)), F.sum(F.when(above, 0.0).otherwise(F.col("weight")))
        ).first()
        if left == free or not left:
            break
        free, level = left, (total - full) / left
    return placed.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Say how often the mix takes each document.

    Returns the input columns and ``size`` (words of the text), ``source_size`` and ``target`` (words of the
    document's source and how many the mix should take of it) and ``copies`` (0 to ``most`` rounded up). Input
    columns of these names are replaced.

    A null source is a source of its own. Null and empty texts have size 0; a source without any words gives no
    copies. Repeated rows count one by one. The same rows and seed always give the same copies. An empty table
    gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    group = ["_mix_source", "_mix_class", "_mix_split"]
    tie = F.xxhash64(F.col(key), F.col(text))
    rows = (
        docs.withColumn("_mix_source", F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")))
        .withColumn("_mix_tie", tie)
        .withColumn("size", word_count(F.col(text)))
        .withColumn("_mix_class", F.floor(F.log2(F.col("size") + 1.0) * 4).cast("int"))
    )
    # The number of splits grows with the cube root of the rows: neither a group nor the list of groups gets long.
    splits = max(1, math.ceil(docs.count() ** (1 / 3)))
    rows = rows.withColumn("_mix_split", F.pmod(F.col("_mix_tie"), F.lit(splits)).cast("int"))
    groups = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("words")).checkpoint()
    sizes = groups.groupBy("_mix_source").agg(F.sum("words").alias("source_size"))
    name = F.when(F.col("_mix_source") != "", F.substring("_mix_source", 2, 2**31 - 1))
    targets = source_targets(sizes.select(name.alias("source"), "source_size"), weights, most).select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("_mix_source"), "source_size", "target"
    )
    before = Window.partitionBy("_mix_source").orderBy("_mix_class", "_mix_split")
    starts = groups.join(targets, "_mix_source").select(
        *group,
        F.col("source_size").alias("_mix_source_size"),
        F.col("target").alias("_mix_target"),
        (F.sum("rows").over(before) - F.col("rows")).alias("_mix_before"),
    )
    within = Window.partitionBy(*group).orderBy("size", key, "_mix_tie")
    place = F.col("_mix_before") + F.row_number().over(within)
    rate = F.coalesce(F.try_divide(F.col("_mix_target"), F.col("_mix_source_size")), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("_mix_source")), F.lit(1 << 30)) / float(1 << 30)
    passed = F.floor(place * rate + offset) - F.floor((place - 1) * rate + offset)
    new = ["size", "source_size", "target", "copies"]
    return (
        rows.join(starts, group)
        .withColumn("copies", F.least(passed, F.lit(math.ceil(most))).cast("int"))
        .withColumn("source_size", F.col("_mix_source_size"))
        .withColumn("target", F.col("_mix_target"))
        .select(*[c for c in docs.columns if c not in new], *new)
    )


def emitted(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document as many times as ``mix_sources`` says, without the added columns."""
    return (
        mixed.where("copies > 0")
        .withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .drop("_mix_copy", "size", "source_size", "target", "copies")
    )
