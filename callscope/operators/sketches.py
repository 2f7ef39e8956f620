"""Approximate distinct counts and frequent callers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.sources.scratch import ensure_checkpoint_dir


def approx_distinct(
    df: DataFrame, group: list[str], key: list[str], name: str, lg_config_k: int = 14
) -> DataFrame:
    """Distinct ``key`` tuples per group from mergeable HLL sketches.

    The key tuple is encoded as JSON, so a NULL field is a value of its own.
    Small groups stay in the sketch's exact list/set modes.
    """
    encoded = F.to_json(F.struct(*key))
    return df.groupBy(*group).agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg(encoded, lg_config_k))).cast("long").alias(name)
    )


def frequent_items(df: DataFrame, key: list[str], min_share: float, name: str = "calls") -> DataFrame:
    """Keys holding more than ``min_share`` of all rows, with their counts.

    Counts come from a combinable aggregate, so they are exact (never above
    the truth). The counts are checkpointed once; the total is their sum,
    planned as a scalar subquery, so nothing is collected.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias(name)).checkpoint(eager=True)
    total = counts.agg(F.sum(name)).scalar()
    return counts.where(F.col(name) > total * F.lit(min_share))
