"""Combining event batches delivered with differing column sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_batches(batches: Sequence[DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """Union by column name keeping every row (replays included); missing columns are NULL.

    ``columns`` fixes the output order; by default the first batch's order
    followed by columns only later batches have.
    """
    combined = batches[0]
    for b in batches[1:]:
        combined = combined.unionByName(b, allowMissingColumns=True)
    if columns is not None:
        missing = [c for c in columns if c not in combined.columns]
        for c in missing:
            combined = combined.withColumn(c, F.lit(None).cast("string"))
        combined = combined.select(*columns)
    return combined
