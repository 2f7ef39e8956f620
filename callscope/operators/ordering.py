"""Ordering operators: sort a report, number its rows, take the first rows.

``numbered`` numbers rows 1..N in a total order without sending them
through one task: rows are range-partitioned by the order, numbered inside
each range, and shifted by the row counts of the ranges before them. The
ranged rows are checkpointed first so the counts and the numbering see the
same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.sources.scratch import ensure_checkpoint_dir


def _cols(order: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def sort_report(report: DataFrame, measure: str, *tiebreak: str) -> DataFrame:
    """Sort by one measure, descending; ties keep a fixed order by ``tiebreak`` ascending."""
    return report.orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in tiebreak])


def numbered(df: DataFrame, order: list[str | Column], name: str = "position") -> DataFrame:
    """Add a 1-based, gap-free position following ``order``, which must be a total order; rows come in any order."""
    ensure_checkpoint_dir(df.sparkSession)
    order_cols = _cols(order)
    ranged = (
        df.repartitionByRange(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range partition: the offset table is bounded by the partition count.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return local.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_local")).cast("long").alias(name), *df.columns
    )


def with_positions(df: DataFrame, order: list[str | Column], name: str = "position") -> DataFrame:
    """The rows of ``numbered``, sorted by position."""
    return numbered(df, order, name).orderBy(name)


def head_rows(df: DataFrame, order: list[str | Column], n: int = 5, rank: str | None = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed top-n), optionally numbered 1..n."""
    order_cols = _cols(order)
    first = df.orderBy(*order_cols).limit(n)
    if rank is None:
        return first
    # At most n rows reach this window: the limit is the feature.
    return first.select(
        F.row_number().over(Window.orderBy(*order_cols)).cast("long").alias(rank), *df.columns
    ).orderBy(rank)
