"""Cut a table into shards along a Hilbert curve through several of its columns.

Each column is quantised into cells of about equal row counts, and rows are sorted by the place of their cell on
the curve. Neighbours on the curve are close in every column, so each shard, and each file in it, covers a small
range of all of them and readers can skip files by any of these columns.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from callscope.operators.ordering import numbered
from callscope.sources.scratch import ensure_checkpoint_dir


def _ordered_numbers(df: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    """A number for each dimension that keeps its order.

    Text becomes the seven bytes after the prefix that all its values share, which is that of the least and the
    greatest one.
    """
    texts = [c for c in dimensions if isinstance(df.schema[c].dataType, StringType)]
    ends = df.agg(*[f(c).alias(f"{f.__name__}_{i}") for i, c in enumerate(texts) for f in (F.min, F.max)]).first() if texts else None
    shared = {
        c: len(os.path.commonprefix([(ends[f"{f}_{i}"] or "").encode() for f in ("min", "max")])) for i, c in enumerate(texts)
    }
    return [
        F.conv(F.rpad(F.hex(F.substring(F.col(c).cast("binary"), shared[c] + 1, 7)), 14, "0"), 16, 10).cast("double")
        if c in shared
        else F.col(c).cast("double")
        for c in dimensions
    ]


def hilbert_index(cells: DataFrame, columns: Sequence[str], bits: int, name: str) -> DataFrame:
    """Add the place of integer coordinates, each below 2**bits, on the Hilbert curve; the columns are used up.

    The coordinates are turned into the transposed form of the index bit by bit, from the highest; each step is a
    projection of its own, so expressions stay small.
    """
    first, last = columns[0], columns[-1]
    for bit in range(bits - 1, 0, -1):
        low = F.lit((1 << bit) - 1)
        for c in columns:
            is_set = F.col(c).bitwiseAND(F.lit(1 << bit)) != 0
            swap = F.col(first).bitwiseXOR(F.col(c)).bitwiseAND(low)
            if c == first:
                cells = cells.withColumn(c, F.when(is_set, F.col(c).bitwiseXOR(low)).otherwise(F.col(c)))
            else:
                cells = cells.withColumns({
                    first: F.when(is_set, F.col(first).bitwiseXOR(low)).otherwise(F.col(first).bitwiseXOR(swap)),
                    c: F.when(is_set, F.col(c)).otherwise(F.col(c).bitwiseXOR(swap)),
                })
    for left, right in zip(columns, columns[1:]):
        cells = cells.withColumn(right, F.col(right).bitwiseXOR(F.col(left)))
    turn = F.lit(0)
    for bit in range(bits - 1, 0, -1):
        turn = turn.bitwiseXOR(F.when(F.col(last).bitwiseAND(F.lit(1 << bit)) != 0, (1 << bit) - 1).otherwise(0))
    cells = cells.withColumn("_turn", turn)
    index = F.lit(0).cast("long")
    for bit in range(bits - 1, -1, -1):
        for c in columns:
            one = F.shiftright(F.col(c).bitwiseXOR(F.col("_turn")), bit).bitwiseAND(F.lit(1))
            index = F.shiftleft(index, 1).bitwiseOR(one.cast("long"))
    return cells.withColumn(name, index).drop("_turn", *columns)


def shared_by_group(rows: DataFrame, group: str, columns: Sequence[str], first_by: str, parts: int = 16) -> DataFrame:
    """Add ``group_<column>`` for each column: its value in the row of the same ``group`` that has the least ``first_by``.

    So all rows of a group get the same place on a curve through these columns. Rows with equal ``first_by`` are told
    apart by the columns' values; null comes first. Rows without a group keep their own values. Only groups of several
    rows are joined, each in ``parts`` parts, so a very large group is spread over tasks.
    """
    first = F.min(F.struct(first_by, F.struct(*columns).alias("values")))["values"]
    several = rows.groupBy(group).agg(F.count("*").alias("_n"), first.alias("_first")).where("_n > 1")
    several = several.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).drop("_n")
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(first_by), F.lit(parts)).cast("int"))
    return dealt.join(several, [group, "_part"], "left").select(
        *rows.columns,
        *[F.when(F.col("_first").isNull(), F.col(c)).otherwise(F.col(f"_first.{c}")).alias(f"group_{c}") for c in columns],
    )


def hilbert_shards(
    rows: DataFrame, dimensions: Sequence[str], shards: int = 8, bits: int = 4, order: Sequence[str] = ()
) -> DataFrame:
    """Give every row a shard and a place in it; row counts of shards differ by at most one.

    Returns the input columns and ``curve`` (place of the row's cell), ``shard`` (0 to ``shards`` - 1) and
    ``slot`` (from 0 without gaps in each shard); input columns of these names are replaced. Rows of one cell
    follow ``order``, then the dimensions. Nulls share the lowest cell. Rows that are equal in all these columns
    take their slots in any order. An empty table gives an empty result.

    Pass the columns that the shards need, not whole texts: the rows are stored twice, as given and in order.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.drop("curve", "shard", "slot").checkpoint()
    numbers = _ordered_numbers(rows, dimensions)
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = rows.agg(*[F.percentile_approx(n, shares, 10_000).alias(f"c{i}") for i, n in enumerate(numbers)]).first()
    names = [f"_cell{i}" for i in range(len(dimensions))]
    cells = rows
    for name, number, cut in zip(names, numbers, cuts):
        passed = [F.when(number >= F.lit(c), 1).otherwise(0) for c in sorted(set(cut or []))]
        cells = cells.withColumn(name, sum(passed, F.lit(0)))
    placed = numbered(
        hilbert_index(cells, names, bits, "curve"), ["curve", *order, *[c for c in dimensions if c not in order]], "_place"
    )
    total = rows.count()
    return (
        placed.withColumn("shard", F.expr(f"(_place - 1) * {shards} div {max(total, 1)}").cast("int"))
        .withColumn("slot", F.expr(f"_place - 1 - (shard * {total}L + {shards - 1}) div {shards}"))
        .drop("_place")
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write the rows as Parquet, a folder for each shard, files sorted along the curve."""
    (
        sharded.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.option("maxRecordsPerFile", rows_per_file)
        .partitionBy("shard")
        .parquet(path)
    )
