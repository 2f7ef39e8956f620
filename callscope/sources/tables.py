"""Stored tables and views: overwrite, append, scan, materialize and partitioned writes.

Tables are Parquet. Named tables live in a database whose location the
caller chooses (a shared folder on a cluster); path tables are written where
the caller says. A Parquet overwrite is not atomic, so a job never overwrites
a location it is reading in the same plan: results that depend on the
target are checkpointed first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` at ``location`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def _beside(name: str) -> str:
    return f"{name[:-1]}__new`" if name.endswith("`") else f"{name}__new"


def write_beside(df: DataFrame, name: str, file_format: str = "parquet") -> DataFrame:
    """Store ``df`` as the next content of table ``name``, which stays as it is until ``swap_in``."""
    df.write.mode("overwrite").format(file_format).saveAsTable(_beside(name))
    return df.sparkSession.table(_beside(name))


def swap_in(spark: SparkSession, name: str, purge: bool = False) -> DataFrame:
    """Give the content stored by ``write_beside`` the table's name; return the table.

    With ``purge`` the old files are deleted at once, also where the file system would keep them in a trash folder.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}{' PURGE' if purge else ''}")
    spark.sql(f"ALTER TABLE {_beside(name)} RENAME TO {name}")
    return spark.table(name)


def overwrite_table(df: DataFrame, name: str, file_format: str = "parquet") -> DataFrame:
    """Replace the table's content with ``df``; return the stored table.

    The new content is written beside the table and takes its name when complete, so a failed write changes nothing.
    """
    write_beside(df, name, file_format)
    return swap_in(df.sparkSession, name)


def append_table(df: DataFrame, name: str) -> DataFrame:
    """Append ``df``, creating the table when absent; repeats are kept. Return the stored table."""
    df.write.mode("append").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def read_table(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """A named stored relation, optionally from a configurable schema (database)."""
    return spark.table(f"`{schema}`.`{table}`" if schema else table)


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Store a model's result, rebuilt in full, and serve reads from the stored copy."""
    return overwrite_table(df, name)


def publish_view(spark: SparkSession, name: str, select_sql: str) -> DataFrame:
    """Publish ``select_sql`` as a view; it is resolved again at each read, so it shows current data."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")
    return spark.table(name)


def _few_files(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Bring the rows of a partition together, so each gets few files; large ones stay split over several tasks."""
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "overwrite") -> None:
    """Write a Parquet table partitioned by ``partition_by`` (a full replace by default)."""
    _few_files(df, partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; all other partitions stay as stored."""
    (
        _few_files(df, partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_stored(df: DataFrame, path: str, partition_by: Sequence[str], stored: DataFrame) -> None:
    """Replace the partitions named in ``stored``, and any others that ``df`` has rows for, with the rows of ``df``.

    A dynamic overwrite leaves partitions alone that get no rows. Those of ``stored`` are overwritten with an empty
    file each, so nothing old stays in them. ``df`` must not read from ``path``.
    """
    spark = df.sparkSession
    cols = list(partition_by)
    emptied = stored.select(*cols).distinct().join(df.select(*cols).distinct(), cols, "left_anti").collect()
    overwrite_partitions(df, path, cols)
    nothing = spark.createDataFrame([], df.drop(*cols).schema)
    for part in emptied:
        folder = "/".join(f"{c}={part[c]}" for c in cols)
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")


MARKER = "_marker"


def replace_partitions(
    df: DataFrame, path: str, partition_cols: Sequence[str], partitions: Sequence[tuple]
) -> None:
    """Replace exactly ``partitions`` (tuples of partition values) with the rows of ``df``.

    A dynamic overwrite only replaces partitions that receive rows, so each
    named partition also gets one marker row (``_marker`` true, other columns
    NULL); partitions that became empty are replaced too. Read such tables
    with ``read_replaced``, which drops the markers.
    """
    spark = df.sparkSession
    cols = list(partition_cols)
    ddl = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in cols)
    names = spark.createDataFrame([tuple(p) for p in partitions], ddl)
    markers = names.select(
        *[F.col(c) if c in cols else F.lit(None).cast(df.schema[c].dataType).alias(c) for c in df.columns]
    ).withColumn(MARKER, F.lit(True))
    rows = df.withColumn(MARKER, F.lit(False)).unionByName(markers)
    overwrite_partitions(rows, path, cols)


def read_replaced(spark: SparkSession, path: str) -> DataFrame:
    """A table written with ``replace_partitions``, without its marker rows."""
    return spark.read.parquet(path).where(~F.col(MARKER)).drop(MARKER)
