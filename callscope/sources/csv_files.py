"""CSV event files: read one file, read a whole landing zone, write a frame.

Options are chosen so text survives a round trip: doubled quotes and quoted
line breaks are read correctly (``escape='"'`` with ``multiLine``), spaces are
neither trimmed on read nor on write, an empty field is NULL, and the header
is checked against the expected column names so a reordered file fails
instead of silently swapping values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.schemas import RAW_SCHEMA
from callscope.sources.landing import relative_path


def _reader(spark: SparkSession, schema: T.StructType, multi_line: bool):
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
    )


def read_event_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType = RAW_SCHEMA,
    multi_line: bool = True,
) -> DataFrame:
    """All-text rows of CSV event files, exactly as written; an empty field is NULL."""
    return _reader(spark, schema, multi_line).csv(path)


def read_event_csv_in_order(
    spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA, multi_line: bool = True
) -> DataFrame:
    """Rows of one CSV file with ``line_no``, the record's 1-based position in the file.

    A scan task reads each split of the file (one split per block start, the
    whole file when ``multi_line``) front to back, so a split's rows get
    consecutive row ids. A record's position is therefore the number of
    records in earlier splits of its file plus its place in its own split.
    Only the per-split table (one row per split) is ordered by a window; the
    records themselves are never gathered into one task, however large the
    file. A quoted line break stays inside its record.
    """
    rows = read_event_csv(spark, path, schema, multi_line).select(
        *schema.fieldNames(),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    splits = rows.groupBy("_file", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(
        "_file",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    # The split table has one row per scan split; the planner broadcasts it when
    # its measured size allows and joins on the split key otherwise.
    numbered = rows.join(starts, ["_file", "_block"]).select(
        *schema.fieldNames(),
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("long").alias("line_no"),
    )
    return numbered.orderBy("line_no")


def read_landing_zone(
    spark: SparkSession,
    root: str,
    schema: T.StructType = RAW_SCHEMA,
    glob: str = "*.csv",
    multi_line: bool = True,
) -> DataFrame:
    """Every file under ``root`` matching ``glob`` (case-sensitive, any depth), with ``source_file``.

    ``source_file`` is the file's path relative to ``root``. Re-sent copies of
    a file are separate files and give their rows again.
    """
    rows = (
        _reader(spark, schema, multi_line)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .csv(root)
    )
    return rows.select(*schema.fieldNames(), relative_path(F.col("_metadata.file_path"), root).alias("source_file"))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write with a header and no index column, replacing the target by default.

    Text is written as it is: quotes doubled, fields with separators, quotes or
    line breaks quoted, spaces kept. NULL and '' both become an empty field.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .csv(path)
    )
