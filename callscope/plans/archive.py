"""Pack the many small files of a landing zone into an archive of few large ones.

The archive's folder holds ``records`` (every data record with its file and position, rows of a file together) and ``files``
(path, modification time, size and record count of every archived file, those with a header only included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.schemas import RAW_COLUMNS
from callscope.sources.catalog import csv_event_rows
from callscope.sources.csv_files import read_landing_zone
from callscope.sources.landing import list_landing_zone, unread_files
from callscope.sources.scratch import ensure_checkpoint_dir

RUN = "archive_run"


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A table of the archive, or None before the first run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return spark.read.parquet(path) if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder) else None


def archive_landing_zone(spark: SparkSession, root: str, archive: str) -> int:
    """Archive every ``.csv`` file of the zone whose path the archive lacks; return how many there were.

    The landing files stay in place. A file's records are counted again in the zone and compared with the archive before the
    file enters the index; a difference is an error. Records of a run that stopped before its index was written are replaced
    by the next run, so nothing is archived twice. Files that Spark hides because of their names are named in a warning.
    """
    unread_files(spark, root)
    ensure_checkpoint_dir(spark)
    records_path, files_path = f"{archive.rstrip('/')}/records", f"{archive.rstrip('/')}/files"
    listing = list_landing_zone(spark, root).withColumnRenamed("path", "source_file")
    index = _stored(spark, files_path)
    if index is not None:
        listing = listing.join(index.select("source_file"), "source_file", "left_anti")
    listing = listing.checkpoint()
    new = listing.count()
    if not new:
        return 0
    # Runs are numbered by the index, so a run without an entry there writes to the same place again.
    run = 1 if index is None else index.agg(F.max(RUN)).first()[0] + 1
    landed = csv_event_rows(read_landing_zone(spark, root)).withColumn("_row", F.monotonically_increasing_id())
    # Each file is read from front to back by one task, so its rows' ids grow with their positions.
    position = F.row_number().over(Window.partitionBy("source_file").orderBy("_row")).cast("long")
    records = landed.join(listing.select("source_file"), "source_file", "left_semi").withColumn("record_no", position)
    target = f"{records_path}/{RUN}={run}"
    records.drop("_row").write.mode("overwrite").parquet(target)

    def counts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("source_file").agg(F.count(F.lit(1)).alias(name))

    packed = (
        listing.join(counts(spark.read.parquet(target), "records"), "source_file", "left")
        .join(counts(read_landing_zone(spark, root), "_landed"), "source_file", "left")
        .fillna(0, ["records", "_landed"])
        .checkpoint()
    )
    wrong = [r.source_file for r in packed.where("records <> _landed").orderBy("source_file").limit(10).collect()]
    if wrong:
        raise ValueError(f"archived records differ in number from those of {', '.join(wrong)}")
    packed.drop("_landed").withColumn(RUN, F.lit(run)).coalesce(1).write.mode("append").parquet(files_path)
    return new


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All archived records; those of one file, sorted by ``record_no``, restore it."""
    records = spark.read.schema(
        ", ".join(f"`{c}` string" for c in (*RAW_COLUMNS, "source_file")) + f", record_no long, {RUN} int"
    ).parquet(f"{archive.rstrip('/')}/records")
    indexed = spark.read.parquet(f"{archive.rstrip('/')}/files").select("source_file", RUN)
    return records.join(indexed, ["source_file", RUN], "left_semi").select(*RAW_COLUMNS, "source_file", "record_no")
