"""Land files in the stored raw, staging and call tables, and withdraw faulty ones as if they had never landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators.sessions import call_sessions
from callscope.operators.staging import stage_events
from callscope.plans.incremental import (
    DEFAULT_BUCKETS, FILE_BUCKETS, PARTITION_COLS, in_partitions, is_stored, read_keyed, replace_files, touched_partitions,
    upsert_call_facts, with_partition,
)
from callscope.schemas import RAW_COLUMNS, SESSION_COLUMNS, STAGED_COLUMNS
from callscope.sources.scratch import ensure_checkpoint_dir
from callscope.sources.tables import replace_stored

TABLES = ("raw", "staged", "calls")


def land_files(rows: DataFrame, folder: str, buckets: int = DEFAULT_BUCKETS, file_buckets: int = FILE_BUCKETS) -> None:
    """Add new files' raw rows, with their ``source_file``, to the three tables in ``folder``; a rerun changes nothing."""
    spark = rows.sparkSession
    raw_path, staged_path, calls_path = (f"{folder.rstrip('/')}/{t}" for t in TABLES)
    rows = rows.select(*RAW_COLUMNS, "source_file")
    replace_files(rows, rows.select("source_file").distinct(), raw_path, file_buckets)
    upsert_call_facts(spark, rows, staged_path, calls_path, buckets)


def withdraw_files(
    files: DataFrame, folder: str, buckets: int = DEFAULT_BUCKETS, file_buckets: int = FILE_BUCKETS
) -> None:
    """Take the files named in ``source_file`` out of the three tables in ``folder``.

    Calls with an event in these files are staged again from what other files hold of them, so events that had lost to a
    withdrawn one come back, and calls without any event go. All other calls keep their stored rows. The raw table is corrected
    last: a job that stops midway finds the same calls again. Withdrawing the same files again changes nothing.
    """
    spark = files.sparkSession
    ensure_checkpoint_dir(spark)
    raw_path, staged_path, calls_path = (f"{folder.rstrip('/')}/{t}" for t in TABLES)
    if not is_stored(spark, raw_path):
        return
    files = files.select("source_file").distinct().checkpoint()
    raw = spark.read.parquet(raw_path)
    touched = raw.join(files, "source_file", "left_semi").select("call_id").distinct().checkpoint()
    parts = touched_partitions(touched, buckets)
    if not parts:
        return
    calls = touched.withColumnRenamed("call_id", "_touched")
    of_them = F.col("call_id").eqNullSafe(F.col("_touched"))
    # Only rows that belong in the touched partitions can be of these calls; the others needn't be shuffled to find that out.
    near = with_partition(raw, buckets).where(in_partitions(parts))
    left = near.join(files, "source_file", "left_anti").join(calls, of_them, "left_semi")
    staged = stage_events(left).checkpoint()
    for path, rows, columns in (
        (staged_path, staged, STAGED_COLUMNS), (calls_path, call_sessions(staged), SESSION_COLUMNS)
    ):
        stored = read_keyed(spark, path).where(in_partitions(parts))
        others = stored.join(calls, of_them, "left_anti").select(*columns)
        corrected = with_partition(others.unionByName(rows.select(*columns)), buckets).checkpoint()
        replace_stored(corrected, path, PARTITION_COLS, stored)
    replace_files(raw.select(*RAW_COLUMNS, "source_file").limit(0), files, raw_path, file_buckets)
