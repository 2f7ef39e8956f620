"""Keep the versions of all call facts in a stored history that grows with each landing.

The history's folder holds three tables: ``payloads`` (what facts need of every landed event), ``versions`` and ``files`` (the
landing files taken so far). New files change only the calls they hold events of, and only those calls' versions are worked
out again. The file log is written last, so an update that stops midway is repeated in full and gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions import parse_event_time
from callscope.operators.history import fact_versions, first_payloads
from callscope.plans.incremental import DEFAULT_BUCKETS, PARTITION_COLS, in_partitions, is_stored, read_keyed, with_partition
from callscope.schemas import EVENT_KEY
from callscope.sources.catalog import as_loaded, call_events, csv_event_rows, load
from callscope.sources.scratch import ensure_checkpoint_dir, work_dir
from callscope.sources.tables import overwrite_partitions


def update_call_history(
    rows: DataFrame, listing: DataFrame, folder: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Add what newly landed ``.csv`` files change to the history in ``folder``; return all versions.

    ``rows`` are raw events with their ``source_file``, ``listing`` names the landing files and when they were modified. Each path
    is taken once, on the date of its modification time. A file that lands late, even with an earlier date than others that
    were taken before, gives the same history as one taken in time. Keep ``buckets`` fixed for the history's lifetime.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    payloads_path, versions_path, files_path = (f"{folder.rstrip('/')}/{t}" for t in ("payloads", "versions", "files"))
    files = csv_event_rows(listing.withColumnRenamed("path", "source_file")).select(
        "source_file", F.to_date("modified_at").alias("landed")
    )
    if is_stored(spark, files_path):
        files = files.join(spark.read.parquet(files_path).select("source_file"), "source_file", "left_anti")
    files = files.checkpoint()
    typed = as_loaded(rows, keep=("source_file",)).join(files, "source_file").select(
        "call_id", parse_event_time("timestamp").alias("timestamp"), "event_type", "name", "company", "landed"
    )
    new = with_partition(first_payloads(typed), buckets).checkpoint()
    parts = [tuple(r) for r in new.select(*PARTITION_COLS).distinct().collect()]
    if parts:
        touched = new.select("call_id").distinct()
        payloads, kept = new, None
        if is_stored(spark, payloads_path):
            stored = read_keyed(spark, payloads_path).where(in_partitions(parts))
            payloads = new.unionByName(stored).groupBy(*EVENT_KEY, "landed", *PARTITION_COLS).agg(F.min("payload").alias("payload"))
            same_call = F.col("call_id").eqNullSafe(F.col("_touched"))
            others = touched.withColumnRenamed("call_id", "_touched")
            kept = read_keyed(spark, versions_path).where(in_partitions(parts)).join(others, same_call, "left_anti")
        payloads = payloads.checkpoint()
        mine = touched.withColumnRenamed("call_id", "_touched")
        changed = payloads.join(mine, F.col("call_id").eqNullSafe(F.col("_touched")), "left_semi")
        versions = with_partition(fact_versions(changed.drop(*PARTITION_COLS)), buckets)
        versions = (versions if kept is None else versions.unionByName(kept)).checkpoint()
        overwrite_partitions(versions, versions_path, PARTITION_COLS)
        overwrite_partitions(payloads, payloads_path, PARTITION_COLS)
    files.write.mode("append").partitionBy("landed").parquet(files_path)
    if not is_stored(spark, versions_path):
        return fact_versions(new.drop(*PARTITION_COLS))
    return read_keyed(spark, versions_path).drop(*PARTITION_COLS)


def call_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of all call facts from every landed file."""
    return update_call_history(
        call_events(spark, data_dir), load(spark, data_dir, "landing_files"), work_dir(spark, "call-history")
    )
