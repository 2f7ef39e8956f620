"""Incremental maintenance of stored staging and call-fact tables.

Staged events and call facts are stored as Parquet partitioned by the call
date written in the call key (``key_date``) and a hash bucket of the key
(``key_bucket``). All events of a call share both, so a batch of new events
touches only its calls' (date, bucket) partitions: those are merged or
recomputed and replaced with a dynamic partition overwrite, and every other
partition stays as stored. A late event therefore rewrites one bucket of one
date, not the whole date. Size ``buckets`` so a partition holds about a
gigabyte, and keep it fixed for the table's lifetime. Results that were merged
with stored rows are checkpointed before the overwrite, because a job must not
overwrite files it is still reading.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.functions import call_key_date
from callscope.operators.sessions import call_sessions
from callscope.operators.staging import dedup_events, enforce_schema, stage_events
from callscope.schemas import RAW_COLUMNS, SESSION_COLUMNS, STAGED_COLUMNS
from callscope.sources.csv_files import read_event_csv
from callscope.sources.landing import HIDDEN_PREFIXES, due_files, relative_path
from callscope.sources.scratch import ensure_checkpoint_dir
from callscope.sources.tables import overwrite_partitions, replace_stored, write_partitioned

PARTITION = "key_date"
BUCKET = "key_bucket"
PARTITION_COLS = [PARTITION, BUCKET]
DEFAULT_BUCKETS = 8
FILE_BUCKET = "file_bucket"
FILE_BUCKETS = 64


def with_partition(df: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add the storage partition columns derived from ``call_id``."""
    return df.withColumn(PARTITION, call_key_date("call_id")).withColumn(
        BUCKET, F.pmod(F.xxhash64("call_id"), F.lit(buckets)).cast("int")
    )


def in_partitions(parts: list[tuple]):
    """A predicate on the partition columns only, so the scan prunes to ``parts``."""
    keys = [f"{d}/{b}" for d, b in parts]
    return F.concat_ws("/", F.col(PARTITION), F.col(BUCKET).cast("string")).isin(keys)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether the folder holds any partition; a table that cannot be read is an error, not a missing table."""
    inside = spark._jvm.org.apache.hadoop.fs.Path(path, "*=*")
    found = inside.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(inside)
    return found is not None and len(found) > 0


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """A stored table with its partition dates as text, as they were written; Spark would take them for numbers."""
    schema = T.StructType([
        T.StructField(f.name, T.StringType() if f.name == PARTITION else f.dataType)
        for f in spark.read.parquet(path).schema
    ])
    return spark.read.schema(schema).parquet(path)


def write_staged(staged: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Store staged events partitioned by key date and key bucket, replacing the table."""
    write_partitioned(with_partition(staged.select(*STAGED_COLUMNS), buckets), path, PARTITION_COLS)


def write_calls(calls: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Store call facts partitioned by key date and key bucket, replacing the table."""
    write_partitioned(with_partition(calls.select(*SESSION_COLUMNS), buckets), path, PARTITION_COLS)


def touched_partitions(batch: DataFrame, buckets: int = DEFAULT_BUCKETS) -> list[tuple]:
    """The (key date, key bucket) partitions a batch touches: partition names only."""
    return [tuple(r) for r in with_partition(batch, buckets).select(*PARTITION_COLS).distinct().collect()]


def merge_staged_events(
    spark: SparkSession, batch_raw: DataFrame, staged_path: str, buckets: int = DEFAULT_BUCKETS
) -> list[tuple]:
    """Merge raw landing rows into the stored staging table, one row per event key.

    For a key held by both sides the first row by the dedup order wins,
    whichever side it came from, so merging the same batch again, or in
    several batches, gives the same table. Returns the touched partitions.
    """
    ensure_checkpoint_dir(spark)
    batch = enforce_schema(batch_raw)
    parts = touched_partitions(batch, buckets)
    if not parts:
        return parts
    if is_stored(spark, staged_path):
        stored = read_keyed(spark, staged_path).where(in_partitions(parts)).select(*STAGED_COLUMNS)
        # One pass removes the repeats within the batch as well as those between it and the table.
        merged = with_partition(dedup_events(stored.drop("rn").unionByName(batch)), buckets).checkpoint(eager=True)
    else:
        merged = with_partition(dedup_events(batch), buckets)
    overwrite_partitions(merged, staged_path, PARTITION_COLS)
    return parts


def refresh_calls(
    spark: SparkSession, staged_path: str, calls_path: str, parts: list[tuple], buckets: int = DEFAULT_BUCKETS
) -> None:
    """Recompute the call facts of the given partitions from all their staged events and replace them."""
    if not parts:
        return
    staged = read_keyed(spark, staged_path).where(in_partitions(parts)).select(*STAGED_COLUMNS)
    overwrite_partitions(with_partition(call_sessions(staged), buckets), calls_path, PARTITION_COLS)


def upsert_call_facts(
    spark: SparkSession, batch_raw: DataFrame, staged_path: str, calls_path: str, buckets: int = DEFAULT_BUCKETS
) -> list[tuple]:
    """Merge new raw rows into staging, then update or insert the calls they touch.

    Every call with an event in the batch is recomputed from all of its staged
    events, old and new; calls in untouched partitions keep their stored rows.
    """
    parts = merge_staged_events(spark, batch_raw, staged_path, buckets)
    refresh_calls(spark, staged_path, calls_path, parts, buckets)
    return parts


def read_stored(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def write_calls_by_day(calls: DataFrame, path: str) -> None:
    """Store call facts partitioned by start date (``call_date``; NULL start is its own partition)."""
    write_partitioned(calls.withColumn("call_date", F.to_date("started_at")), path, ["call_date"])


def replace_call_days(batch: DataFrame, path: str) -> None:
    """Overwrite only the start dates present in ``batch``; other dates stay as stored."""
    overwrite_partitions(batch.withColumn("call_date", F.to_date("started_at")), path, ["call_date"])


def _replace_dates(rows: DataFrame, path: str, start: str, end: str) -> None:
    """Replace everything stored for key dates ``start``..``end`` with ``rows``."""
    if is_stored(rows.sparkSession, path):
        stored = read_keyed(rows.sparkSession, path).where(F.col(PARTITION).between(start, end))
        replace_stored(rows, path, PARTITION_COLS, stored)
    else:
        write_partitioned(rows, path, PARTITION_COLS)


def backfill_date_range(
    spark: SparkSession,
    raw: DataFrame,
    start: str,
    end: str,
    staged_path: str,
    calls_path: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Rebuild staged events and calls for key dates ``start``..``end`` (yyyyMMdd) only.

    Only events whose call key carries a date in range are read and staged;
    all partitions of the range are replaced in both stored tables, so calls
    that left the raw data go, and all other dates are untouched. Returns the
    rebuilt calls.
    """
    ensure_checkpoint_dir(spark)
    key_date = call_key_date("call_id")
    in_range = raw.where((key_date >= start) & (key_date <= end) & (key_date != "other"))
    staged = with_partition(stage_events(in_range), buckets).checkpoint(eager=True)
    _replace_dates(staged, staged_path, start, end)
    calls = with_partition(call_sessions(staged.select(*STAGED_COLUMNS)), buckets).checkpoint(eager=True)
    _replace_dates(calls, calls_path, start, end)
    return calls.select(*SESSION_COLUMNS)


def _file_bucket(path_col, buckets: int):
    return F.pmod(F.xxhash64(path_col), F.lit(buckets)).cast("int")


def _literal_path(path: str) -> str:
    """A path that the reader takes as it is, though it may hold characters that stand for patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def replace_files(rows: DataFrame, files: DataFrame, raw_path: str, buckets: int = FILE_BUCKETS) -> None:
    """Put ``rows`` in place of all that the raw table holds of ``files``, which are named in ``source_file``.

    Only the hash buckets of these files are read and written; keep ``buckets`` fixed for the table's lifetime.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    rows = rows.withColumn(FILE_BUCKET, _file_bucket(F.col("source_file"), buckets))
    if is_stored(spark, raw_path):
        touched = files.select(_file_bucket(F.col("source_file"), buckets)).distinct().collect()
        stored = spark.read.parquet(raw_path).where(F.col(FILE_BUCKET).isin([r[0] for r in touched]))
        merged = rows.unionByName(stored.join(files, "source_file", "left_anti")).checkpoint(eager=True)
        replace_stored(merged, raw_path, [FILE_BUCKET], stored)
    else:
        write_partitioned(rows, raw_path, [FILE_BUCKET])


def reload_changed_files(
    spark: SparkSession,
    root: str,
    listing: DataFrame,
    manifest_path: str,
    raw_path: str,
    loaded_at=None,
    buckets: int = FILE_BUCKETS,
) -> DataFrame:
    """Reload new or changed ``.csv`` files of a zone, judged against the load log.

    A listed file is due when the log has no row for it or its latest logged
    modification time differs (earlier or later). Due files' rows replace
    their old ones in the raw table, which is partitioned by a hash bucket of
    the file path; keep ``buckets`` fixed for the table's lifetime. Then one
    log row per due file is appended, after the data, so a crash repeats work
    and loses none. Unchanged files are not read. Files whose names begin with
    ``_`` or a dot can't be read; they are named in a warning and stay due.
    Returns the rows loaded.
    """
    ensure_checkpoint_dir(spark)
    due = due_files(listing, spark.read.parquet(manifest_path)).withColumn(
        FILE_BUCKET, _file_bucket(F.col("path"), buckets)
    ).checkpoint(eager=True)
    hidden = F.substring_index("path", "/", -1).rlike(f"^[{''.join(HIDDEN_PREFIXES)}]")
    if unread := [r.path for r in due.where(hidden).select("path").toLocalIterator()]:
        logging.getLogger(__name__).warning("not loaded, as their names begin with _ or a dot: %s", ", ".join(unread))
    due = due.where(~hidden)
    # The reader keeps the paths of its files on the driver in any case; all else is joined.
    base = _literal_path(root.rstrip("/"))
    paths = [f"{base}/{_literal_path(r.path)}" for r in due.select("path").toLocalIterator()]
    columns = T.StructType([T.StructField(c, T.StringType()) for c in (*RAW_COLUMNS, "source_file")])
    if not paths:
        return spark.createDataFrame([], columns)
    source = relative_path(F.col("_metadata.file_path"), root)
    due_paths = due.select(F.col("path").alias("source_file"))
    replace_files(read_event_csv(spark, paths).withColumn("source_file", source), due_paths, raw_path, buckets)
    stamp = F.current_timestamp().cast("timestamp_ntz") if loaded_at is None else F.lit(loaded_at).cast("timestamp_ntz")
    due.select("path", "modified_at", stamp.alias("loaded_at")).write.mode("append").parquet(manifest_path)
    touched = [r[0] for r in due.select(FILE_BUCKET).distinct().collect()]
    with_bucket = T.StructType([*columns, T.StructField(FILE_BUCKET, T.IntegerType())])
    stored = spark.read.schema(with_bucket).parquet(raw_path).where(F.col(FILE_BUCKET).isin(touched))
    loaded = stored.join(due_paths, "source_file", "left_semi")
    return loaded.select(*columns.names)
