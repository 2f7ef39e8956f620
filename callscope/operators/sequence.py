"""Ordered sequences inside groups without sending a whole group to one task.

A plain window partitioned by caller puts every call of a very frequent
caller in one task. Here rows are split into (group, time bucket) slices: the
window runs per slice, and one row per slice (its size and last element)
carries the position and the predecessor across slice borders. The slice
table has at most one row per group and bucket, so the cross-slice window
stays small even for the hottest group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.sources.scratch import ensure_checkpoint_dir

DEFAULT_BUCKET_SECONDS = 3_600


def time_bucket(ts: str | Column, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Whole ``bucket_seconds`` periods since the epoch for a zone-less timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor((t - epoch).cast("decimal(20,6)") / F.lit(bucket_seconds)).cast("long")


def sequence_in_groups(
    df: DataFrame,
    group: list[str],
    ts: str,
    tie: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Number each group's rows by (``ts``, ``tie``) and attach the predecessor.

    Adds ``seq`` (1-based), ``prev_ts`` and ``prev_tie`` (NULL for a group's
    first row) and the internal slice columns ``_g`` and ``_b``. ``ts`` must
    not be NULL and (``ts``, ``tie``) must be unique within a group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Stored once: the per-slice windows and the per-slice summary both read it.
    rows = (
        df.withColumn("_g", F.struct(*group))
        .withColumn("_b", time_bucket(ts, bucket_seconds))
        .checkpoint(eager=True)
    )
    slice_w = Window.partitionBy("_g", "_b").orderBy(ts, tie)
    local = (
        rows.withColumn("_local", F.row_number().over(slice_w))
        .withColumn("_prev_ts_local", F.lag(ts).over(slice_w))
        .withColumn("_prev_tie_local", F.lag(tie).over(slice_w))
    )
    slices = rows.groupBy("_g", "_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.struct(F.col(ts).alias("ts"), F.col(tie).alias("tie"))).alias("_last"),
    )
    group_w = Window.partitionBy("_g").orderBy("_b")
    carried = slices.select(
        "_g",
        "_b",
        F.coalesce(
            F.sum("_n").over(group_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lag("_last").over(group_w).alias("_prev_last"),
    )
    joined = local.join(carried, ["_g", "_b"])
    first_in_slice = F.col("_local") == 1
    return joined.select(
        *df.columns,
        "_g",
        "_b",
        (F.col("_offset") + F.col("_local")).cast("long").alias("seq"),
        F.when(first_in_slice, F.col("_prev_last.ts")).otherwise(F.col("_prev_ts_local")).alias("prev_ts"),
        F.when(first_in_slice, F.col("_prev_last.tie")).otherwise(F.col("_prev_tie_local")).alias("prev_tie"),
    )


def runs_in_groups(
    sequenced: DataFrame,
    ts: str,
    tie: str,
    starts_run: Column,
) -> DataFrame:
    """Split each group's sequence into runs that begin where ``starts_run`` is true.

    ``sequenced`` comes from ``sequence_in_groups``; the first row of a group
    must start a run. Adds ``run_id`` (the ``tie`` of the run's first row) and
    ``run_pos`` (1-based). The latest run start is found inside each slice and
    carried across slices through one row per slice, like the positions.
    """
    flagged = sequenced.withColumn("_start", starts_run).checkpoint(eager=True)
    start_mark = F.when(F.col("_start"), F.struct(F.col("seq").alias("seq"), F.col(tie).alias("tie")))
    slice_w = (
        Window.partitionBy("_g", "_b").orderBy(ts, tie).rowsBetween(Window.unboundedPreceding, 0)
    )
    local = flagged.withColumn("_local_start", F.max(start_mark).over(slice_w))
    slice_starts = flagged.groupBy("_g", "_b").agg(F.max(start_mark).alias("_slice_start"))
    carried = slice_starts.select(
        "_g",
        "_b",
        F.max("_slice_start")
        .over(Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carried_start"),
    )
    joined = local.join(carried, ["_g", "_b"])
    run_start = F.coalesce(F.col("_local_start"), F.col("_carried_start"))
    keep = [c for c in sequenced.columns]
    return joined.select(
        *keep,
        run_start.getField("tie").alias("run_id"),
        (F.col("seq") - run_start.getField("seq") + 1).cast("long").alias("run_pos"),
    )
