"""Call activity over time: volumes, funnel, answer delay, order checks, open and
concurrent calls, and late deliveries.

All of these are combinable aggregates keyed by a call, a company or a date,
so hot companies are reduced map-side before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions import (
    coerce_boolean,
    coerce_numeric,
    fill_unknown,
    hour_start,
    safe_ratio,
    seconds_between,
)
from callscope.sources.scratch import ensure_checkpoint_dir
from callscope.operators.sequence import time_bucket
from callscope.schemas import CALL_ANSWERED, CALL_ENDED, CALL_INITIATED, INFORMATION_PROVIDED, RAW_COLUMNS

DAY_SECONDS = 86_400


def _started_calls(sessions: DataFrame) -> DataFrame:
    """Calls with a key and a start, with report cleaning applied to the caller fields."""
    return sessions.where(F.col("call_id").isNotNull() & F.col("started_at").isNotNull()).select(
        "call_id",
        "started_at",
        "agent_company",
        fill_unknown("caller_company").alias("caller_company"),
        F.col("caller_name"),
        coerce_numeric("duration_seconds").alias("duration_seconds"),
        coerce_boolean("is_hangup").alias("is_hangup"),
    )


def daily_call_volume(sessions: DataFrame) -> DataFrame:
    """Per start date and cleaned caller company: calls, hang-ups, mean and total length."""
    calls = _started_calls(sessions)
    total = F.sum("duration_seconds").cast("double")
    return calls.groupBy(F.to_date("started_at").alias("call_date"), "caller_company").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("is_hangup")).alias("hangups"),
        (total / F.count(F.lit(1))).alias("avg_duration_seconds"),
        total.alias("total_duration_seconds"),
    )


def hourly_call_volume(sessions: DataFrame) -> DataFrame:
    """Calls started per (weekday 1=Monday..7=Sunday, hour of day)."""
    calls = sessions.where(F.col("call_id").isNotNull() & F.col("started_at").isNotNull())
    return calls.groupBy(
        (F.weekday("started_at") + 1).cast("int").alias("weekday"),
        F.hour("started_at").cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("caller_name").alias("answered"),
        F.count_if(F.col("is_hangup")).alias("hangups"),
    )


def busiest_hour_by_company(sessions: DataFrame) -> DataFrame:
    """For each cleaned caller company, the clock hour with most starts; ties go to the earliest."""
    per_hour = _started_calls(sessions).groupBy(
        "caller_company", hour_start("started_at").alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("calls"))
    best = per_hour.groupBy("caller_company").agg(
        F.min(F.struct((-F.col("calls")).alias("neg_calls"), F.col("hour_start"))).alias("_best")
    )
    return best.select(
        "caller_company",
        F.col("_best.hour_start").alias("hour_start"),
        (-F.col("_best.neg_calls")).cast("long").alias("calls"),
    )


def rolling_hangup_rate(daily: DataFrame, days: int = 7) -> DataFrame:
    """Per company and day: calls, hang-ups and their rate over the trailing ``days`` days.

    The window runs over one row per (company, day), so its partitions are
    bounded by the number of days, whatever a company's call volume.
    """
    w = (
        Window.partitionBy("caller_company")
        .orderBy(F.unix_date("call_date"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "caller_company",
        "call_date",
        F.sum("calls").over(w).cast("long").alias("calls_7d"),
        F.sum("hangups").over(w).cast("long").alias("hangups_7d"),
    ).withColumn("hangup_rate_7d", safe_ratio("hangups_7d", "calls_7d"))


def _per_call_stages(staged: DataFrame) -> DataFrame:
    et = F.col("event_type")
    ts = F.col("timestamp")
    return staged.where(F.col("call_id").isNotNull()).groupBy("call_id").agg(
        F.max(et == CALL_INITIATED).alias("has_initiated"),
        F.max(et == CALL_ANSWERED).alias("has_answered"),
        F.max(et == INFORMATION_PROVIDED).alias("has_informed"),
        F.max(et == CALL_ENDED).alias("has_ended"),
        F.max(F.when(et == CALL_INITIATED, ts)).alias("started_at"),
        F.max(F.when(et == CALL_ENDED, ts)).alias("ended_at"),
    )


def call_funnel(staged: DataFrame, hangup_threshold_seconds: int = 15) -> DataFrame:
    """How many calls reach each stage, in stage order 1..5.

    'completed' counts calls that ended and were not hang-ups, by the
    session rules (a start is needed and the length must reach the threshold).
    """
    per_call = _per_call_stages(staged)
    completed = (
        F.col("ended_at").isNotNull()
        & F.col("started_at").isNotNull()
        & (seconds_between("started_at", "ended_at") >= hangup_threshold_seconds)
    )
    totals = per_call.agg(
        F.count_if(F.col("has_initiated")).alias("initiated"),
        F.count_if(F.col("has_answered")).alias("answered"),
        F.count_if(F.col("has_informed")).alias("information_provided"),
        F.count_if(F.col("has_ended")).alias("ended"),
        F.count_if(completed).alias("completed"),
    )
    stages = ["initiated", "answered", "information_provided", "ended", "completed"]
    stack = ", ".join(f"{i + 1}, '{s}', `{s}`" for i, s in enumerate(stages))
    return totals.selectExpr(f"stack({len(stages)}, {stack}) as (stage_no, stage, calls)").select(
        F.col("stage_no").cast("int"), "stage", F.col("calls").cast("long")
    )


def answer_delay_by_company(staged: DataFrame) -> DataFrame:
    """Seconds from first start to first answer per call, summarised per agent company."""
    et = F.col("event_type")
    ts = F.col("timestamp")
    per_call = staged.where(F.col("call_id").isNotNull()).groupBy("call_id").agg(
        F.min(F.when(et == CALL_INITIATED, ts)).alias("start"),
        F.min(F.when(et == CALL_ANSWERED, ts)).alias("answer"),
        F.max(F.when(et == CALL_INITIATED, F.col("company"))).alias("agent_company"),
    )
    delays = per_call.where(F.col("answer") >= F.col("start")).select(
        "agent_company", seconds_between("start", "answer").alias("delay")
    )
    return delays.groupBy("agent_company").agg(
        F.count(F.lit(1)).alias("answered_calls"),
        (F.sum("delay").cast("double") / F.count(F.lit(1))).alias("avg_delay_seconds"),
        F.max("delay").cast("double").alias("max_delay_seconds"),
    )


def event_order_violations(staged: DataFrame) -> DataFrame:
    """Calls whose stage times contradict the stage order; a comparison with NULL is false."""
    et = F.col("event_type")
    ts = F.col("timestamp")
    per_call = (
        staged.where(F.col("call_id").isNotNull() & ts.isNotNull())
        .groupBy("call_id")
        .agg(
            F.min(F.when(et == CALL_INITIATED, ts)).alias("first_init"),
            F.min(F.when(et == CALL_ANSWERED, ts)).alias("first_answer"),
            F.max(F.when(et == CALL_ENDED, ts)).alias("last_end"),
        )
    )
    flags = per_call.select(
        "call_id",
        F.coalesce(F.col("first_answer") < F.col("first_init"), F.lit(False)).alias("answer_before_start"),
        F.coalesce(F.col("last_end") < F.col("first_init"), F.lit(False)).alias("end_before_start"),
        F.coalesce(F.col("last_end") < F.col("first_answer"), F.lit(False)).alias("end_before_answer"),
    )
    return flags.where(F.col("answer_before_start") | F.col("end_before_start") | F.col("end_before_answer"))


def open_calls(sessions: DataFrame) -> DataFrame:
    """Started calls that never ended, with seconds open at the end of the data.

    The end of the data is one scalar (the latest start or end of any call),
    planned as a scalar subquery, so no rows travel to the driver. The calls
    are checkpointed first so the scalar and the rows share one computation.
    """
    ensure_checkpoint_dir(sessions.sparkSession)
    sessions = sessions.select(
        "call_id", "agent_name", "caller_name", "caller_company", "started_at", "ended_at"
    ).checkpoint(eager=True)
    as_of = sessions.agg(F.max(F.greatest("started_at", "ended_at"))).scalar()
    return sessions.where(
        F.col("call_id").isNotNull() & F.col("started_at").isNotNull() & F.col("ended_at").isNull()
    ).select(
        "call_id",
        "agent_name",
        "caller_name",
        "caller_company",
        "started_at",
        seconds_between(F.col("started_at"), as_of).alias("open_seconds"),
    )


def peak_concurrent_calls(sessions: DataFrame, slice_seconds: int = 60) -> DataFrame:
    """Per agent company and date, the most of its calls in progress at one instant.

    A call is in progress on [started_at, ended_at) and is cut into one piece
    per date it touches. Each piece adds +1 at its start and -1 at its end
    (ends sort before starts at the same instant); the running sum's maximum
    is the peak. The sweep runs per (company, date, ``slice_seconds`` slice);
    one row per slice (its net change and its highest local running sum)
    carries the level across slices, so even the busiest company-day is spread
    over many tasks.
    """
    calls = sessions.where(
        F.col("call_id").isNotNull()
        & F.col("started_at").isNotNull()
        & F.col("ended_at").isNotNull()
        & (F.col("ended_at") >= F.col("started_at"))
    ).select("agent_company", "started_at", "ended_at")
    last_day = F.to_date(F.col("ended_at") - F.expr("INTERVAL 1 MICROSECOND"))
    days = calls.select(
        "agent_company", "started_at", "ended_at",
        F.explode(
            F.sequence(F.to_date("started_at"), F.greatest(F.to_date("started_at"), last_day))
        ).alias("call_date"),
    )
    day_start = F.col("call_date").cast("timestamp_ntz")
    next_day = F.date_add("call_date", 1).cast("timestamp_ntz")
    pieces = days.select(
        "agent_company",
        "call_date",
        F.greatest("started_at", day_start).alias("piece_start"),
        F.least("ended_at", next_day).alias("piece_end"),
    )
    deltas = pieces.select(
        "agent_company", "call_date",
        F.explode(
            F.array(
                F.struct(F.col("piece_start").alias("at"), F.lit(1).alias("delta")),
                F.struct(F.col("piece_end").alias("at"), F.lit(-1).alias("delta")),
            )
        ).alias("e"),
    ).select("agent_company", "call_date", "e.at", "e.delta", time_bucket("e.at", slice_seconds).alias("slice"))
    in_slice = (
        Window.partitionBy("agent_company", "call_date", "slice")
        .orderBy("at", "delta")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    slices = (
        deltas.withColumn("level", F.sum("delta").over(in_slice))
        .groupBy("agent_company", "call_date", "slice")
        .agg(F.sum("delta").alias("net"), F.max("level").alias("high"))
    )
    before = (
        Window.partitionBy("agent_company", "call_date")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = slices.withColumn("offset", F.coalesce(F.sum("net").over(before), F.lit(0)))
    return carried.groupBy("agent_company", "call_date").agg(
        F.max(F.col("offset") + F.col("high")).cast("long").alias("peak_calls")
    )


def agent_busy_time(sessions: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Per agent and start date: calls, time on at least one of them, and time on two or more at once.

    A call is in progress on [started_at, ended_at) and counts wholly for its start date. Starts and ends are swept per slice
    of time; each slice keeps how long it stood at each level, so a busy agent's day is spread over tasks, and one row a slice
    carries the level on. The time between the last change in a slice and the first in the next one is added there.
    """
    agent = ["agent_company", "agent_name", "call_date"]
    calls = sessions.where(
        F.col("call_id").isNotNull() & F.col("agent_name").isNotNull() & (F.col("ended_at") > F.col("started_at"))
    ).withColumn("call_date", F.to_date("started_at"))
    ends = F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(1).alias("delta"), F.lit(1).alias("calls")),
        F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("delta"), F.lit(0).alias("calls")),
    )
    changes = (
        calls.select(*agent, F.explode(ends).alias("e"))
        .groupBy(*agent, F.col("e.at").alias("at"))
        .agg(F.sum("e.delta").alias("delta"), F.sum("e.calls").alias("calls"))
        .withColumn("slice", time_bucket("at", slice_seconds))
    )
    in_slice = Window.partitionBy(*agent, "slice").orderBy("at")
    levels = (
        changes.withColumn("level", F.sum("delta").over(in_slice))
        .withColumn("seconds", seconds_between("at", F.lead("at").over(in_slice)))
        .groupBy(*agent, "slice", "level")
        .agg(*[F.sum(c).alias(c) for c in ("seconds", "delta", "calls")], F.min("at").alias("first"), F.max("at").alias("last"))
    )
    slices = levels.groupBy(*agent, "slice").agg(
        F.collect_list(F.struct("level", "seconds")).alias("spent"),
        *[F.sum(c).alias(c) for c in ("delta", "calls")], F.min("first").alias("first"), F.max("last").alias("last"),
    )
    by_slice = Window.partitionBy(*agent).orderBy("slice")
    before = F.coalesce(F.sum("delta").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    gap = seconds_between(F.lag("last").over(by_slice), F.col("first"))

    def spent_at(least: int):
        inside = F.aggregate(
            F.filter("spent", lambda s: (s.level + F.col("before") >= least) & s.seconds.isNotNull()),
            F.lit(0).cast("decimal(38,6)"), lambda total, s: (total + s.seconds).cast("decimal(38,6)"),
        )
        return inside + F.when(F.col("before") >= least, F.coalesce("gap", F.lit(0))).otherwise(0)

    return (
        slices.withColumns({"before": before, "gap": gap})
        .withColumns({"busy": spent_at(1), "overlap": spent_at(2)})
        .groupBy(*agent)
        .agg(
            F.sum("calls").cast("long").alias("calls"),
            F.sum("busy").cast("decimal(20,6)").alias("busy_seconds"),
            F.sum("overlap").cast("decimal(20,6)").alias("overlap_seconds"),
        )
    )


def late_events(typed_rows: DataFrame, listing: DataFrame, late_after_seconds: int = DAY_SECONDS) -> DataFrame:
    """Events whose landing file was modified more than a day after the event, per file date.

    ``typed_rows`` holds parsed ``timestamp`` and ``source_file``; ``listing``
    holds ``path`` and ``modified_at``. The listing has one row per file and
    is joined on the file path, leaving the broadcast decision to the planner
    and its size statistics.
    """
    events = typed_rows.where(F.col("timestamp").isNotNull()).select("timestamp", "source_file")
    files = listing.select(F.col("path").alias("source_file"), "modified_at")
    lagged = events.join(files, "source_file").select(
        F.to_date("modified_at").alias("file_date"),
        seconds_between("timestamp", "modified_at").alias("lag"),
    )
    return lagged.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag") > late_after_seconds).alias("late_events"),
        F.floor(F.max("lag")).cast("long").alias("max_lag_seconds"),
    )


def calls_by_landing_file(raw_rows: DataFrame) -> DataFrame:
    """Per landing file: its records and the calls it touches, opens, completes or only updates.

    ``raw_rows`` holds loaded ``source_file``, ``call_id`` and ``event_type``.
    A file opens a call when it holds a ``call_initiated`` record of the call
    and completes it when it holds a ``call_ended`` record; any other call with
    records in the file is only updated by it (late answers and transcripts,
    partial re-sends). This sizes what re-delivering or dropping a file would
    change. Records without a call key are counted apart. Rows are reduced per
    (file, call) before the per-file totals, so one file holding a large share
    of the rows is spread over its calls.
    """
    per_call = raw_rows.groupBy("source_file", "call_id").agg(
        F.count(F.lit(1)).alias("_records"),
        (F.count_if(F.col("event_type") == CALL_INITIATED) > 0).alias("_opens"),
        (F.count_if(F.col("event_type") == CALL_ENDED) > 0).alias("_ends"),
    )
    keyed = F.col("call_id").isNotNull()
    return per_call.groupBy("source_file").agg(
        F.sum("_records").cast("long").alias("records"),
        F.count("call_id").alias("calls"),
        F.count_if(keyed & F.col("_opens")).alias("opened"),
        F.count_if(keyed & F.col("_ends")).alias("completed"),
        F.count_if(keyed & ~F.col("_opens") & ~F.col("_ends")).alias("updated_only"),
        F.coalesce(F.sum(F.when(~keyed, F.col("_records"))), F.lit(0)).cast("long").alias("keyless_records"),
    )


def redelivered_files(raw_rows: DataFrame) -> DataFrame:
    """Per landing file: how many of its records other files also hold, and which file it copies.

    ``raw_rows`` holds the six loaded text columns, ``record_no`` and
    ``source_file``. Two records are the same delivery when all six fields
    (NULL equal to NULL) and ``record_no`` agree. Each record's first holder
    is the smallest file path holding it. ``copy_of`` is the earlier holder
    that the file shares most records with (ties: smaller path), and
    ``full_copy`` says every record of the file is in that one file, as for
    a re-sent file.

    No file pairs are formed: first holders come from one combinable
    aggregate per record, joined back on the record, and counts are taken per
    (file, first holder). A record copied into very many files is one hot
    join key with a single row on the aggregated side, which adaptive skew
    handling splits.
    """
    identity = [*RAW_COLUMNS, "record_no"]
    rows = raw_rows.select(*identity, "source_file").alias("r")
    firsts = (
        raw_rows.groupBy(*identity)
        .agg(F.min("source_file").alias("first_file"), F.count(F.lit(1)).alias("holders"))
        .alias("f")
    )
    held = rows.join(firsts, [F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}")) for c in identity]).select(
        F.col("r.source_file").alias("source_file"), "f.first_file", "f.holders"
    )
    per_first = held.groupBy("source_file", "first_file").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("holders") > 1).alias("_shared")
    )
    earlier = F.col("first_file") != F.col("source_file")
    per_file = per_first.groupBy("source_file").agg(
        F.sum("_n").cast("long").alias("records"),
        F.sum("_shared").cast("long").alias("shared_records"),
        F.min(F.when(earlier, F.struct((-F.col("_n")).alias("neg_n"), F.col("first_file").alias("file")))).alias("_best"),
    )
    copied = F.coalesce(-F.col("_best.neg_n"), F.lit(0)).cast("long")
    return per_file.select(
        "source_file",
        "records",
        "shared_records",
        F.col("_best.file").alias("copy_of"),
        copied.alias("copied_records"),
        (copied == F.col("records")).alias("full_copy"),
    )
