"""Batch loading jobs: landing zone to raw table, uploads, the whole mart build and the daily copy.

Every job takes its locations as arguments; nothing here names a data folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from callscope.operators import marts, quality
from callscope.operators.ordering import head_rows
from callscope.operators.sessions import call_sessions
from callscope.operators.staging import stage_events
from callscope.schemas import RAW_COLUMNS
from callscope.sources.csv_files import read_event_csv, read_event_csv_in_order, read_landing_zone, write_csv
from callscope.sources.landing import list_landing_zone, unread_files
from callscope.sources.scratch import ensure_checkpoint_dir
from callscope.sources.tables import append_table, overwrite_table, swap_in, write_beside


@dataclass
class LoadReport:
    """What a load did: files read and rows written (rows is None when nothing was written).

    ``unread`` names the files and folders that no scan reads because their names begin with ``_`` or a dot.
    """

    files: int
    rows: int | None
    unread: list[str] = field(default_factory=list)


def ingest_landing_zone(spark: SparkSession, root: str, raw_table: str) -> LoadReport:
    """Load every ``.csv`` file of the zone into ``raw_table`` with one overwrite.

    With no matching file the table is left as it is and 0 files are reported.
    The row count is observed while writing, so the data is read once. Unread
    files are looked for meanwhile, so the load doesn't wait for that walk.
    """
    with ThreadPoolExecutor(1) as meanwhile:
        unread = meanwhile.submit(unread_files, spark, root)
        files = list_landing_zone(spark, root).count()
        if files == 0:
            return LoadReport(files=0, rows=None, unread=unread.result())
        loaded = Observation("landing_load")
        rows = read_landing_zone(spark, root).select(*RAW_COLUMNS).observe(loaded, F.count(F.lit(1)).alias("rows"))
        overwrite_table(rows, raw_table)
        return LoadReport(files=files, rows=int(loaded.get["rows"]), unread=unread.result())


def append_csv_upload(spark: SparkSession, csv_path: str, raw_table: str) -> DataFrame:
    """Append one CSV file to ``raw_table``, creating it when absent; a rerun appends again."""
    return append_table(read_event_csv(spark, csv_path).select(*RAW_COLUMNS), raw_table)


@dataclass
class MartBuild:
    """Result of one mart build: the load report, stored tables and the data-test report.

    The tables are None when nothing has ever been loaded.
    """

    load: LoadReport
    staged: DataFrame | None = None
    fct_events: DataFrame | None = None
    fct_calls: DataFrame | None = None
    tests: DataFrame | None = None


class DataTestFailure(RuntimeError):
    """Raised before publishing when a data test fails and the build was asked to stop."""


def build_call_marts(
    spark: SparkSession,
    root: str,
    database: str,
    stop_on_test_failure: bool = False,
    run_tests: bool = True,
) -> MartBuild:
    """Landing files -> raw table -> stored staging -> published fct_events and fct_calls.

    The raw table is overwritten once per run (left unchanged when no file
    matches); staging is stored so both facts read one materialised copy. A
    second run over the same files rewrites the same content. The data tests
    read the new staging and call tables before these take the place of the
    old ones. With ``stop_on_test_failure`` a failure raises, and staging and
    both facts stay as the last build left them.
    """
    raw_name = f"`{database}`.`raw_table`"
    load = ingest_landing_zone(spark, root, raw_name)
    if load.files == 0 and not spark.catalog.tableExists(raw_name):
        return MartBuild(load)
    raw = spark.table(raw_name)
    staged_name, calls_name = f"`{database}`.`stg_deduplicate_raw`", f"`{database}`.`fct_calls`"
    staged = write_beside(stage_events(raw), staged_name)
    calls = write_beside(marts.fct_calls(call_sessions(staged)), calls_name)
    tests = None
    if run_tests:
        ensure_checkpoint_dir(spark)
        # The report is kept, because the tables that it reads are about to change their names.
        tests = quality.data_test_report(raw, staged, marts.fct_events(staged), calls).checkpoint(eager=True)
        if stop_on_test_failure and tests.where(~F.col("passed")).count() > 0:
            raise DataTestFailure("data tests failed; staging, fct_events and fct_calls were not published")
    staged = swap_in(spark, staged_name)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`fct_events` AS SELECT timestamp, call_id, name, event_type, "
              f"transcript, company FROM `{database}`.`stg_deduplicate_raw`")
    return MartBuild(load, staged, spark.table(f"`{database}`.`fct_events`"), swap_in(spark, calls_name), tests)


@dataclass
class DailyCopy:
    copied: DataFrame
    head: DataFrame
    check: DataFrame


def daily_copy_and_head(
    spark: SparkSession, csv_path: str, head_path: str, n: int = 5, copy_path: str | None = None
) -> DailyCopy:
    """Copy a call CSV, write its first ``n`` records (file order) as CSV, then re-read and check the count.

    With ``copy_path`` the copy is also written there (header, no index) as
    part files in record order: the global sort range-partitions the records,
    so part files read in name order give the source order without routing the
    whole file through one task. Only the head, bounded by ``n``, is one file.
    """
    copied = read_event_csv_in_order(spark, csv_path)
    if copy_path is not None:
        write_csv(copied.orderBy("line_no").select(*RAW_COLUMNS), copy_path)
    head = head_rows(copied, ["line_no"], n, rank=None).select(*RAW_COLUMNS)
    write_csv(head, head_path, single_file=True)
    written = read_event_csv(spark, head_path)
    return DailyCopy(copied=copied.select(*RAW_COLUMNS), head=written, check=quality.check_row_count(written, n))


def write_and_check_count(df: DataFrame, path: str, expected: int, label: str = "head_it") -> DataFrame:
    """Write ``df`` as CSV part files, read the folder back and check it holds ``expected`` rows."""
    write_csv(df, path)
    back = df.sparkSession.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    return quality.check_row_count(back, expected, label)


@dataclass
class QuarantineResult:
    loadable: DataFrame
    quarantined: DataFrame


def quarantine_bad_events(raw: DataFrame, loadable_table: str, quarantine_table: str) -> QuarantineResult:
    """Split raw rows by the load tests and store both sides, so bad rows are kept with a reason.

    Loadable rows go to the staging input table and quarantined rows (with the
    first failing reason) to the quarantine table; together they are the input.
    """
    good, bad = quality.split_quarantine(raw)
    return QuarantineResult(overwrite_table(good, loadable_table), overwrite_table(bad, quarantine_table))
