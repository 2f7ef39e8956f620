"""Locate the stored input tables of a data folder.

A data folder holds one Parquet table per relation (``call_events.parquet``,
``landing_files.parquet``, ...). ``landed_events`` gives the raw table exactly
as a CSV landing load produces it, which is the input of the staging model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions import blank_to_null
from callscope.schemas import RAW_COLUMNS

CSV_SUFFIX = ".csv"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one stored relation of ``data_dir`` by name."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def call_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered event record, all text, with its landing file and position."""
    return load(spark, data_dir, "call_events")


def is_csv_path(path_col: str = "source_file"):
    """Exact lower-case ``.csv`` suffix, as the landing load selects files."""
    return F.col(path_col).endswith(CSV_SUFFIX)


def csv_event_rows(events: DataFrame) -> DataFrame:
    """Records of ``.csv`` landing files only; other files are never loaded."""
    return events.where(is_csv_path("source_file"))


def as_loaded(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The six raw text columns as a CSV load reads them: an empty field is NULL."""
    return events.select(*[blank_to_null(c).alias(c) for c in RAW_COLUMNS], *keep)


def landed_events(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The raw table a full landing load yields: ``.csv`` records, empty fields NULL."""
    return as_loaded(csv_event_rows(call_events(spark, data_dir)), keep)
