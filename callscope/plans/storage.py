"""Where jobs store their tables: a database under the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.sources.scratch import ensure_checkpoint_dir
from callscope.sources.tables import ensure_database, overwrite_table

JOB_DATABASE = "callscope"


def job_database(spark: SparkSession, database: str = JOB_DATABASE) -> str:
    """Create (once per session) and return the database that holds the jobs' stored tables."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    ensure_database(spark, database, f"{root}/warehouse/{database}.db")
    return database


def store(df: DataFrame, table: str, database: str = JOB_DATABASE) -> DataFrame:
    """Replace ``database.table`` with ``df`` and return the stored table."""
    db = job_database(df.sparkSession, database)
    return overwrite_table(df, f"`{db}`.`{table}`")
