"""Carry out erasure requests on stored raw events."""

from __future__ import annotations

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from callscope.operators.hygiene import erased
from callscope.sources.tables import swap_in, write_beside


def erase_company_data(spark: SparkSession, table: str, company: str) -> int:
    """Remove a company's personal names and its calls' transcripts from a stored raw table; return the rows changed.

    The new content is written beside the table and takes its place when complete. The old files are deleted for good, also
    past a trash folder. Erasing again changes nothing.
    """
    seen = Observation()
    rows = erased(spark.table(table), company).observe(seen, F.count_if("changed").alias("rows"))
    write_beside(rows.drop("changed"), table)
    swap_in(spark, table, purge=True)
    return seen.get["rows"]
