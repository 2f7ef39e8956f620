"""Publish calls for BI tools: a call table with keys to a company and a person table.

Companies and persons are listed once, however they are spelled, and keep their keys when the tables are built again with
later calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators.hygiene import normalized_key
from callscope.operators.ordering import numbered
from callscope.plans.models import sessions
from callscope.plans.storage import job_database
from callscope.sources.scratch import ensure_checkpoint_dir
from callscope.sources.tables import overwrite_table

SIDES = ("agent", "caller")
COMPANY = ["plain_company"]
PERSON = ["plain_company", "plain_name"]


def _usual_spelling(uses: DataFrame, identity: list[str], spelling: str) -> DataFrame:
    """The spelling used most often for each identity; of equally frequent ones, the first in binary order."""
    counts = uses.groupBy(*identity, spelling).agg(F.count("*").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("n"), F.col(spelling).alias("spelling")))
    return counts.groupBy(*identity).agg(best["spelling"].alias(spelling))


def _with_keys(found: DataFrame, table: str, identity: list[str], label: str, key: str) -> DataFrame:
    """``found`` and what the stored table holds besides, with stored keys where there are any and new numbers elsewhere."""
    spark = found.sparkSession
    if not spark.catalog.tableExists(table):
        return numbered(found, identity, key)
    stored = spark.table(table).select(*identity, key, F.col(label).alias("_stored"))
    rows = found.join(stored, identity, "full").select(*identity, key, F.coalesce(label, "_stored").alias(label)).checkpoint()
    last = rows.agg(F.max(key)).first()[0] or 0
    new = numbered(rows.where(F.col(key).isNull()).drop(key), identity, key)
    return rows.where(F.col(key).isNotNull()).unionByName(new.withColumn(key, F.col(key) + last))


def publish_star_schema(calls: DataFrame, database: str) -> DataFrame:
    """Store ``companies``, ``persons`` and ``calls`` in ``database``; return the calls joined back from the three tables.

    Names are the same if they differ only in case and outer spaces; blank ones count as missing. A person is a name within
    a company, or within none. A missing company or person has no key. Each call gives one row, whatever is missing.
    """
    spark = calls.sparkSession
    ensure_checkpoint_dir(spark)
    companies, persons, facts = (f"`{database}`.`{t}`" for t in ("companies", "persons", "calls"))
    plain = {f"{s}_plain_{c}": F.coalesce(normalized_key(f"{s}_{f}"), F.lit(""))
             for s in SIDES for c, f in (("company", "company"), ("name", "name"))}
    calls = calls.withColumns(plain)
    both = F.explode(F.array(*[
        F.struct(
            F.col(f"{s}_plain_company").alias("plain_company"), F.trim(f"{s}_company").alias("company"),
            F.col(f"{s}_plain_name").alias("plain_name"), F.trim(f"{s}_name").alias("name"),
        )
        for s in SIDES
    ]))
    uses = calls.select(both.alias("use")).select("use.*")
    named = _usual_spelling(uses.where("plain_company != ''"), COMPANY, "company")
    overwrite_table(_with_keys(named, companies, COMPANY, "company", "company_key"), companies)
    named = _usual_spelling(uses.where("plain_name != ''"), PERSON, "name")
    overwrite_table(_with_keys(named, persons, PERSON, "name", "person_key"), persons)

    keyed = calls
    for s in SIDES:
        company = spark.table(companies).select(F.col("plain_company").alias(f"{s}_plain_company"), F.col("company_key").alias(f"{s}_company_key"))
        person = spark.table(persons).select(*[F.col(c).alias(f"{s}_{c}") for c in PERSON], F.col("person_key").alias(f"{s}_key"))
        keyed = keyed.join(company, f"{s}_plain_company", "left").join(person, [f"{s}_{c}" for c in PERSON], "left")
    keys = [f"{s}_{k}" for s in SIDES for k in ("key", "company_key")]
    stored = overwrite_table(keyed.select("call_id", *keys, "started_at", "ended_at", "duration_seconds", "is_hangup"), facts)

    shown = []
    for s in SIDES:
        person = spark.table(persons).select(F.col("person_key").alias(f"{s}_key"), F.col("name").alias(f"{s}_name"))
        company = spark.table(companies).select(F.col("company_key").alias(f"{s}_company_key"), F.col("company").alias(f"{s}_company"))
        stored = stored.join(person, f"{s}_key", "left").join(company, f"{s}_company_key", "left")
        shown += [f"{s}_key", f"{s}_name", f"{s}_company_key", f"{s}_company"]
    return stored.select("call_id", *shown, "started_at", "ended_at", "duration_seconds", "is_hangup")


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """All call facts as a star of calls, companies and persons."""
    return publish_star_schema(sessions(spark, data_dir), job_database(spark, "callscope_star"))
