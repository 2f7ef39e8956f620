"""Judge URLs by block and allow rules on hosts and paths.

Every URL is expanded into the expressions that a rule could have: each suffix of its host, by labels, with each
prefix of its path whose length some rule has. Expressions and rules meet on the first bytes of their digests; the full
digest then confirms the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hex digits of a digest on which expressions and rules are joined.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row; input columns of these names are replaced.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains, where the URL's path
    starts with the rule's. Of several, the longest ``host + path`` wins, then the longest host, then the first
    verdict in alphabetical order (``allow`` before ``block``). Without a rule, ``rule`` is null and ``verdict`` is
    ``default``. A null URL, or one without ``://``, has an empty host and path, which no rule fits. Repeated rows
    stay. Rules without a host or verdict are ignored; a null path counts as an empty one.
    """
    added = ["host", "path", "rule", "verdict"]
    judged = pages.select(
        *[c for c in pages.columns if c not in added],
        url_host(F.col(url)).alias("host"),
        url_path(F.col(url)).alias("path"),
    )
    rules = rules.where("host <> '' and verdict is not null").select(
        "host", F.coalesce("path", F.lit("")).alias("path"), "verdict"
    )
    # One number for each different length of a rule's path; paths are short, so this list is too.
    lengths = sorted(r.n for r in rules.select(F.char_length("path").alias("n")).distinct().collect())
    labels = F.split("host", r"\.")
    last = F.size(labels)
    suffixes = F.transform(F.sequence(F.lit(1), last), lambda i: F.array_join(F.slice(labels, i, last), "."))
    prefixes = F.filter(
        F.array(*[F.when(F.char_length("path") >= n, F.substring("path", 1, n)) for n in lengths])
        if lengths else F.array().cast("array<string>"),
        lambda p: p.isNotNull(),
    )
    expressions = (
        judged.select("host", "path")
        .where("host <> ''")
        .distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))
        .withColumn("digest", _digest(F.col("suffix"), F.col("prefix")))
        .select("host", "path", "digest", F.substring("digest", 1, PREFIX_DIGITS).alias("short"))
    )
    digest = _digest(F.col("host"), F.col("path"))
    listed = rules.select(
        F.concat("host", "path").alias("rule"),
        F.char_length("host").alias("host_length"),
        "verdict",
        digest.alias("full"),
        F.substring(digest, 1, PREFIX_DIGITS).alias("short"),
    )
    # The least struct is the longest rule: its lengths are negated.
    order = F.struct(-F.char_length("rule"), -F.col("host_length"), "verdict", "rule")
    matched = (
        expressions.join(listed, "short")
        .where(F.col("digest") == F.col("full"))
        .groupBy("host", "path")
        .agg(F.min(order).alias("best"))
        .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("decided"))
    )
    return (
        judged.join(matched, ["host", "path"], "left")
        .withColumn("verdict", F.coalesce("decided", F.lit(default)))
        .select(*[c for c in judged.columns if c not in ("host", "path")], *added)
    )
