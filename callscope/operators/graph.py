"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.sources.scratch import ensure_checkpoint_dir

#: A node with more than this share of all link ends is joined by broadcast; there can't be more than its inverse.
HEAVY_SHARE = 1 / 1000


def _directed(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _with_least(links: DataFrame, least: DataFrame, ends: int) -> DataFrame:
    """Add to each link the ``least`` of its node ``a``, without gathering the links of a heavy node in one task."""
    is_heavy = F.col("n") > ends * HEAVY_SHARE
    heavy = F.broadcast(least.where(is_heavy).drop("n"))
    light = links.join(heavy.select("a"), "a", "left_anti").join(least.where(~is_heavy).drop("n"), "a")
    return links.join(heavy, "a").unionByName(light)


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each node in ``links``: ``node`` and its smallest reachable ``component``.

    The ends ``a`` and ``b`` of a link are of one type that can be ordered, structs included. Links with a null end and
    those from a node to itself are ignored; repeated links count once. Without links the result is empty.

    Every round ties a node's larger, then its smaller neighbours to the smallest one, until every node hangs on the
    smallest node of its component. The rounds grow with the logarithm of the graph's diameter. Each is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = _directed(links).checkpoint()
    count, state = links.count(), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
        least = least.select("a", F.least("a", "least").alias("least"), "n")
        larger = _with_least(both.where("b > a"), least, 2 * count)
        links = _directed(larger.select(F.col("b").alias("a"), F.col("least").alias("b"))).checkpoint()
        least = links.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
        smaller = _with_least(links, least, links.count()).where("b <> least")
        tied = smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = _directed(tied.unionByName(least.select("a", F.col("least").alias("b")))).checkpoint()
        now = links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        count, state = now[0], now
    hung = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return hung.unionByName(roots)
