"""Connected components of the company graph linked by calls.

Nodes are (company, role) pairs; each call with both companies links its caller node to its agent node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators.graph import connected_components


def company_components(sessions: DataFrame) -> DataFrame:
    """One row per linked node: role, company, component (smallest company) and component size.

    Nodes are ordered by company, then role, so two components whose smallest
    company text is equal still get their own size.
    """
    links = sessions.where(F.col("caller_company").isNotNull() & F.col("agent_company").isNotNull()).select(
        F.struct(F.col("caller_company").alias("company"), F.lit("caller").alias("role")).alias("a"),
        F.struct(F.col("agent_company").alias("company"), F.lit("agent").alias("role")).alias("b"),
    )
    nodes = connected_components(links)
    sizes = nodes.groupBy("component").agg(F.count("*").alias("size"))
    return nodes.join(sizes, "component").select(
        F.col("node.role").alias("role"), F.col("node.company").alias("company"), F.col("component.company").alias("component"), "size"
    )
