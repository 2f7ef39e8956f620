"""Per-group quantiles: exact (linear interpolation) and approximate.

``exact_percentiles`` never gathers a group's values in one task or one
aggregation buffer. Values are first reduced to (group, value, count); the
result is range-partitioned by (group, value) so a large group spans many
partitions; ranks come from a running count inside each partition plus the
counts of the same group in earlier partitions (one row per partition and
group). The values at the two ranks around each target position are then
picked by a combinable aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.sources.scratch import ensure_checkpoint_dir


def exact_percentiles(
    df: DataFrame,
    group: list[str],
    value: str,
    probs: dict[str, float],
    count_name: str = "calls",
) -> DataFrame:
    """Exact p-quantiles per group at position 1 + p(n - 1), linearly interpolated.

    NULL values are left out; NULL group keys form their own group. Returns the
    group columns, ``count_name`` (n) and one double column per entry of ``probs``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    vals = df.where(F.col(value).isNotNull()).select(
        F.struct(*group).alias("_g"), F.col(value).alias("_v")
    )
    counted = vals.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c"))
    # Checkpointing fixes each row's range partition for both uses below.
    ranged = (
        counted.repartitionByRange("_g", "_v")
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    in_part = Window.partitionBy("_part", "_g").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_cum", F.sum("_c").over(in_part))
    per_part = ranged.groupBy("_part", "_g").agg(F.sum("_c").alias("_pn"))
    offsets = per_part.select(
        "_part",
        "_g",
        F.coalesce(
            F.sum("_pn").over(
                Window.partitionBy("_g").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_off"),
        F.sum("_pn").over(Window.partitionBy("_g")).alias("_n"),
    )
    ranked = local.join(offsets, ["_part", "_g"]).select(
        "_g",
        "_n",
        F.col("_v").cast("double").alias("_v"),
        (F.col("_off") + F.col("_cum") - F.col("_c") + 1).alias("_lo"),
        (F.col("_off") + F.col("_cum")).alias("_hi"),
    )
    aggs = []
    for name, p in probs.items():
        # 0-based position p(n - 1); ranks are 1-based, so the neighbours are floor + 1 and ceil + 1.
        pos = F.lit(float(p)) * (F.col("_n") - 1).cast("double")
        below = F.floor(pos) + 1
        above = F.ceil(pos) + 1
        aggs.append(F.max(F.when((F.col("_lo") <= below) & (below <= F.col("_hi")), F.col("_v"))).alias(f"_{name}_a"))
        aggs.append(F.max(F.when((F.col("_lo") <= above) & (above <= F.col("_hi")), F.col("_v"))).alias(f"_{name}_b"))
        aggs.append(F.max(pos - F.floor(pos)).alias(f"_{name}_f"))
    picked = ranked.groupBy("_g").agg(F.max("_n").alias("_n"), *aggs)
    outs = [
        (F.col(f"_{n}_a") * (1 - F.col(f"_{n}_f")) + F.col(f"_{n}_b") * F.col(f"_{n}_f")).alias(n)
        for n in probs
    ]
    return picked.select(
        *[F.col(f"_g.{c}").alias(c) for c in group],
        F.col("_n").cast("long").alias(count_name),
        *outs,
    )


def approx_percentiles(
    df: DataFrame,
    group: list[str],
    value: str,
    probs: dict[str, float],
    accuracy: int = 10_000,
    count_name: str = "calls",
) -> DataFrame:
    """Approximate p-quantiles per group from mergeable sketches (rank error about 1/accuracy)."""
    vals = df.where(F.col(value).isNotNull())
    names = list(probs)
    q = F.percentile_approx(F.col(value), [float(probs[n]) for n in names], accuracy)
    out = vals.groupBy(*group).agg(F.count(F.lit(1)).alias(count_name), q.alias("_q"))
    return out.select(
        *group, count_name, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)]
    )
