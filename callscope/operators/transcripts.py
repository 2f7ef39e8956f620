"""What is said in calls: words by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.sources.scratch import ensure_checkpoint_dir

#: Everything between two words; words are runs of letters and combining marks.
BETWEEN_WORDS = r"[^\p{L}\p{M}]+"


def transcript_word_trends(staged: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per word and week, the share of the week's calls in which it is spoken, and that share in the week before.

    A call belongs to the week, from Monday, in which it started; calls without a key, a start or a transcript are left
    out. Case doesn't count, and a word counts once a call. ``prev_share`` is 0 where the week before has calls without
    the word, and null where it has no calls.
    """
    ensure_checkpoint_dir(staged.sparkSession)
    weeks = sessions.where("call_id is not null and started_at is not null").select(
        "call_id", F.date_trunc("week", "started_at").cast("date").alias("week_start")
    )
    # The empty word stands for the call itself, so its counts are the calls of each week.
    words = F.array_distinct(F.concat(F.split(F.lower("transcript"), BETWEEN_WORDS), F.array(F.lit(""))))
    spoken = staged.where("call_id is not null and transcript is not null").select("call_id", words.alias("words"))
    counts = (
        spoken.join(weeks, "call_id")
        .select("call_id", "week_start", F.explode("words").alias("word"))
        .distinct()
        .groupBy("word", "week_start")
        .agg(F.count("*").alias("calls"))
        .checkpoint()
    )
    totals = counts.where("word = ''").select("week_start", F.col("calls").alias("all_calls"))
    before = totals.select(F.date_add("week_start", 7).alias("week_start"), F.col("all_calls").alias("all_before"))
    in_order = Window.partitionBy("word").orderBy("week_start")
    is_next = F.lag("week_start").over(in_order) == F.date_sub("week_start", 7)
    calls_before = F.when(is_next, F.lag("calls").over(in_order)).otherwise(0)
    return (
        counts.where("word != ''")
        .withColumn("calls_before", calls_before)
        .join(totals.join(before, "week_start", "left"), "week_start")
        .select(
            "word", "week_start", "calls",
            (F.col("calls") / F.col("all_calls")).alias("share"),
            (F.col("calls_before") / F.col("all_before")).alias("prev_share"),
        )
    )
