"""What a feed lost: match records, and stretches of the numbered events of a match."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Event numbers are looked through in blocks of this many, so a match of any length is not one task.
BLOCK = 100_000


def missing_stretches(numbers: DataFrame, block: int = BLOCK) -> DataFrame:
    """(match_id, from_seq, to_seq) of every stretch missing between 1 and a match's highest number.

    ``numbers`` has distinct (match_id, seq), counted from 1.  Neighbours are compared within blocks;
    then the last number of each block is compared with the first of the next one that has any.
    """
    blocks = numbers.withColumn("block", F.floor((F.col("seq") - 1) / block))
    within = Window.partitionBy("match_id", "block").orderBy("seq")
    between = Window.partitionBy("match_id").orderBy("block")
    inner = blocks.select("match_id", "seq", F.lag("seq").over(within).alias("before")).filter("before IS NOT NULL")
    outer = (
        blocks.groupBy("match_id", "block")
        .agg(F.min("seq").alias("seq"), F.max("seq").alias("last"))
        .select("match_id", "seq", F.lag("last", 1, 0).over(between).alias("before"))
    )
    return inner.unionAll(outer).filter("seq - before > 1").select(
        "match_id", (F.col("before") + 1).alias("from_seq"), (F.col("seq") - 1).alias("to_seq")
    )


def feed_gaps(events: DataFrame, matches: DataFrame, block: int = BLOCK) -> DataFrame:
    """(match_id, missing, from_seq, to_seq): one row per piece the feed should be sent again.

    ``record`` stands for a match that has events only.  ``events`` stands for a stretch of event
    numbers; it has no end if a recorded match has no numbered event at all.
    """
    seen = (
        events.filter("match_id IS NOT NULL")
        .select("match_id", F.when(F.col("seq") >= 1, F.col("seq")).alias("seq"))
        .distinct()
        .checkpoint()
    )
    numbers = seen.filter("seq IS NOT NULL")
    recorded = matches.select("match_id")
    none = F.lit(None).cast("long")
    piece = lambda df, missing, start, end: df.select(
        "match_id", F.lit(missing).alias("missing"), start.alias("from_seq"), end.alias("to_seq")
    )
    without_record = seen.select("match_id").distinct().join(recorded, "match_id", "left_anti")
    without_events = recorded.join(numbers, "match_id", "left_anti")
    return (
        piece(missing_stretches(numbers, block), "events", F.col("from_seq"), F.col("to_seq"))
        .unionAll(piece(without_record, "record", none, none))
        .unionAll(piece(without_events, "events", F.lit(1).cast("long"), none))
    )
