"""Passing threat: how much a player's passes raise the chance of a goal.

The pitch is cut into zones.  A zone is worth the share of its play that ends in a goal, directly or
after accurate passes into other zones.  Spark counts passes and shots by zone; the table of zones is
no larger than the square of their number, whatever the number of events, so their values are
renewed from it on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions import has_tag

ZONES_LONG, ZONES_WIDE = 16, 12
ROUNDS = 50
PASS, SHOT = 8, 10
GOAL, ACCURATE = 101, 1801


def zone(x: Column, y: Column) -> Column:
    """Number of the zone of a place given in percent of the pitch; null outside of it."""
    along = lambda v, n: F.least(F.floor(v * n / 100), F.lit(n - 1))
    inside = x.between(0, 100) & y.between(0, 100)
    return F.when(inside, along(x, ZONES_LONG) * ZONES_WIDE + along(y, ZONES_WIDE)).cast("int")


def zone_values(plays: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Value of every zone from (start, end, goal): ``end`` is set for accurate passes only."""
    n = ZONES_LONG * ZONES_WIDE
    counts = plays.groupBy("start", "end").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("goal").cast("long")).alias("goals"))
    used, goals, moves = np.zeros(n), np.zeros(n), np.zeros((n, n))
    for r in counts.collect():
        used[r["start"]] += r["n"]
        goals[r["start"]] += r["goals"]
        if r["end"] is not None:
            moves[r["start"], r["end"]] += r["n"]
    values = np.zeros(n)
    for _ in range(rounds):
        values = (goals + moves @ values) / np.maximum(used, 1)
    return values


def pass_threat(events: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(player_id, passes, threat) from events with their ``positions``, the start and the end of play.

    Passes need both places on the pitch and shots their start; others are left out.
    """
    place = lambda i: zone(F.get("positions", F.lit(i))["x"], F.get("positions", F.lit(i))["y"])
    is_pass, accurate = F.col("event_type") == PASS, has_tag("tags", ACCURATE)
    plays = (
        events.filter(F.col("event_type").isin(PASS, SHOT))
        .select(
            "player_id", is_pass.alias("is_pass"), accurate.alias("accurate"),
            (~is_pass & accurate & has_tag("tags", GOAL)).alias("goal"), place(0).alias("start"), place(1).alias("target"),
        )
        .filter("start IS NOT NULL AND (NOT is_pass OR target IS NOT NULL)")
        .withColumn("end", F.when(F.col("is_pass") & F.col("accurate"), F.col("target")))
        .checkpoint()
    )
    values = F.array(*[F.lit(float(v)) for v in zone_values(plays, rounds)])
    gain = F.get(values, F.col("end")) - F.get(values, F.col("start"))
    return plays.filter("is_pass").groupBy("player_id").agg(
        F.count(F.lit(1)).alias("passes"), F.coalesce(F.sum(gain), F.lit(0.0)).alias("threat")
    )
