"""Pair chemistry and win chances of played matches.

Pairs are formed per match by an equi-join of the match's participants on
``match_id`` with ``p <= q``; a match fields at most two squads, so each match
yields a few hundred pairs and the join never spans matches.  Chemistry is 0.5 plus
the pair's signed steps, and its history is a running sum in a window per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.metrics import LITERAL

START = 0.5


def player_pairs(facts: DataFrame, rules: str = LITERAL) -> DataFrame:
    """Per match, every participant pair p <= q: teammate flag and signed chemistry step."""
    a = facts.select("match_id", F.col("player_id").alias("p"), F.col("team_id").alias("tp"), F.col("delta").alias("dp"))
    b = facts.select("match_id", F.col("player_id").alias("q"), F.col("team_id").alias("tq"), F.col("delta").alias("dq"))
    pairs = a.join(b, "match_id").filter(F.col("p") <= F.col("q"))
    teammate = F.coalesce(F.col("tp") == F.col("tq"), F.lit(False))
    both_up = (F.col("dp") > 0) & (F.col("dq") > 0)
    agree = both_up if rules == LITERAL else both_up | ((F.col("dp") < 0) & (F.col("dq") < 0))
    agree = F.coalesce(agree, F.lit(False))
    size = F.abs(F.col("dp") + F.col("dq")) / 2
    gains = (teammate & agree) | (~teammate & ~agree)
    return pairs.select(
        "match_id", "p", "q", teammate.alias("teammate"),
        F.when(gains, size).otherwise(-size).alias("step"),
    )


def pair_chemistry(pairs: DataFrame) -> DataFrame:
    """0.5 plus all signed steps of each pair."""
    return pairs.groupBy("p", "q").agg((F.lit(START) + F.sum("step")).alias("chemistry"))


def running_chemistry(steps: DataFrame) -> DataFrame:
    """``steps`` (with kickoff) plus each pair's chemistry after the match, in (kickoff, match_id) order."""
    w = (
        Window.partitionBy("p", "q").orderBy("kickoff", "match_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return steps.withColumn("chemistry", F.lit(START) + F.sum("step").over(w))


def chemistry_history(pairs: DataFrame, matches: DataFrame) -> DataFrame:
    """Chemistry of each pair right after each match it shared."""
    steps = pairs.join(matches.select("match_id", "kickoff"), "match_id", "left")
    return running_chemistry(steps).select("p", "q", "match_id", "teammate", "chemistry")


def _chances(side_strength: DataFrame, matches: DataFrame, played: DataFrame) -> DataFrame:
    home = side_strength.select("match_id", F.col("team_id").alias("home_team_id"), F.col("strength").alias("hs"))
    away = side_strength.select("match_id", F.col("team_id").alias("away_team_id"), F.col("strength").alias("as_"))
    chance = F.when(
        F.col("hs").isNotNull() & F.col("as_").isNotNull(), 50 + 50 * (F.col("hs") - F.col("as_"))
    ).otherwise(F.lit(50.0))
    return (
        matches.select("match_id", "home_team_id", "away_team_id")
        .join(played, "match_id", "left_semi")
        .join(home, ["match_id", "home_team_id"], "left")
        .join(away, ["match_id", "away_team_id"], "left")
        .select("match_id", "home_team_id", "away_team_id", chance.alias("home_chance"))
        .withColumn("away_chance", 100 - F.col("home_chance"))
    )


def match_win_chances(facts: DataFrame, history: DataFrame, matches: DataFrame, rules: str = LITERAL) -> DataFrame:
    """Win chances of both sides of each played match from post-match ratings and chemistry.

    Literal: a player's strength uses its teammate pairs in which it is the first
    (lower) member, the self-pair included.  Corrected: every other teammate, in
    either position, and no self-pair.
    """
    h = history.filter(F.col("teammate"))
    if rules == LITERAL:
        seen = h.select("match_id", F.col("p").alias("player_id"), "chemistry")
    else:
        h = h.filter(F.col("p") != F.col("q"))
        seen = h.select("match_id", F.col("p").alias("player_id"), "chemistry").unionByName(
            h.select("match_id", F.col("q").alias("player_id"), "chemistry")
        )
    mean_chem = seen.groupBy("match_id", "player_id").agg(F.avg("chemistry").alias("chem"))
    strength = (
        facts.select("match_id", "player_id", "team_id", "rating")
        .join(mean_chem, ["match_id", "player_id"], "inner")
        .groupBy("match_id", "team_id")
        .agg(F.avg(F.col("rating") * F.col("chem")).alias("strength"))
    )
    return _chances(strength, matches, facts.select("match_id"))
