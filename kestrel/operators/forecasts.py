"""Forecasts of matches from what was known before kick-off.

A match knows only matches that kicked off strictly earlier.  The questions (which starters, which
pairs) and the history (ratings, pair steps) are put into one table per key and ordered by kick-off; a
range window that ends just before each kick-off then answers every question in a single pass, without
joining each match to all earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.chemistry import START
from kestrel.operators.ratings import PRIOR


def known_before(questions: DataFrame, history: DataFrame, keys: list[str], value: Column, name: str) -> DataFrame:
    """``questions`` with ``name``: the window value over the history of the same keys before each kick-off.

    Both frames have the keys, ``match_id`` and ``kickoff``.  ``value`` is an aggregate over columns of
    ``history``, which are null in the rows of the questions.
    """
    earlier = Window.partitionBy(*keys).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    at = F.unix_micros("kickoff").alias("_at")
    rows = questions.select("*", at, F.lit(True).alias("_asks")).unionByName(
        history.filter("kickoff IS NOT NULL").select("*", at, F.lit(False).alias("_asks")), allowMissingColumns=True
    )
    return rows.withColumn(name, value.over(earlier)).filter("_asks").select(*questions.columns, name)


def forecast_backtest(matches: DataFrame, lineups: DataFrame, facts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per match: win chances seen before kick-off, the outcome and the squared error of the forecast.

    ``facts`` has the rating after every match, ``pairs`` the chemistry step of every pair and match.
    """
    kickoffs = matches.select("match_id", "kickoff")
    starters = (
        lineups.filter("player_id IS NOT NULL").select("match_id", "team_id", "player_id").distinct().join(kickoffs, "match_id")
    )
    ratings = facts.select("match_id", "player_id", F.col("rating").alias("after")).join(kickoffs, "match_id")
    latest = F.max(F.when(F.col("after").isNotNull(), F.struct("kickoff", "match_id", "after")))
    rated = known_before(starters, ratings, ["player_id"], latest, "last").select(
        "match_id", "team_id", "player_id", F.coalesce("last.after", F.lit(PRIOR)).alias("rating")
    )

    side = ["match_id", "team_id", "kickoff"]
    mates = (
        starters.withColumnRenamed("player_id", "p")
        .join(starters.select("match_id", "team_id", F.col("player_id").alias("q")), ["match_id", "team_id"])
        .filter("p < q")
    )
    steps = pairs.select("p", "q", "match_id", "step").join(kickoffs, "match_id")
    known = known_before(mates.select(*side, "p", "q"), steps, ["p", "q"], F.sum("step"), "steps")
    chemistry = F.lit(START) + F.coalesce("steps", F.lit(0.0))
    seen = known.select("match_id", "team_id", F.explode(F.array("p", "q")).alias("player_id"), chemistry.alias("chemistry"))
    mean = seen.groupBy("match_id", "team_id", "player_id").agg(F.avg("chemistry").alias("chemistry"))
    strength = (
        rated.join(mean, ["match_id", "team_id", "player_id"])
        .groupBy("match_id", "team_id")
        .agg(F.avg(F.col("rating") * F.col("chemistry")).alias("strength"))
    )

    named = lambda team, value: strength.select("match_id", F.col("team_id").alias(team), F.col("strength").alias(value))
    outcome = (
        F.when(F.col("winner") == F.col("home_team_id"), 1.0)
        .when(F.col("winner") == F.col("away_team_id"), 0.0)
        .when(F.col("winner") == 0, 0.5)
    )
    chance = F.coalesce(50 + 50 * (F.col("home") - F.col("away")), F.lit(50.0))
    return (
        matches.select("match_id", "home_team_id", "away_team_id", "winner")
        .join(named("home_team_id", "home"), ["match_id", "home_team_id"], "left")
        .join(named("away_team_id", "away"), ["match_id", "away_team_id"], "left")
        .select("match_id", chance.alias("home_chance"), (100 - chance).alias("away_chance"), outcome.alias("outcome"))
        .withColumn("squared_error", F.pow(F.col("home_chance") / 100 - F.col("outcome"), 2))
    )
