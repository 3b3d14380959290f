"""Season standings and the best eleven of every gameweek."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Fewest players of each role in an eleven; one goalkeeper is also the most.
QUOTAS = {"GK": 1, "DF": 3, "MD": 2, "FW": 1}
ELEVEN = 11
TOTALS = ("played", "won", "drawn", "lost", "goals_for", "goals_against", "points")


def counted_matches(matches: DataFrame) -> DataFrame:
    """Matches that count for the standings: both teams and scores are known, and one of them or nobody won."""
    known = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    valid = known & F.col("winner").isin(F.col("home_team_id"), F.col("away_team_id"), F.lit(0))
    valid = valid & F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
    return matches.filter(valid)


def match_results(matches: DataFrame) -> DataFrame:
    """Two rows per decided or drawn match, one for each team, with what it adds to the standings."""

    def side(team: str, scored: str, conceded: str):
        return F.struct(F.col(team).alias("team_id"), F.col(scored).alias("scored"), F.col(conceded).alias("conceded"))

    sides = F.array(side("home_team_id", "home_score", "away_score"), side("away_team_id", "away_score", "home_score"))
    one = lambda cond, name: cond.cast("long").alias(name)
    won, drawn = F.col("winner") == F.col("team_id"), F.col("winner") == 0
    return counted_matches(matches).select("match_id", "winner", F.inline(sides)).select(
        "match_id", "team_id", F.lit(1).cast("long").alias("played"), one(won, "won"), one(drawn & ~won, "drawn"),
        one(~won & ~drawn, "lost"), F.col("scored").cast("long").alias("goals_for"),
        F.col("conceded").cast("long").alias("goals_against"), (3 * won.cast("long") + (drawn & ~won).cast("long")).alias("points"),
    )


def standings(results: DataFrame, teams: DataFrame) -> DataFrame:
    """The table from results or from earlier totals; equal teams share a position."""
    totals = results.groupBy("team_id").agg(*[F.sum(c).alias(c) for c in TOTALS])
    # One row per club by now, so ordering them all in one task is no burden.
    order = Window.orderBy(F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for"))
    names = teams.select("team_id", F.col("short_name").alias("team"))
    return totals.withColumn("position", F.rank().over(order)).join(names, "team_id", "left").select(
        "position", "team_id", "team", *TOTALS
    )


def best_elevens(facts: DataFrame, matches: DataFrame, players: DataFrame) -> DataFrame:
    """The strongest valid eleven of every gameweek by summed performance; lower ids win ties.

    The best players of each role fill its quota, then the best four others but goalkeepers complete the
    eleven.  No exchange of players can better this, because every further place is open to all of them.
    """
    weeks = matches.filter("gameweek IS NOT NULL").select("match_id", "gameweek")
    scores = (
        facts.join(weeks, "match_id")
        .groupBy("gameweek", "player_id")
        .agg(F.round(F.sum("performance"), 6).alias("score"))
        .filter("score IS NOT NULL")
        .join(players.filter(F.col("role").isin(*QUOTAS)).select("player_id", "name", "role"), "player_id")
    )
    best = [F.desc("score"), F.asc("player_id")]
    free = ELEVEN - sum(QUOTAS.values())
    quota = F.create_map(*[F.lit(x) for pair in QUOTAS.items() for x in pair])[F.col("role")]
    # No more than this many of one role can be chosen, so Spark keeps only these before it shuffles.
    able = scores.withColumn("place", F.row_number().over(Window.partitionBy("gameweek", "role").orderBy(*best))).filter(
        F.col("place") <= max(QUOTAS.values()) + free
    )
    able = able.withColumn("set", F.col("place") <= quota).filter("set OR role != 'GK'")
    able = able.withColumn("rest", F.row_number().over(Window.partitionBy("gameweek", "set").orderBy(*best)))
    chosen = able.filter(F.col("set") | (F.col("rest") <= free))
    # A role that misses its quota leaves fewer than eleven, since only the free places are filled up.
    whole = Window.partitionBy("gameweek")
    return chosen.withColumn("n", F.count(F.lit(1)).over(whole)).filter(F.col("n") == ELEVEN).select(
        "gameweek", "player_id", "name", "role", "score"
    )
