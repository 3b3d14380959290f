"""The title race: each club's chance of finishing first, from the season so far.

The open matches are played many times over, each by its forecast.  Every outcome is drawn from a hash
of the match and the number of the run, so the same season gives the same chances.  With ``RUNS`` runs
the standard error of a chance is at most 0.0036.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUNS = 20_000
WIN = 3
SEED = 11


def title_race(points: DataFrame, open_matches: DataFrame, runs: int = RUNS) -> DataFrame:
    """(team_id, points, expected_points, title_chance) for every team with points or an open match.

    ``points`` has (team_id, points); ``open_matches`` has (match_id, home_team_id, away_team_id,
    home_chance) with chances in percent.  An open match has a winner; teams level at the top share the
    title equally.
    """
    chance = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("home_chance") / 100))
    fixtures = open_matches.select("match_id", "home_team_id", "away_team_id", chance.alias("p")).checkpoint()
    side = lambda team, p: F.struct(F.col(team).alias("team_id"), F.lit(0).cast("long").alias("points"), (WIN * p).alias("hoped"))
    sides = F.array(side("home_team_id", F.col("p")), side("away_team_id", 1 - F.col("p")))
    teams = (
        points.select("team_id", "points", F.lit(0.0).alias("hoped"))
        .unionAll(fixtures.select(F.inline(sides)))
        .groupBy("team_id")
        .agg(F.sum("points").alias("points"), F.round(F.sum("hoped"), 9).alias("hoped"))
        .checkpoint()
    )

    every_run = F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("run")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "match_id", "run"), 11) / F.lit(float(1 << 53))
    won = fixtures.select("*", every_run).select(
        "run", F.when(draw < F.col("p"), F.col("home_team_id")).otherwise(F.col("away_team_id")).alias("team_id"),
        F.lit(WIN).cast("long").alias("points"),
    )
    run = Window.partitionBy("run")
    leaders = (
        won.unionAll(teams.select(every_run, "team_id", "points"))
        .groupBy("run", "team_id")
        .agg(F.sum("points").alias("final"))
        .withColumn("most", F.max("final").over(run))
        .filter("final = most")
        .withColumn("share", 1 / F.count(F.lit(1)).over(run))
    )
    titles = leaders.groupBy("team_id").agg(F.round(F.sum("share") / runs, 12).alias("title_chance"))
    return teams.join(titles, "team_id", "left").select(
        "team_id", "points", (F.col("points") + F.col("hoped")).alias("expected_points"),
        F.coalesce("title_chance", F.lit(0.0)).alias("title_chance"),
    )
