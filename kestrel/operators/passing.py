"""The passing network: who plays to whom, and how much play runs through each player."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import has_tag
from kestrel.operators.graph import link_degrees, pagerank_steps

PASS, ACCURATE = 8, 1801


def pass_edges(events: DataFrame) -> DataFrame:
    """(src, dst) for every accurate pass after which another player of the team has the next event."""
    play = Window.partitionBy("match_id").orderBy("seq", "event_id")
    following = F.lead(F.struct("player_id", "team_id")).over(play)
    return (
        events.filter("seq IS NOT NULL")
        .select("match_id", "seq", "event_id", "player_id", "team_id", "event_type", has_tag("tags", ACCURATE).alias("accurate"))
        .withColumn("next", following)
        .filter((F.col("event_type") == PASS) & F.col("accurate"))
        .filter("next.player_id != player_id AND next.team_id = team_id")
        .select(F.col("player_id").alias("src"), F.col("next.player_id").alias("dst"))
    )


def pass_network_ranks(events: DataFrame, steps: int = 20) -> DataFrame:
    """Passes given and received and the damped rank of every player who reached a team-mate."""
    edges = pass_edges(events).checkpoint()
    degrees = link_degrees(edges).filter("ranked")
    return degrees.join(pagerank_steps(edges, steps), "node").select(
        F.col("node").alias("player_id"), F.col("out_degree").alias("given"), F.col("in_degree").alias("received"), "rank"
    )
