"""Match structure from decoded records: sides, lineups, substitutions, appearances.

All of these are generators (``posexplode`` / ``inline``) over the match rows and
keep the position of each side and lineup entry, which the reports need for their
ordering.  ``match_appearances`` is the bag union of starters and substitution rows,
summed per (match, player); it is the roster every per-player metric is keyed on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions import int_text, long_text

# Event kinds by event type code.
EVENT_KINDS = {8: "pass", 1: "duel", 3: "free_kick", 10: "shot", 2: "foul", 102: "own_goal"}


def sides_full(matches_full: DataFrame) -> DataFrame:
    """One row per (match, teamsData entry) with its position and the whole entry."""
    return matches_full.select(
        "match_id", F.posexplode("teamsData").alias("side_pos", "team_key", "entry")
    ).select(
        "match_id",
        long_text("team_key").alias("team_id"),
        F.col("side_pos").cast("int").alias("side_pos"),
        (F.col("entry.score") + F.col("entry.scoreP")).alias("score"),
        F.col("entry.side").alias("side"),
        F.col("entry.formation").alias("formation"),
    )


def match_sides(matches_full: DataFrame) -> DataFrame:
    """One row per side of each match: team id, position in the record, score, side."""
    return sides_full(matches_full).select("match_id", "team_id", "side_pos", "score", "side")


def lineups_full(matches_full: DataFrame) -> DataFrame:
    """Starters with side and lineup positions and typed counters."""
    return sides_full(matches_full).select(
        "match_id", "team_id", "side_pos",
        F.posexplode("formation.lineup").alias("lineup_pos", "s"),
    ).select(
        "match_id",
        "team_id",
        "side_pos",
        F.col("lineup_pos").cast("int").alias("lineup_pos"),
        F.col("s.playerId").alias("player_id"),
        int_text("s.goals").alias("goals"),
        int_text("s.ownGoals").alias("own_goals"),
        int_text("s.yellowCards").alias("yellow_cards"),
        int_text("s.redCards").alias("red_cards"),
    )


def match_lineups(matches_full: DataFrame) -> DataFrame:
    """One row per starting player of each match with the lineup counters."""
    return lineups_full(matches_full).select(
        "match_id", "team_id", "player_id", "goals", "own_goals", "yellow_cards", "red_cards"
    )


def match_substitutions(matches_full: DataFrame) -> DataFrame:
    """Two rows per substitution: player in (code 1) and player out (code 2), with the minute."""
    subs = sides_full(matches_full).select(
        "match_id", "team_id", F.explode("formation.substitutions").alias("s")
    )
    minute = int_text("s.minute")
    return (
        subs.select(
            "match_id",
            "team_id",
            F.inline(
                F.array(
                    F.struct(long_text("s.playerIn").alias("player_id"), F.lit(1).alias("code"), minute.alias("minute")),
                    F.struct(long_text("s.playerOut").alias("player_id"), F.lit(2).alias("code"), minute.alias("minute")),
                )
            ),
        )
        .filter(F.col("player_id").isNotNull() & F.col("minute").isNotNull())
        .select("match_id", "team_id", "player_id", "code", "minute")
    )


def roster(matches_full: DataFrame) -> DataFrame:
    """Bag union of starters (code 0, minute 0) and substitution rows."""
    starters = match_lineups(matches_full).select(
        "match_id", "team_id", "player_id", F.lit(0).alias("code"), F.lit(0).alias("minute")
    )
    return starters.unionByName(match_substitutions(matches_full))


def match_appearances(matches_full: DataFrame) -> DataFrame:
    """One row per player who took the field: team, substitution code sum and minutes."""
    r = roster(matches_full).filter(F.col("player_id").isNotNull())
    on = F.max(F.when(F.col("code") == 1, F.col("minute")))
    off = F.max(F.when(F.col("code") == 2, F.col("minute")))
    return (
        r.groupBy("match_id", "player_id")
        .agg(
            F.min("team_id").alias("team_id"),
            F.sum("code").cast("int").alias("subst"),
            F.sum("minute").cast("int").alias("minutes"),
            on.alias("on_minute"),
            off.alias("off_minute"),
        )
        .select(
            "match_id",
            "player_id",
            "team_id",
            "subst",
            "minutes",
            F.greatest(
                F.lit(0), F.coalesce(F.col("off_minute"), F.lit(90)) - F.coalesce(F.col("on_minute"), F.lit(0))
            ).cast("int").alias("minutes_played"),
        )
    )


def event_kind() -> F.Column:
    expr = None
    for code, name in EVENT_KINDS.items():
        cond = F.col("event_type") == F.lit(code)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("other"))


def participant_events(events: DataFrame, appearances: DataFrame) -> DataFrame:
    """Events of players who took the field in a recorded match, labelled by kind."""
    roster_keys = appearances.select("match_id", "player_id", "team_id")
    return (
        events.filter(F.col("player_id") != 0)
        .drop("team_id")
        .join(roster_keys, ["match_id", "player_id"], "inner")
        .select(
            "event_id", "match_id", "player_id", "team_id", event_kind().alias("kind"),
            "event_type", "sub_type", "tags", "seq",
        )
    )


def named_lineups(lineups: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Starters with player name and club short name (null for unknown ids)."""
    return (
        lineups.join(players.select("player_id", F.col("name").alias("player_name")), "player_id", "left")
        .join(teams.select("team_id", F.col("short_name").alias("team_name")), "team_id", "left")
    )


def match_reports(matches_full: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """One report per match: teams, scores, and starters who scored or were booked."""
    lu = named_lineups(lineups_full(matches_full), players, teams)
    order = F.struct("side_pos", "lineup_pos")

    def listed(cond, value):
        return F.collect_list(F.when(cond, F.struct(order.alias("o"), value.alias("v"))))

    def entry(c):
        return F.struct(
            F.col("player_name").alias("name"), F.col("team_name").alias("team"), F.col(c).alias("number_of_goals")
        )

    lists = lu.groupBy("match_id").agg(
        listed(F.col("goals") > 0, entry("goals")).alias("goals"),
        listed(F.col("own_goals") > 0, entry("own_goals")).alias("own_goals"),
        listed(F.col("yellow_cards") > 0, F.col("player_name")).alias("yellow_cards"),
        listed(F.col("red_cards") > 0, F.col("player_name")).alias("red_cards"),
    )
    def ordered(c):
        return F.transform(F.array_sort(F.col(c)), lambda x: x["v"])

    names = teams.select("team_id", "short_name")
    return (
        matches_full.select(
            "match_id", "match_date", "home_team_id", "away_team_id", "home_score", "away_score",
            "duration", "winner", "venue", "gameweek",
        )
        .join(names.withColumnRenamed("team_id", "home_team_id").withColumnRenamed("short_name", "home_team"), "home_team_id", "left")
        .join(names.withColumnRenamed("team_id", "away_team_id").withColumnRenamed("short_name", "away_team"), "away_team_id", "left")
        .join(lists, "match_id", "left")
        .select(
            "match_id", "match_date", "home_team", "away_team", "home_score", "away_score",
            "duration", "winner", "venue", "gameweek",
            F.coalesce(ordered("goals"), F.array()).cast("array<struct<name:string,team:string,number_of_goals:int>>").alias("goals"),
            F.coalesce(ordered("own_goals"), F.array()).cast("array<struct<name:string,team:string,number_of_goals:int>>").alias("own_goals"),
            F.coalesce(ordered("yellow_cards"), F.array()).cast("array<string>").alias("yellow_cards"),
            F.coalesce(ordered("red_cards"), F.array()).cast("array<string>").alias("red_cards"),
        )
    )
