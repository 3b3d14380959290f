"""Player and club tables: CSV-born text, typed and reduced to one row per id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import int_text, long_text, strip_ws, without_club_suffix

# Player CSV columns, by position.
PLAYER_COLUMNS = ("name", "birtharea", "birthdate", "foot", "role", "height", "passportArea", "Weight", "playerId")


def read_players_csv(spark: SparkSession, path: str) -> DataFrame:
    """Player CSV read by position (no header assumed; a header line is dropped later)."""
    df = spark.read.option("header", False).csv(path)
    return df.toDF(*PLAYER_COLUMNS[: len(df.columns)])


def read_teams_csv(spark: SparkSession, path: str) -> DataFrame:
    """Club CSV (name, Id) read by header."""
    return spark.read.option("header", True).csv(path).select("name", "Id")


def players_clean(players: DataFrame) -> DataFrame:
    """One typed row per integer player id; the greatest row by its text columns wins."""
    text = F.struct(*[F.col(c) for c in PLAYER_COLUMNS])
    best = (
        players.withColumn("player_id", long_text("playerId"))
        .filter(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(F.max(text).alias("p"))
    )
    bd = F.col("p.birthdate")
    return best.select(
        "player_id",
        F.col("p.name").alias("name"),
        F.col("p.birtharea").alias("birth_area"),
        F.when(bd.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(bd, "yyyy-MM-dd")).alias("birth_date"),
        F.col("p.foot").alias("foot"),
        F.col("p.role").alias("role"),
        int_text("p.height").alias("height"),
        F.col("p.passportArea").alias("passport_area"),
        int_text("p.Weight").alias("weight"),
    )


def teams_clean(teams: DataFrame) -> DataFrame:
    """One row per integer team id: trimmed name (lowest wins) and name without club suffix."""
    return (
        teams.select(long_text("Id").alias("team_id"), strip_ws("name").alias("name"))
        .filter(F.col("team_id").isNotNull())
        .groupBy("team_id")
        .agg(F.min("name").alias("name"))
        .withColumn("short_name", without_club_suffix("name"))
    )


def player_name_index(players: DataFrame) -> DataFrame:
    """Each distinct player name with the lowest id carrying it and whether it is shared."""
    return players.groupBy("name").agg(
        F.min("player_id").alias("player_id"), (F.count(F.lit(1)) > 1).alias("shared")
    )
