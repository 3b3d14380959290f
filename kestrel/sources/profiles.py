"""Stored player profiles: JSON files that each hold one array of profiles over several lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBERS = ("foul", "goals", "owngoal", "passacc", "targetshots", "rating", "no_matches")
PROFILE = T.StructType(
    [T.StructField("playerId", T.LongType()), T.StructField("name", T.StringType())]
    + [T.StructField(name, T.DoubleType()) for name in NUMBERS]
)


def read_profile_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_no, content) of a folder of JSON files, numbered by name."""
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))
    number = F.regexp_extract("path", r"([0-9]+)[^0-9/]*$", 1).try_cast("long")
    return files.select(number.alias("file_no"), "content")


def is_whole_array(content: Column) -> Column:
    """Whether the text is exactly one JSON array; as the only element of another array it must stand alone."""
    alone = F.json_array_length(F.concat(F.lit("["), content, F.lit("]"))) == 1
    return F.coalesce(alone & F.json_array_length(content).isNotNull(), F.lit(False))


def broken_profile_files(files: DataFrame) -> DataFrame:
    """Files that are not one complete array, to be set aside with their number."""
    return files.filter(~is_whole_array(F.col("content")))


def stored_profiles(files: DataFrame) -> DataFrame:
    """The latest stored profile of every player: the highest file number, within a file the last entry.

    Values that are missing or no numbers are null.
    """
    entries = (
        files.filter(is_whole_array(F.col("content")))
        .select("file_no", F.posexplode(F.from_json("content", "array<string>")).alias("place", "entry"))
        .select("file_no", "place", F.from_json("entry", PROFILE).alias("profile"))
        .filter("profile.playerId IS NOT NULL")
    )
    latest = entries.groupBy(F.col("profile.playerId").alias("player_id")).agg(
        F.max_by("profile", F.struct("file_no", "place")).alias("profile")
    )
    number = lambda c: F.when(~F.isnan(f"profile.{c}") & (F.abs(f"profile.{c}") < float("inf")), F.col(f"profile.{c}")).alias(c)
    return latest.select("player_id", "profile.name", *[number(c) for c in NUMBERS])
