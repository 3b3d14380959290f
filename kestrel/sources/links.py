"""Edge-file lines, stored rank vectors and stored adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ADJACENCY_SCHEMA = T.StructType(
    [T.StructField("src", T.StringType()), T.StructField("dsts", T.ArrayType(T.StringType()))]
)


def read_link_lines(spark: SparkSession, path: str) -> DataFrame:
    """Numbered edge-file lines (line_no, line) from a stored table."""
    return spark.read.parquet(path).select("line_no", "line")


def read_link_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw edge-file text as (line_no, line); numbers follow file position within each file."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return lines.select(F.monotonically_increasing_id().alias("line_no"), "line")


def read_rank_text(spark: SparkSession, path: str) -> DataFrame:
    """A stored ``node,rank`` vector as text columns; the last comma parts the two, so ids may hold others."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        F.regexp_extract("value", r"(?s)\A(.*),", 1).alias("node"), F.substring_index("value", ",", -1).alias("rank")
    )


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Stored adjacency lists (src, dsts array<string>)."""
    return spark.read.schema(ADJACENCY_SCHEMA).parquet(path)


def write_adjacency(adjacency: DataFrame, path: str) -> None:
    adjacency.write.mode("errorifexists").parquet(path)


def write_ranks(ranks: DataFrame, path: str) -> None:
    """Write a rank vector as ``node,rank`` lines, the format it is read in; ids are written as they are."""
    line = F.concat("node", F.lit(","), F.format_string("%.5f", "rank"))
    ranks.select(line.alias("value")).write.option("lineSep", "\n").text(path)


def write_graph(adjacency: DataFrame, ranks: DataFrame, path: str) -> None:
    """Write adjacency lists and the side rank vector built from the same edges."""
    write_adjacency(adjacency, f"{path}/adjacency")
    write_ranks(ranks, f"{path}/ranks")
