"""Result writers: tables, ``key,value`` text lines and JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and return it read back, so later steps read only the columns they need."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_key_values(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``key,value`` lines sorted by key (a range-partitioned global sort)."""
    (
        df.select(F.concat_ws(",", F.col(key).cast("string"), F.col(value).cast("string")).alias("line"), key)
        .orderBy(key)
        .select("line")
        .write.mode("errorifexists")
        .text(path)
    )


def write_counts_as_lines(df: DataFrame, path: str) -> None:
    """Write a one-row frame of named counts as ``name,value`` lines (one per column)."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in df.columns])
    )
    df.select(pairs.alias("e")).select(F.concat_ws(",", "e.k", "e.v").alias("line")).coalesce(1).write.mode(
        "errorifexists"
    ).text(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, keeping null fields."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
