"""Stroke statistics over the two shape tables.

The stroke-count table is typed here (``clean_shape_stats``).  The literal operators
keep repeated lines and count missing stroke totals in the mean's denominator, as
the original jobs did; the corrected ones deduplicate whole rows first and skip
missing totals.  Both readings are kept because both are in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions import int_text, strip_ws


def typed_shape_stats(stats: DataFrame) -> DataFrame:
    """Typed stroke counts, repeats kept: recognized as boolean, total_strokes as int."""
    flag = F.lower(strip_ws("recognized"))
    return stats.select(
        "key_id",
        "word",
        F.when(flag == "true", F.lit(True)).when(flag == "false", F.lit(False)).alias("recognized"),
        int_text("Total_Strokes").alias("total_strokes"),
    )


def clean_shape_stats(stats: DataFrame) -> DataFrame:
    """Typed stroke counts with whole-row duplicates removed (after typing)."""
    return typed_shape_stats(stats).dropDuplicates()


def _two_groups(means: DataFrame) -> DataFrame:
    spark = means.sparkSession
    groups = spark.createDataFrame([(True,), (False,)], "recognized boolean")
    return (
        groups.join(F.broadcast(means), "recognized", "left")
        .select("recognized", F.coalesce(F.col("mean"), F.lit(0.0)).alias("mean"))
    )


def shape_mean_strokes(stats: DataFrame, word: str = "cat") -> DataFrame:
    """Mean strokes per recognition group as first computed: sum / all rows, repeats kept."""
    typed = typed_shape_stats(stats.filter(F.col("word") == F.lit(word)))
    means = (
        typed.filter(F.col("recognized").isNotNull())
        .groupBy("recognized")
        .agg(F.round(F.coalesce(F.sum("total_strokes"), F.lit(0)) / F.count(F.lit(1)), 5).alias("mean"))
    )
    return _two_groups(means)


def shape_mean_strokes_corrected(stats: DataFrame, word: str = "cat") -> DataFrame:
    """Mean strokes per recognition group over distinct rows, skipping missing totals."""
    clean = clean_shape_stats(stats.filter(F.col("word") == F.lit(word)))
    means = (
        clean.filter(F.col("recognized").isNotNull())
        .groupBy("recognized")
        .agg(F.round(F.avg("total_strokes"), 5).alias("mean"))
    )
    return _two_groups(means)


def joined_shapes(shapes: DataFrame, stats: DataFrame, word: str = "cat") -> DataFrame:
    """Every (shape row, stats row) pair of one word sharing a key; repeats multiply."""
    left = shapes.filter(F.col("word") == F.lit(word)).select("key_id", "countrycode")
    right = typed_shape_stats(stats.filter(F.col("word") == F.lit(word))).select(
        "key_id", "recognized", "total_strokes"
    )
    return left.join(right, "key_id", "inner")


def _unrecognized_by_country(pairs: DataFrame, k: int) -> DataFrame:
    return (
        pairs.filter((F.col("recognized") == F.lit(False)) & (F.col("total_strokes") < F.lit(k)))
        .groupBy("countrycode")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def shape_unrecognized_by_country(shapes: DataFrame, stats: DataFrame, word: str = "cat", k: int = 5) -> DataFrame:
    """Per shape country: unrecognized pairs with fewer than ``k`` strokes, repeats multiply."""
    return _unrecognized_by_country(joined_shapes(shapes, stats, word), k)


def shape_unrecognized_by_country_corrected(
    shapes: DataFrame, stats: DataFrame, word: str = "cat", k: int = 5
) -> DataFrame:
    """As ``shape_unrecognized_by_country`` after removing repeated lines on both sides."""
    left = shapes.filter(F.col("word") == F.lit(word)).dropDuplicates().select("key_id", "countrycode")
    right = clean_shape_stats(stats.filter(F.col("word") == F.lit(word))).select(
        "key_id", "recognized", "total_strokes"
    )
    return _unrecognized_by_country(left.join(right, "key_id", "inner"), k)
