"""Mix sources to target weights by repeating documents.

Every source has a weight and a size in words.  The mix is as large as ``share`` times the whole
corpus and divides by weight, but no source may be repeated more than ``max_repeats`` times: what a
capped source cannot take goes to the others, again by weight.  The resulting repetition rate of a
source says how often each of its documents is emitted: ``floor(rate)`` times, plus once more with
probability ``rate - floor(rate)``, drawn from a seeded hash of the document's id, so reruns agree.

In a source of few or uneven documents one such draw can miss the target by far.  Every source is
therefore drawn with ``DRAWS`` seeds, all counted in one aggregation, and keeps the seed whose words
come nearest to its target.

Nulls and edge cases: null text has size 0 and still belongs to the mix; a null source is a source
of its own, sorted last; an empty table gives an empty mix; a corpus without words has targets of 0
and takes nothing.  Rows that repeat an id get the same draw.  Other columns of the input are kept
by ``mixed_documents`` and ignored elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.expressions import unit_draw, word_count

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_REPEATS = 2.0
SEED = 17
DRAWS = 64


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources take ``weights`` in turn, in code-point order, null last.  Sources are visited by the
    share at which they reach their cap; one is capped if an equal split of what is left, among it
    and those after it, would exceed its cap.
    """
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), ((F.col("position") - 1) % len(weights) + 1).cast("int")
    )
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("position", F.row_number().over(by_name))
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("budget_left", F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("level", F.col("budget_left") / F.col("weight_left"))
        .withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
    )
    open_level = F.min(F.when(~F.col("capped"), F.struct("position_by_cap", "level"))).over(everything)["level"]
    return (
        sources.withColumn("position_by_cap", F.row_number().over(by_cap))
        .withColumn("target", F.when(F.col("capped"), F.col("cap")).otherwise(open_level * F.col("weight")))
        .select("source", "source_size", "target")
    )


def repeats(rate: Column, key: Column, seed: int | Column = SEED) -> Column:
    """How often the document ``key`` is emitted at repetition rate ``rate``."""
    whole = F.floor(rate)
    return (whole + (unit_draw(seed, key) < rate - whole).cast("long")).cast("long")


def source_rates(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_repeats: float = MAX_REPEATS,
    seed: int = SEED,
    draws: int = DRAWS,
) -> DataFrame:
    """(mix_source, source_size, target, rate, draw_seed) per source from rows of (key, source, size)."""
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    targets = (
        source_targets(sizes, weights, share, max_repeats)
        .withColumn("rate", rate)
        .withColumnRenamed("source", "mix_source")
    )
    extra = F.col("rate") - F.floor("rate")
    drawn = [
        F.sum(F.when(unit_draw(seed + i, F.col("key")) < extra, F.col("size")).otherwise(0)).alias(f"drawn_{i}")
        for i in range(draws)
    ]
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    misses = [F.struct(F.abs(F.col(f"drawn_{i}") - wanted).alias("miss"), F.lit(seed + i).alias("seed")) for i in range(draws)]
    return (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("mix_source")))
        .groupBy("mix_source", "source_size", "target", "rate")
        .agg(*drawn)
        .select("mix_source", "source_size", "target", "rate", F.array_min(F.array(*misses))["seed"].alias("draw_seed"))
    )


def mix_plan(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_repeats: float = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """One row per document: id, source, size, source_size, target and ``copies`` in the mix."""
    sizes = _sizes(docs, id_col, text_col, source_col)
    rates = source_rates(sizes, weights, share, max_repeats, seed)
    return sizes.join(rates, F.col("source").eqNullSafe(F.col("mix_source"))).select(
        F.col("key").alias(id_col), "source", "size", "source_size", "target",
        repeats(F.col("rate"), F.col("key"), F.col("draw_seed")).alias("copies"),
    )


def mixed_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_repeats: float = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the plan emits it, with its own columns."""
    rates = source_rates(_sizes(docs, id_col, text_col, source_col), weights, share, max_repeats, seed).select(
        F.col("mix_source").alias("_mix_source"), F.col("rate").alias("_mix_rate"), F.col("draw_seed").alias("_mix_seed")
    )
    copies = repeats(F.col("_mix_rate"), F.col(id_col), F.col("_mix_seed")).cast("int")
    return (
        docs.join(rates, F.col(source_col).eqNullSafe(F.col("_mix_source")))
        .withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(1), copies)))
        .select(*[docs[c] for c in docs.columns])
    )


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return docs.select(
        F.col(id_col).alias("key"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
    )
