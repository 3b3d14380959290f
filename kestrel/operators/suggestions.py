"""Link suggestions: nodes that many of a node's link targets link to.

Every path of two links, from a node over one of its targets to a node behind it, counts once for that
pair.  A node with many links in and out lies on (links in) x (links out) paths, which can be most of
all paths, so its incoming links are dealt over as many parts as its paths need and each part meets a
copy of its outgoing links.  Paths are dealt out once, by the node they start from, and counted, compared
with existing links and ranked where they arrive.  A node that very many paths start from has them dealt over
several shares by their ends, and only the best of each share meet again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUGGESTIONS = 10
# Paths of two links that one part of a node may produce, and that one share of a node may take.
PATHS_PER_PART = 1_000_000


def two_link_paths(links: DataFrame, paths_per_part: int = PATHS_PER_PART) -> DataFrame:
    """(src, dst) for every path of two links, from distinct ``links`` (src, dst); other columns are the first link's."""
    kept = [c for c in links.columns if c not in ("src", "dst")]
    into = links.groupBy(F.col("dst").alias("via")).agg(F.count(F.lit(1)).alias("n_in"))
    onward = links.groupBy(F.col("src").alias("via")).agg(F.count(F.lit(1)).alias("n_out"))
    parts = F.least("n_in", F.ceil(F.col("n_in") * F.col("n_out") / paths_per_part)).cast("int")
    passed = into.join(onward, "via").select("via", parts.alias("parts"))
    first = links.select("src", F.col("dst").alias("via"), *kept).join(passed, "via").select(
        "via", "src", F.pmod(F.xxhash64("src"), F.col("parts")).cast("int").alias("part"), *kept
    )
    second = links.select(F.col("src").alias("via"), "dst").join(passed, "via").select(
        "via", "dst", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    return first.join(second, ["via", "part"]).select("src", "dst", *kept)


def _with_shares(links: DataFrame, paths_per_share: int) -> DataFrame:
    """``links`` with the number of shares that the paths from ``src`` are dealt over."""
    onward = links.groupBy(F.col("src").alias("dst")).agg(F.count(F.lit(1)).alias("n_out"))
    paths = links.join(onward, "dst").groupBy("src").agg(F.sum("n_out").alias("paths"))
    shares = F.ceil(F.coalesce("paths", F.lit(1)) / paths_per_share).cast("int")
    return links.join(paths, "src", "left").select("src", "dst", shares.alias("shares"))


def link_suggestions(
    edges: DataFrame, suggestions: int = SUGGESTIONS, paths_per_part: int = PATHS_PER_PART
) -> DataFrame:
    """(src, place, dst, shared): the nodes that most targets of ``src`` link to and ``src`` does not.

    Repeated edges count once and links of a node to itself not at all.  Among nodes with equally many
    shared targets, the lower id in code-point order comes first.
    """
    links = edges.filter("src <> dst").select("src", "dst").distinct().checkpoint()
    links = _with_shares(links, paths_per_part).checkpoint()
    paths = two_link_paths(links, paths_per_part).filter("src <> dst").withColumn("known", F.lit(False))
    # Existing links take part in the count, which saves a second shuffle of all pairs to remove them.
    share = F.pmod(F.xxhash64("dst"), F.col("shares")).cast("int")
    dealt = paths.unionByName(links.withColumn("known", F.lit(True))).select("src", share.alias("share"), "dst", "known")
    # Rows of one share stay together from here on, so counting and ranking them moves nothing again.
    pairs = dealt.repartition("src", "share").groupBy("src", "share", "dst").agg(
        F.count(F.lit(1)).alias("shared"), F.max("known").alias("known")
    )
    order = F.desc("shared"), F.asc("dst")
    in_share = pairs.filter(~F.col("known")).withColumn(
        "place", F.row_number().over(Window.partitionBy("src", "share").orderBy(*order))
    )
    return (
        in_share.filter(F.col("place") <= suggestions)
        .withColumn("place", F.row_number().over(Window.partitionBy("src").orderBy(*order)))
        .filter(F.col("place") <= suggestions)
        .select("src", "place", "dst", "shared")
    )
