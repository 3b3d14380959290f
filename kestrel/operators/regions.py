"""Regions of a link graph: its core, what leads into it, what it leads to, and the rest.

The core is the largest set of nodes that can all reach each other.  It is found by forward and
backward reach: the nodes that a pivot reaches and that also reach the pivot are its set, and every
other such set lies wholly inside one of the three remaining parts.  All parts that could still hold
a larger set are searched at the same time, one pivot each.  What is left of a part is first split into
pieces that no link connects, each a part of its own, so that many separate sets take no more passes than one.

Reach does not follow long paths link by link.  A node with a single source of links is reached exactly
when that source is, so chains and trees are first folded onto their roots by pointer doubling; only the
links between roots are then followed step by step.  Everything stays in tables of (node) or (src, dst)
rows; the driver sees counts and the identifiers of the leading candidate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import fresh_dir

CORE, IN, OUT, OTHER = "core", "in", "out", "other"


class _Tables:
    """Intermediate tables of one run, each written once below one new folder."""

    def __init__(self, df: DataFrame):
        self.spark = df.sparkSession
        self.folder = fresh_dir(self.spark, "link-regions")
        self.written = 0

    def path(self) -> str:
        self.written += 1
        return f"{self.folder}/{self.written}"

    def read(self, schema, *paths: str) -> DataFrame:
        """Tables of a known schema, so that no file needs to be looked into first."""
        return self.spark.read.schema(schema).parquet(*paths)

    def keep(self, df: DataFrame) -> DataFrame:
        path = self.path()
        df.write.parquet(path)
        return self.read(df.schema, path)


def reached_nodes(edges: DataFrame, start: DataFrame, tables: _Tables | None = None) -> DataFrame:
    """(node): everything that can be reached from the nodes of ``start``, these included.

    ``edges`` are distinct (src, dst) pairs without self-loops.
    """
    tables = tables or _Tables(edges)
    start = start.select("node")
    sources = edges.groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("up"), F.count(F.lit(1)).alias("n"))
    sources = tables.keep(sources.join(start, "node", "left_anti"))
    folded = _folded(sources.filter("n = 1").select("node", "up"), tables)

    several = sources.filter("n > 1").select(F.col("node").alias("dst"))
    roots = folded.select(F.col("node").alias("src"), "up")
    links = tables.keep(
        edges.join(several, "dst", "left_semi")
        .join(roots, "src", "left")
        .select(F.coalesce("up", "src").alias("src"), "dst")
        .filter("src != dst")
        .distinct()
    )
    paths = [tables.path()]
    start.distinct().write.parquet(paths[0])
    while True:
        reached = tables.read(start.schema, *paths)
        latest = tables.read(start.schema, paths[-1]).withColumnRenamed("node", "src")
        new = links.join(latest, "src", "left_semi").select(F.col("dst").alias("node")).distinct()
        paths.append(tables.path())
        new.join(reached, "node", "left_anti").write.parquet(paths[-1])
        if tables.read(start.schema, paths[-1]).isEmpty():
            break
    reached = tables.read(start.schema, *paths)
    below = folded.join(reached.withColumnRenamed("node", "up"), "up", "left_semi").select("node")
    return tables.keep(reached.unionByName(below))


def _folded(tree: DataFrame, tables: _Tables) -> DataFrame:
    """(node, up) with ``up`` moved to the root of each chain or tree, by doubling the distance.

    Nodes behind a closed ring without a root keep pointing into it; nothing outside reaches them.
    """
    before = None
    while True:
        above = tree.select(F.col("node").alias("up"), F.col("up").alias("higher"))
        tree = tables.keep(tree.join(above, "up", "left").select("node", F.coalesce("higher", "up").alias("up"),
                                                               F.col("higher").isNotNull().alias("moved")))
        moved = tree.filter("moved").count()
        tree = tree.select("node", "up")
        if moved == 0 or moved == before:
            return tree
        before = moved


def connected_pieces(edges: DataFrame, tables: _Tables | None = None) -> DataFrame:
    """(node, part): the nodes of ``edges`` with the lowest node that links connect them to, whatever their direction.

    Every node takes the lowest name among its neighbours and then the name that this node goes by, so names
    also travel along themselves and far nodes need few steps.
    """
    tables = tables or _Tables(edges)
    links = tables.keep(edges.select("src", "dst").union(_flipped(edges)).distinct())
    named = tables.keep(links.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), "src").alias("part")))
    while True:
        near = links.join(named.select(F.col("node").alias("dst"), "part"), "dst").select(F.col("src").alias("node"), "part")
        lowest = tables.keep(
            near.withColumn("own", F.lit(None).cast("string")).unionByName(named.withColumn("own", F.col("part")))
            .groupBy("node").agg(F.min("part").alias("part"), F.max("own").alias("own"))
        )
        above = lowest.select(F.col("node").alias("part"), F.col("part").alias("higher"))
        named = tables.keep(lowest.join(above, "part").select("node", F.col("higher").alias("part"), "own"))
        moved = not named.filter("part != own").isEmpty()
        named = named.select("node", "part")
        if not moved:
            return named


@dataclass
class _Largest:
    """The best set found so far; among equally large ones the one with the lowest identifier wins."""

    size: int
    lowest: str
    nodes: DataFrame

    def beaten_by(self):
        return (F.col("size") > self.size) | ((F.col("size") == self.size) & (F.col("lowest") < self.lowest))


def _flipped(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _without_trees(edges: DataFrame, tables: _Tables) -> DataFrame:
    """Edges less those that start in a chain or tree which nothing leads into: they lie on no cycle."""
    sources = tables.keep(edges.groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("up"), F.count(F.lit(1)).alias("n")))
    folded = _folded(sources.filter("n = 1").select("node", "up"), tables)
    loose = folded.join(sources.select(F.col("node").alias("up")), "up", "left_anti").select(F.col("node").alias("src"))
    led_into = sources.select(F.col("node").alias("src"))
    return tables.keep(edges.join(led_into, "src", "left_semi").join(loose, "src", "left_anti"))


def link_regions(edges: DataFrame) -> DataFrame:
    """(node, region) for every node of the (src, dst) edges; repeated edges and self-loops change nothing."""
    tables = _Tables(edges)
    ends = F.explode(F.array("src", "dst")).alias("node")
    nodes = tables.keep(edges.select(ends).distinct())
    links = tables.keep(edges.filter("src != dst").select("src", "dst").distinct())
    lowest = nodes.agg(F.min("node")).first()[0]
    if lowest is None:
        return nodes.withColumn("region", F.lit(OTHER))
    best = _Largest(1, lowest, nodes.filter(F.col("node") == lowest))

    # The node with the most links both ways most likely lies in the core; later pivots are drawn by hash.
    degrees = links.select(F.posexplode(F.array("src", "dst")).alias("end", "node")).groupBy("node").agg(
        F.sum("end").alias("into"), F.sum(1 - F.col("end")).alias("out")
    )
    pivots = degrees.orderBy(F.desc(F.least("into", "out")), "node").limit(1).select("node")
    parts, inner, whole, passes = nodes.withColumn("part", F.lit("")), links, None, 0
    while True:
        ahead = reached_nodes(inner, tables.keep(pivots), tables).withColumn("ahead", F.lit(True))
        behind = reached_nodes(_flipped(inner), pivots, tables).withColumn("behind", F.lit(True))
        split = tables.keep(
            parts.join(ahead, "node", "left").join(behind, "node", "left").na.fill(False, ["ahead", "behind"])
        )
        sizes = tables.keep(
            split.groupBy("part", "ahead", "behind").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("lowest"))
        )
        found = sizes.filter("ahead AND behind").filter(best.beaten_by()).orderBy(F.desc("size"), "lowest").first()
        if found is not None:
            same = (F.col("part") == found["part"]) & F.col("ahead") & F.col("behind")
            best = _Largest(found["size"], found["lowest"], split.filter(same).select("node"))
            whole = split if passes == 0 else None
        passes += 1
        left = sizes.filter("NOT (ahead AND behind)").filter(best.beaten_by() & (F.col("size") > 1))
        if left.isEmpty():
            break
        parts = split.join(left, ["part", "ahead", "behind"]).select("node", F.col("lowest").alias("part"))
        parts, inner = _within(parts, inner, best, tables)
        if inner.isEmpty():
            break
        pivots = parts.groupBy("part").agg(F.min_by("node", F.xxhash64("node", F.lit(passes))).alias("node")).select("node")

    if whole is None:
        ahead = reached_nodes(links, best.nodes, tables).withColumn("ahead", F.lit(True))
        behind = reached_nodes(_flipped(links), best.nodes, tables).withColumn("behind", F.lit(True))
        whole = nodes.join(ahead, "node", "left").join(behind, "node", "left")
    region = (
        F.when(F.col("ahead") & F.col("behind"), CORE).when(F.col("behind"), IN).when(F.col("ahead"), OUT).otherwise(OTHER)
    )
    return whole.select("node", region.alias("region"))


def _within(parts: DataFrame, edges: DataFrame, best: _Largest, tables: _Tables) -> tuple[DataFrame, DataFrame]:
    """Parts that may still hold a better set than ``best``, and the edges inside them."""
    src = parts.select(F.col("node").alias("src"), "part")
    dst = parts.select(F.col("node").alias("dst"), F.col("part").alias("dst_part"))
    inner = tables.keep(edges.join(src, "src").join(dst, "dst").filter("part = dst_part").select("src", "dst"))
    inner = _flipped(_without_trees(_flipped(_without_trees(inner, tables)), tables))
    nodes = connected_pieces(inner, tables)
    able = nodes.groupBy("part").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("lowest")).filter(best.beaten_by())
    able = tables.keep(able.select("part"))
    return (
        nodes.join(able, "part", "left_semi").select("node", "part"),
        tables.keep(inner.join(nodes.withColumnRenamed("node", "src"), "src").join(able, "part", "left_semi").select("src", "dst")),
    )
