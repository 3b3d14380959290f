"""Link graph: edge cleaning, adjacency lists, degrees and damped rank steps.

The rank step works on a weighted edge table rather than on adjacency arrays, so a
hub never becomes one huge row: duplicate edges collapse into one weight
``count / out_degree``, edges to unranked nodes are dropped once up front, and each
step is an equi-join on ``src`` followed by a sum on ``dst`` that Spark combines
map-side before the shuffle (node 1 receives a tenth of all edges).  Iterative runs
write the edge table once and the rank vector after every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions import strip_ws
from kestrel.session import fresh_dir
from kestrel.sources.sinks import write_table

DAMPING = 0.85
BASE_RANK = 0.15

# A finite decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def link_edges(lines: DataFrame) -> DataFrame:
    """(line_no, src, dst) from raw lines: trimmed, no '#', split at the first tab."""
    t = strip_ws("line")
    return (
        lines.select("line_no", t.alias("t"))
        .filter(~F.col("t").contains("#"))
        .withColumn("tab", F.instr("t", "\t"))
        .filter(F.col("tab") > 0)
        .select(
            "line_no",
            F.col("t").substr(F.lit(1), F.col("tab") - 1).alias("src"),
            F.col("t").substr(F.col("tab") + 1, F.lit(1 << 30)).alias("dst"),
        )
    )


def link_adjacency(edges: DataFrame) -> DataFrame:
    """Per source: every destination, duplicates kept, sorted as text."""
    return edges.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("dsts"))


def link_initial_ranks(edges: DataFrame) -> DataFrame:
    """Rank 1.0 for every node with an outgoing edge."""
    return edges.select(F.col("src").alias("node")).distinct().withColumn("rank", F.lit(1.0))


def link_degrees(edges: DataFrame) -> DataFrame:
    """Out- and in-degree of every node seen as src or dst; ranked = has an outgoing edge."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    ).select("e.*")
    return (
        ends.groupBy("node")
        .agg(F.sum("o").cast("bigint").alias("out_degree"), F.sum("i").cast("bigint").alias("in_degree"))
        .withColumn("ranked", F.col("out_degree") > 0)
    )


def link_ranks_clean(ranks: DataFrame) -> DataFrame:
    """One numeric rank per trimmed node; unparsable or non-finite ranks dropped; greatest kept."""
    r = strip_ws("rank")
    value = F.when(r.rlike(DECIMAL_PATTERN), r.try_cast("double"))
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return (
        ranks.select(strip_ws("node").alias("node"), value.alias("rank"))
        .filter(finite)
        .groupBy("node")
        .agg(F.max("rank").alias("rank"))
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def weighted_edges(edges: DataFrame, ranked_nodes: DataFrame) -> DataFrame:
    """(src, dst, weight) for edges with both ends ranked; weight = copies / out-degree(src).

    Out-degree counts every edge leaving ``src``, also those to unranked nodes, so the
    mass sent to unranked targets is lost as in the original algorithm.
    """
    ranked = ranked_nodes.select(F.col("node"))
    deg = out_degrees(edges)
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))
    return (
        pairs.join(ranked.withColumnRenamed("node", "src"), "src", "left_semi")
        .join(ranked.withColumnRenamed("node", "dst"), "dst", "left_semi")
        .join(deg, "src")
        .select("src", "dst", (F.col("copies") / F.col("out_degree")).alias("weight"))
    )


def rank_contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per edge with both ends ranked: rank(src) / out-degree(src)."""
    deg = out_degrees(edges)
    ranked_dst = ranks.select(F.col("node").alias("dst"))
    return (
        edges.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
        .join(ranked_dst, "dst", "left_semi")
        .join(deg, "src")
        .select("line_no", "src", "dst", (F.col("rank") / F.col("out_degree")).alias("contribution"))
    )


def _step(weighted: DataFrame, ranks: DataFrame) -> DataFrame:
    """(node, rank, moved): ranks after one damped step, and by how much each of them changed."""
    received = (
        weighted.join(ranks.select(F.col("node").alias("src"), F.col("rank").alias("r")), "src")
        .groupBy(F.col("dst").alias("node"))
        .agg(F.sum(F.col("weight") * F.col("r")).alias("received"))
    )
    rank = F.round(F.lit(BASE_RANK) + F.lit(DAMPING) * F.coalesce(F.col("received"), F.lit(0.0)), 5)
    return ranks.select("node", "rank").join(received, "node", "left").select(
        "node", rank.alias("rank"), F.abs(rank - F.col("rank")).alias("moved")
    )


def pagerank_step(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """One damped step: 0.15 + 0.85 * received, rounded to 5 places, for ranked nodes."""
    return _step(weighted_edges(edges, ranks), ranks).select("node", "rank")


def pagerank_from_adjacency(adjacency: DataFrame, ranks: DataFrame) -> DataFrame:
    """The same step, reading edges from stored adjacency lists (one edge per entry)."""
    edges = adjacency.select("src", F.explode("dsts").alias("dst"))
    return pagerank_step(edges, ranks)


class _Iteration:
    """Shared state of an iterative rank run: edges and ranks, both kept as written tables.

    Every step starts from tables, so its plan stays small and adaptive execution chooses partitions and
    joins by their size; cached frames would keep the plans and partition numbers of all steps before.
    """

    def __init__(self, edges: DataFrame):
        self.folder = fresh_dir(edges.sparkSession, "ranks")
        self.ranks = write_table(link_initial_ranks(edges), f"{self.folder}/0")
        # Not partitioned by src: the join then shuffles unless the ranks are small, which lets adaptive
        # execution split a source with a huge out-degree.
        self.weighted = write_table(weighted_edges(edges, self.ranks), f"{self.folder}/edges")
        self.steps = 0

    def advance(self) -> None:
        self.steps += 1
        self.ranks = write_table(_step(self.weighted, self.ranks), f"{self.folder}/{self.steps}")


def pagerank_steps(edges: DataFrame, n: int = 20) -> DataFrame:
    """``n`` damped steps from rank 1 for every node with an outgoing edge."""
    it = _Iteration(edges)
    for _ in range(n):
        it.advance()
    return it.ranks.select("node", "rank")


def pagerank_until_stable(edges: DataFrame, tol: float = 1e-4, max_steps: int = 100) -> DataFrame:
    """Steps until no rank moves by more than ``tol`` (or ``max_steps``); adds ``steps``."""
    it = _Iteration(edges)
    while it.steps < max_steps:
        it.advance()
        moved = it.ranks.agg(F.max("moved")).first()[0]
        if moved is None or moved <= tol:
            break
    return it.ranks.select("node", "rank", F.lit(it.steps).cast("int").alias("steps"))
