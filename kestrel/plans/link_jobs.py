"""Link-graph jobs over the stored ``link_lines`` and ``link_ranks`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import graph as G
from kestrel.operators import regions, suggestions
from kestrel.session import fresh_dir, kept, work_dir
from kestrel.sources.links import read_adjacency, read_link_lines, read_rank_text, write_graph, write_ranks


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.link_edges(read_link_lines(spark, f"{data_dir}/link_lines.parquet"))


def _ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.link_ranks_clean(spark.read.parquet(f"{data_dir}/link_ranks.parquet").select("node", "rank"))


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned (line_no, src, dst) edges."""
    return _edges(spark, data_dir)


def link_adjacency(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Adjacency list of every source node, stored with a rank file (rank 1 per source) and read back."""
    path = path or fresh_dir(spark, "link_graph")
    write_adjacency_and_ranks(spark, data_dir, path)
    return read_adjacency(spark, f"{path}/adjacency")


def link_initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 1 for every node with an outgoing edge."""
    return G.link_initial_ranks(_edges(spark, data_dir))


def link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out- and in-degree of every node."""
    return G.link_degrees(_edges(spark, data_dir))


def link_ranks_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One numeric rank per node of the stored rank vector."""
    return _ranks(spark, data_dir)


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carried along each edge with both ends ranked."""
    return G.rank_contributions(_edges(spark, data_dir), _ranks(spark, data_dir))


def pagerank_step(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One damped step from the stored rank vector; the new ranks are written in the format they are read in."""
    ranks = kept(G.pagerank_step(_edges(spark, data_dir), _ranks(spark, data_dir)))
    write_ranks(ranks, path or fresh_dir(spark, "link_ranks"))
    return ranks


def pagerank_steps(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """``n`` damped steps from rank 1."""
    return G.pagerank_steps(_edges(spark, data_dir), n)


def pagerank_until_stable(spark: SparkSession, data_dir: str, tol: float = 1e-4, max_steps: int = 100) -> DataFrame:
    """Damped steps until no rank moves by more than ``tol``."""
    return G.pagerank_until_stable(_edges(spark, data_dir), tol, max_steps)


def write_adjacency_and_ranks(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the adjacency lists and the side rank file (rank 1 per source) from one edge scan."""
    edges = _edges(spark, data_dir)
    write_graph(G.link_adjacency(edges), G.link_initial_ranks(edges), path)


def link_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region of every node: in the core, leading into it, reached from it, or other."""
    return regions.link_regions(_edges(spark, data_dir))


def link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten nodes for every node that it does not link to but many of its link targets do."""
    work_dir(spark)
    return suggestions.link_suggestions(_edges(spark, data_dir))


def link_adjacency_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the adjacency lists and the rank file, and return both as read back from storage."""
    path = path or fresh_dir(spark, "link_graph")
    write_adjacency_and_ranks(spark, data_dir, path)
    ranks = read_rank_text(spark, f"{path}/ranks").select(F.col("node").alias("src"), F.col("rank").cast("double"))
    return read_adjacency(spark, f"{path}/adjacency").join(ranks, "src", "full").select("src", "dsts", "rank")
