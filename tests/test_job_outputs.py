"""Written outputs read back with the same values."""

from __future__ import annotations

from kestrel.operators import graph as G
from kestrel.plans import feed_jobs, link_jobs, request_jobs
from kestrel.sources.links import read_adjacency, read_rank_text, write_graph
from kestrel.sources.sinks import write_counts_as_lines
from tests.compare import same_rows, spark_rows


def test_imputed_profiles_round_trip(spark, sf0001, scratch):
    expected = request_jobs.impute_ratings(spark, sf0001, f"{scratch}/profiles")
    back = spark.read.schema(expected.schema).json(f"{scratch}/profiles")
    ok, why = same_rows(spark_rows(back), spark_rows(expected))
    assert ok, why


def test_graph_files_round_trip(spark, sf0001, scratch):
    edges = link_jobs.link_edges(spark, sf0001)
    adjacency, ranks = G.link_adjacency(edges), G.link_initial_ranks(edges)
    write_graph(adjacency, ranks, f"{scratch}/graph")
    assert sorted(spark_rows(read_adjacency(spark, f"{scratch}/graph/adjacency"))) == sorted(spark_rows(adjacency))
    back = G.link_ranks_clean(read_rank_text(spark, f"{scratch}/graph/ranks"))
    assert sorted(spark_rows(back)) == sorted(spark_rows(ranks))


def test_count_lines(spark, scratch):
    df = spark.createDataFrame([(3, 1)], "recognized long, unrecognized_weekend long")
    write_counts_as_lines(df, f"{scratch}/counts")
    assert sorted(r[0] for r in spark.read.text(f"{scratch}/counts").collect()) == ["recognized,3", "unrecognized_weekend,1"]


def test_link_outputs(spark, sf0001, scratch):
    step = link_jobs.pagerank_step(spark, sf0001, path=f"{scratch}/step")
    back = G.link_ranks_clean(read_rank_text(spark, f"{scratch}/step"))
    ok, why = same_rows(spark_rows(back), spark_rows(step))
    assert ok, why
    lists = link_jobs.link_adjacency(spark, sf0001, path=f"{scratch}/graph")
    assert read_rank_text(spark, f"{scratch}/graph/ranks").count() == lists.count()


def test_feed_outputs(spark, sf0001, scratch):
    feed_jobs.feed_events(spark, sf0001, rejects_path=f"{scratch}/rejects")
    assert spark.read.parquet(f"{scratch}/rejects").count() == feed_jobs.feed_rejects(spark, sf0001).count() > 0
    chemistry = feed_jobs.pair_chemistry(spark, sf0001, path=f"{scratch}/chemistry")
    assert spark.read.parquet(f"{scratch}/chemistry").count() == chemistry.count() > 0
    request_jobs.answer_requests(spark, sf0001, path=f"{scratch}/answers")
    answers = spark.read.json(f"{scratch}/answers")
    assert answers.count() == spark.read.parquet(f"{sf0001}/requests.parquet").count()
