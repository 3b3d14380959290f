"""Invariants over the stored tables: input order and partitioning change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from kestrel.operators import chemistry as C
from kestrel.operators import graph as G
from kestrel.operators.metrics import CORRECTED, LITERAL
from kestrel.operators.ratings import FACT_COLUMNS
from kestrel.plans.feed_jobs import League
from kestrel.sources.feed import read_feed
from tests.compare import same_rows, spark_rows


def _league(spark, folder, shuffle: bool) -> League:
    lines = read_feed(spark, f"{folder}/match_feed.parquet")
    if shuffle:
        lines = lines.repartition(5).orderBy(F.rand(7))
    return League(lines, spark.read.parquet(f"{folder}/players.parquet"), spark.read.parquet(f"{folder}/teams.parquet"))


def test_feed_order_changes_nothing(spark, sf0001):
    a, b = _league(spark, sf0001, False), _league(spark, sf0001, True)
    for rules in (LITERAL, CORRECTED):
        ok, why = same_rows(spark_rows(a.facts(rules).select(*FACT_COLUMNS)), spark_rows(b.facts(rules).select(*FACT_COLUMNS)))
        assert ok, why
        ok, why = same_rows(spark_rows(a.chemistry(rules)), spark_rows(b.chemistry(rules)))
        assert ok, why


def test_chances_sum_to_100(spark, sf001):
    lg = _league(spark, sf001, False)
    for rules in (LITERAL, CORRECTED):
        facts = lg.facts(rules)
        hist = C.chemistry_history(C.player_pairs(facts, rules), lg.matches)
        out = C.match_win_chances(facts, hist, lg.matches, rules)
        assert out.filter(F.abs(F.col("home_chance") + F.col("away_chance") - 100) > 1e-9).count() == 0


def test_ranks_at_least_base_and_partitioning_free(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/link_lines.parquet")
    a = G.pagerank_steps(G.link_edges(lines), 3)
    b = G.pagerank_steps(G.link_edges(lines.repartition(7)), 3)
    assert a.filter(F.col("rank") < 0.15).count() == 0
    ok, why = same_rows(spark_rows(a), spark_rows(b))
    assert ok, why
