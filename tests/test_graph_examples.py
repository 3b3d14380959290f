"""Worked examples and invariants for the link-graph operators."""

from __future__ import annotations

from kestrel.operators import graph as G


def lines(spark):
    raw = ["1\t2", "1\t10", "1\t2 ", "2\t1", "3\t1", "# note", "4", "5\t6 # note"]
    return spark.createDataFrame(list(enumerate(raw)), "line_no long, line string")


def test_edges_and_adjacency(spark):
    e = G.link_edges(lines(spark))
    assert e.count() == 5
    adj = {r["src"]: r["dsts"] for r in G.link_adjacency(e).collect()}
    assert adj == {"1": ["10", "2", "2"], "2": ["1"], "3": ["1"]}


def test_extra_tabs_stay_in_dst(spark):
    df = spark.createDataFrame([(0, "7\t8\tx"), (1, " 9 \t10\r\n")], "line_no long, line string")
    assert sorted(tuple(r)[1:] for r in G.link_edges(df).collect()) == [("7", "8\tx"), ("9 ", "10")]


def test_two_steps(spark):
    e = G.link_edges(lines(spark))
    r1 = {r["node"]: r["rank"] for r in G.pagerank_step(e, G.link_initial_ranks(e)).collect()}
    assert r1 == {"1": 1.85, "2": 0.71667, "3": 0.15}
    r2 = {r["node"]: r["rank"] for r in G.pagerank_steps(e, 2).collect()}
    assert r2 == {"1": 0.88667, "2": 1.19833, "3": 0.15}


def test_degrees(spark):
    e = G.link_edges(lines(spark))
    d = {r["node"]: (r["out_degree"], r["in_degree"], r["ranked"]) for r in G.link_degrees(e).collect()}
    assert d == {"1": (3, 2, True), "2": (1, 2, True), "3": (1, 0, True), "10": (0, 1, False)}


def test_rank_cleaning(spark):
    ranks = spark.createDataFrame(
        [(" 1 ", "0.5"), ("1", "0.75"), ("2", "nan"), ("3", ""), ("4", "1,2"), ("5", "-"), ("6", "1e-1")],
        "node string, rank string",
    )
    assert {r[0]: r[1] for r in G.link_ranks_clean(ranks).collect()} == {"1": 0.75, "6": 0.1}


def test_until_stable_reaches_tolerance(spark):
    e = G.link_edges(lines(spark))
    out = G.pagerank_until_stable(e, tol=1e-4).collect()
    assert all(r["rank"] >= 0.15 for r in out)
    steps = {r["steps"] for r in out}
    assert len(steps) == 1 and 1 <= steps.pop() <= 100


def test_edge_cleaning_matches_python(spark):
    import random

    rnd = random.Random(5)
    pieces = ["1", "22", "007", " ", "\t", "\r", "\n", "#", "x", "\t\t"]
    lines = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 6))) for _ in range(500)]

    def clean(line):
        t = line.strip(" \t\r\n")
        if "#" in t or "\t" not in t:
            return None
        src, dst = t.split("\t", 1)
        return (src, dst)

    expected = sorted((i, *e) for i, line in enumerate(lines) if (e := clean(line)) is not None)
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    got = sorted(tuple(r) for r in G.link_edges(df).collect())
    assert got == expected


def test_ranks_are_kept_as_tables(spark):
    """Each step starts from written ranks, so no step carries the plans of the steps before."""
    e = spark.createDataFrame([(1, "a", "b"), (2, "b", "a"), (3, "c", "a")], "line_no long, src string, dst string")
    ranks = G.pagerank_until_stable(e)
    assert ranks.inputFiles() and ranks.columns == ["node", "rank", "steps"]
    assert {r["node"] for r in ranks.collect()} == {"a", "b", "c"}
