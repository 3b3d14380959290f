"""Link regions against a plain search on random and awkward graphs."""

from __future__ import annotations

import random

import pytest

from kestrel.operators import regions as R


@pytest.fixture(autouse=True)
def one_partition(spark):
    """The graphs are tiny, and a search takes many small steps."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def reach(edges, start):
    found, open_ = set(start), list(start)
    while open_:
        for new in edges.get(open_.pop(), ()):
            if new not in found:
                found.add(new)
                open_.append(new)
    return found


def expected_regions(pairs):
    forward, backward = {}, {}
    for a, b in pairs:
        forward.setdefault(a, set()).add(b)
        backward.setdefault(b, set()).add(a)
    nodes, core = {n for p in pairs for n in p}, set()
    left = set(nodes)
    while left:
        node = min(left)
        same = reach(forward, [node]) & reach(backward, [node])
        left -= same
        if len(same) > len(core):
            core = same
    ahead, behind = reach(forward, core), reach(backward, core)
    return {
        n: "core" if n in core else "in" if n in behind else "out" if n in ahead else "other" for n in nodes
    }


def found_regions(spark, pairs):
    df = spark.createDataFrame([(str(a), str(b)) for a, b in pairs], "src string, dst string")
    return {r["node"]: r["region"] for r in R.link_regions(df).collect()}


def as_text(pairs):
    return [(str(a), str(b)) for a, b in pairs]


def random_graph(seed, nodes, links):
    rng = random.Random(seed)
    return as_text((rng.randrange(nodes), rng.randrange(nodes)) for _ in range(links))


CHAIN = [(i, i + 1) for i in range(300)]
GRAPHS = {
    "example": [(1, 2), (2, 1), (3, 1), (2, 4), (5, 4)],
    "equal rings": [(7, 8), (8, 7), (3, 9), (9, 3), (9, 7), (7, 7), (3, 9)],
    "long chain into a ring": [*CHAIN, (300, 290), (295, 5000)],
    "long ring with branches": [*CHAIN, (300, 0), *[(i, 10_000 + i) for i in range(0, 300, 7)], (20_000, 5)],
    "chain of rings": [e for i in range(0, 6, 3) for e in ((i, i + 1), (i + 1, i + 2), (i + 2, i), (i, i + 3))] + [(6, 7), (7, 8), (8, 9), (9, 6)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_awkward_graphs(spark, name):
    pairs = as_text(GRAPHS[name])
    assert found_regions(spark, pairs) == expected_regions(pairs)


@pytest.mark.parametrize(("nodes", "links"), [(60, 90)])
def test_random_graphs(spark, nodes, links):
    pairs = random_graph(nodes, nodes, links)
    assert found_regions(spark, pairs) == expected_regions(pairs)


def test_no_edges(spark):
    assert found_regions(spark, []) == {}


def test_separate_sets_are_searched_together(spark, monkeypatch):
    """Rings of 2 to 9 nodes without a link between them take two searches, not one for every ring."""
    searches, search = [], R.reached_nodes
    monkeypatch.setattr(R, "reached_nodes", lambda *a: searches.append(a) or search(*a))
    pairs = as_text((10 * n + i, 10 * n + (i + 1) % n) for n in range(2, 10) for i in range(n))
    assert found_regions(spark, pairs) == expected_regions(pairs)
    assert len(searches) <= 6  # ahead and behind, for each search and for the regions


def test_connected_pieces(spark):
    pairs = as_text([*CHAIN[:40], (900, 40), (500, 501), (502, 501), (7, 3)])
    found = {r["node"]: r["part"] for r in R.connected_pieces(spark.createDataFrame(pairs, "src string, dst string")).collect()}
    assert found == {n: "500" if n in ("500", "501", "502") else "0" for p in pairs for n in p}
