"""Near-duplicate groups against brute force over all pairs of made-up texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from kestrel.llm import near_duplicates
from kestrel.llm.components import connected_components


def plain_set(text: str | None, size: int) -> set:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def smallest_reachable(nodes: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    root = {n: n for n in nodes}
    for _ in nodes:
        for u, v in links:
            root[u] = root[v] = min(root[u], root[v])
    return root


def expected_groups(texts: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    sets = {i: plain_set(t, size) for i, t in texts.items()}
    links = [
        (i, j) for i, a in sets.items() for j, b in sets.items()
        if i < j and a and b and 100 * len(a & b) >= percent * len(a | b)
    ]
    return smallest_reachable(list(texts), links)


def edited_copies(n: int) -> list[str]:
    """Copies of a few texts with some words changed, so that many pairs lie near the threshold."""
    rng = random.Random(8)
    bases = [[f"w{rng.randrange(5000)}" for _ in range(rng.choice((12, 60, 200)))] for _ in range(6)]
    copies = []
    for _ in range(n):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, max(1, len(words) // 30))):
            words[rng.randrange(len(words))] = f"x{rng.randrange(9)}"
        copies.append(" ".join(words).upper() if rng.random() < 0.1 else " ".join(words))
    return copies


@pytest.mark.parametrize(("size", "threshold", "block"), [(3, 0.85, 2000), (5, 0.8, 2000), (3, 0.85, 7)])
def test_groups_match_all_pairs(spark, odd_documents, odd_texts, monkeypatch, size, threshold, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
    texts = dict(enumerate(odd_texts)) | {100 + i: t for i, t in enumerate(edited_copies(160))}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, node string")
    got = near_duplicates.near_duplicate_groups(docs.repartition(5), size=size, threshold=threshold).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == expected_groups(texts, size, round(100 * threshold))
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(plain_set(t, size)) for i, t in texts.items()}


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f g"), (1, "A b c d e f g"), (1, "A b c d e f g"), (2, "other"), (None, "other"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, (r["doc_id"] for r in kept.collect()))) == ["1", "2", "5", "None"]


def test_empty_table(odd_documents):
    empty = odd_documents.filter("false")
    assert near_duplicates.near_duplicate_groups(empty).isEmpty()
    assert near_duplicates.without_near_duplicates(empty).isEmpty()


def test_components_of_random_graphs(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    links += [(1000 + i, 1001 + i) for i in range(40)] + [(2000, 2000 + i) for i in range(1, 90)]
    nodes = sorted({n for u, v in links if u != v for n in (u, v)})
    found = connected_components(spark.createDataFrame(links, "u long, v long")).collect()
    assert len(found) == len(nodes)
    assert {r["node"]: r["component"] for r in found} == smallest_reachable(nodes, [e for e in links if e[0] != e[1]])
