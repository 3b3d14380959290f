"""Stored profiles continued through a season, and raw sketch lines, against plain Python; all input is made up."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from kestrel.operators import graph as G
from kestrel.operators import ratings as R
from kestrel.sources import links, profiles

FILES = [
    [{"playerId": 1, "name": "Old", "rating": 0.1}, {"playerId": 2, "name": "Two", "foul": "3", "goals": 4, "passacc": 0.5}],
    [{"playerId": 1, "name": "First"}, {"playerId": 1, "name": "Ana", "rating": 0.7, "foul": 2, "no_matches": 9}],
    [{"playerId": "2", "name": "text id"}, {"name": "no id"}, {"playerId": 3.5}, 7, None, {"playerId": 5, "rating": None}],
    [],
]


def profile_files(spark):
    texts = [json.dumps(f, indent=2) for f in FILES]
    broken = [texts[0][:-3], texts[1] + "x", json.dumps(FILES[0][0]), "", None]
    return spark.createDataFrame(list(enumerate(texts + broken)), "file_no long, content string")


def test_stored_profiles(spark):
    files = profile_files(spark)
    assert sorted(r[0] for r in profiles.broken_profile_files(files).collect()) == [4, 5, 6, 7, 8]
    found = {r["player_id"]: r for r in profiles.stored_profiles(files).collect()}
    assert {p: r["name"] for p, r in found.items()} == {1: "Ana", 2: "Two", 5: None}
    assert (found[1]["rating"], found[1]["foul"], found[1]["goals"]) == (0.7, 2, None)
    assert (found[2]["foul"], found[2]["goals"]) == (None, 4)


def test_profile_files_in_a_folder(spark, scratch):
    for i, f in enumerate(FILES):
        with open(f"{scratch}/profiles-{i}.json", "w") as out:
            json.dump(f, out, indent=2)
    read = profiles.read_profile_files(spark, scratch)
    assert {r["file_no"]: json.loads(r["content"]) for r in read.collect()} == dict(enumerate(FILES))


def test_continued_profiles(spark):
    rng = random.Random(6)
    facts = [
        (m, p, rng.random(), rng.choice([0.0, 0.5, 1.0]), rng.choice([0.0, 0.0, 0.5]), rng.randrange(3), 0, rng.randrange(2))
        for p, n in ((1, 1), (2, 90), (4, 3)) for m in range(n)
    ]
    facts[0] = (0, 1, 0.3, 0.0, 0.0, 1, 0, 0)
    matches = [(m, None if m == 50 else dt.datetime(2024, 1, 1) + dt.timedelta(days=(m * 7) % 90)) for m in range(90)]
    found = R.continue_profiles(
        profiles.stored_profiles(profile_files(spark)),
        spark.createDataFrame(
            facts, "match_id long, player_id long, performance double, pass_acc double, shot_eff double, fouls int, own_goals int, goals int"
        ),
        spark.createDataFrame(matches, "match_id long, kickoff timestamp"),
    ).collect()
    start = {1: ("Ana", 2, 0, 0, 0.0, 0.0, 0.7, 9), 2: ("Two", 0, 4, 0, 0.5, 0.0, 0.5, 0), 5: (None, 0, 0, 0, 0.0, 0.0, 0.5, 0)}
    kickoff = dict(matches)
    for r in found:
        name, foul, goals, own, passacc, shots, rating, n = start.pop(r["player_id"], (None, 0, 0, 0, 0.0, 0.0, 0.5, 0))
        career = sorted((f for f in facts if f[1] == r["player_id"]), key=lambda f: (kickoff[f[0]] or dt.datetime.min, f[0]))
        for _, _, performance, acc, eff, fouls, own_goals, scored in career:
            foul, goals, own, n = foul + fouls, goals + scored, own + own_goals, n + 1
            passacc = acc if passacc == 0 else (passacc + acc) / 2
            shots = eff if shots == 0 else (shots + eff) / 2
            rating = (rating + performance) / 2
        assert tuple(r)[1:] == pytest.approx((name, foul, goals, own, passacc, shots, rating, n), abs=1e-12)
    assert not start and len(found) == 4
    assert next(r["rating"] for r in found if r["player_id"] == 1) == 0.5


GOOD = {
    "word": "cat", "countrycode": "US", "timestamp": "2026-03-04 12:00:00.25 UTC", "recognized": True,
    "key_id": "1234567890123456", "drawing": [[[1, 2.5], [3, 4]]],
}


def test_ids_survive_the_stored_formats(spark, scratch):
    ids = ["007", "7", "a b", "x,y", ' "q" ', "back\\slash", "in\rside", "tab\tin", "é", "1,0.5", ""]
    edges = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:] + ids[:1]))], "line_no long, src string, dst string")
    links.write_graph(G.link_adjacency(edges), G.link_initial_ranks(edges), f"{scratch}/graph")
    ranks = {r["node"]: float(r["rank"]) for r in links.read_rank_text(spark, f"{scratch}/graph/ranks").collect()}
    assert ranks == dict.fromkeys(ids, 1.0)
    lists = {r["src"]: r["dsts"] for r in links.read_adjacency(spark, f"{scratch}/graph/adjacency").collect()}
    assert lists == {a: [b] for a, b in zip(ids, ids[1:] + ids[:1])}
