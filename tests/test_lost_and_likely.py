"""Feed gaps, link suggestions, passing threat and the title race against plain Python on made-up rows."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest

from kestrel.operators import gaps, suggestions, threat, title


@pytest.mark.parametrize("block", [4, 100_000])
def test_feed_gaps(spark, block):
    rng = random.Random(5)
    seqs = {1: [2, 3, 3, 6, 8], 2: [1, 2, 3], 3: [None, 0, -4], 4: rng.sample(range(1, 60), 25), 6: [None], None: [3]}
    events = spark.createDataFrame([(m, s) for m, found in seqs.items() for s in found], "match_id long, seq long")
    matches = spark.createDataFrame([(m,) for m in (1, 3, 4, 5)], "match_id long")
    expected = {(2, "record", None, None), (6, "record", None, None), (3, "events", 1, None), (5, "events", 1, None)}
    for m in (1, 4):
        lost = sorted(set(range(1, max(seqs[m]))) - set(seqs[m]))
        for _, run in itertools.groupby(enumerate(lost), key=lambda p: p[1] - p[0]):
            run = [s for _, s in run]
            expected.add((m, "events", run[0], run[-1]))
    assert {(1, "events", a, b) for a, b in ((1, 1), (4, 5), (7, 7))} <= expected
    found = [tuple(r) for r in gaps.feed_gaps(events.repartition(3), matches, block).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("paths_per_part", [3, 1_000_000])
def test_link_suggestions(spark, paths_per_part):
    rng = random.Random(6)
    edges = [(str(rng.randrange(40)), str(int(rng.random() ** 2 * 40))) for _ in range(260)]
    edges += [(f"{i:03d}", "0") for i in range(40)] + [("a", "b"), ("b", "a"), ("é", "a")]
    links = {e for e in edges if e[0] != e[1]}
    shared = Counter((s, d) for s, m in links for n, d in links if m == n and s != d and (s, d) not in links)
    expected = set()
    for s in {s for s, _ in shared}:
        best = sorted((-n, d) for (source, d), n in shared.items() if source == s)[:10]
        expected |= {(s, i, d, -n) for i, (n, d) in enumerate(best, start=1)}
    df = spark.createDataFrame(edges * 2, "src string, dst string").repartition(4)
    found = [tuple(r) for r in suggestions.link_suggestions(df, paths_per_part=paths_per_part).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_suggestions_move_paths_once(spark):
    """Pairs are counted where their source is ranked, so no step deals them out by both of their ends."""
    df = spark.createDataFrame([("a", "b"), ("b", "c")], "src string, dst string")
    plan = suggestions.link_suggestions(df)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(src" in plan
    assert not re.search(r"hashpartitioning\(src#\d+, (share#\d+, )?dst#", plan)


def test_pass_threat(spark):
    rng = random.Random(7)
    spot = lambda: (rng.choice([0.0, 100.0, 50.0, 101.0, None, rng.uniform(0, 100)]), float(rng.randrange(0, 101, 25)))
    rows = [
        (rng.randrange(5), rng.choice([8, 8, 8, 10, 1]), rng.choice([[1801], [1802], [101, 1801], [101], None]),
         rng.choice([[spot(), spot()]] * 9 + [[spot()], None]))
        for _ in range(900)
    ]
    events = spark.createDataFrame(
        rows, "player_id long, event_type int, tags array<int>, positions array<struct<x: double, y: double>>"
    )

    def zone(places, i):
        x, y = places[i] if places and i < len(places) else (None, None)
        inside = x is not None and 0 <= x <= 100
        return (min(int(x * 16 / 100), 15), min(int(y * 12 / 100), 11)) if inside else None

    used = [(p, kind, tags or [], zone(at, 0), zone(at, 1)) for p, kind, tags, at in rows if kind in (8, 10)]
    used = [u for u in used if u[3] and (u[1] == 10 or u[4])]
    value = dict.fromkeys({z for u in used for z in u[3:] if z}, 0.0)
    for _ in range(50):
        total = dict.fromkeys(value, 0.0)
        for _, kind, tags, start, end in used:
            total[start] += 1801 in tags and (101 in tags if kind == 10 else value[end])
        plays = Counter(u[3] for u in used)
        value = {z: total[z] / plays[z] if plays[z] else 0.0 for z in value}
    expected = {
        p: (len(own), sum(value[u[4]] - value[u[3]] for u in own if 1801 in u[2]))
        for p in range(5) if (own := [u for u in used if u[0] == p and u[1] == 8])
    }
    found = {r[0]: tuple(r)[1:] for r in threat.pass_threat(events).collect()}
    assert found.keys() == expected.keys()
    for p, values in expected.items():
        assert found[p] == pytest.approx(values, abs=1e-9)


def test_title_race_equals_all_outcomes(spark):
    points = {1: 10, 2: 9, 3: 7, 4: 0}
    fixtures = [(1, 1, 2, 70.0), (2, 2, 3, 40.0), (3, 3, 1, 120.0), (4, 4, 1, -5.0), (5, 2, 5, 50.0), (6, 3, 2, 35.0)]
    chance, mean = Counter(), Counter()
    for homes in itertools.product((True, False), repeat=len(fixtures)):
        final, weight = Counter(points) + Counter({5: 0}), 1.0
        for (_, home, away, p), home_wins in zip(fixtures, homes):
            p = min(1, max(0, p / 100))
            weight *= p if home_wins else 1 - p
            final[home if home_wins else away] += 3
        top = [t for t in final if final[t] == max(final.values())]
        chance.update({t: weight / len(top) for t in top})
        mean.update({t: weight * n for t, n in final.items()})
    race = title.title_race(
        spark.createDataFrame(list(points.items()), "team_id long, points long"),
        spark.createDataFrame(fixtures, "match_id long, home_team_id long, away_team_id long, home_chance double"),
    )
    found = {r["team_id"]: r for r in race.collect()}
    assert found.keys() == {1, 2, 3, 4, 5}
    assert sum(r["title_chance"] for r in found.values()) == pytest.approx(1)
    for team, r in found.items():
        assert r["points"] == points.get(team, 0)
        assert r["expected_points"] == pytest.approx(mean[team])
        assert r["title_chance"] == pytest.approx(chance[team], abs=0.02)
