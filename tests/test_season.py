"""Standings, elevens, forecasts and the passing network against plain Python on random made-up seasons."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from kestrel.operators import forecasts, graph, passing, season
from kestrel.streaming.table_stream import LeagueTableJob
from tests.football_fixture import feed_values, lines_frame, teams_frame

ROLES = ("GK", "DF", "MD", "FW")


def made_up_season(seed=1, n=24):
    """Matches (some at the same time, some without one), and two sides of three starters each."""
    rng = random.Random(seed)
    matches, lineups, facts = [], [], []
    for m in range(n):
        home, away = rng.sample(range(1, 5), 2)
        kickoff = None if m == 5 else dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randrange(12))
        scores = (None, 1) if m == 7 else (rng.randrange(4), rng.randrange(4))
        matches.append((m, kickoff, rng.choice([home, away, 0, 99]), rng.choice([1, 2, None]), home, away, *scores))
        for team in (home, away):
            for player in rng.sample(range(team * 10, team * 10 + 5), 1 if m == 9 else 3):
                lineups.append((m, team, player))
                facts.append((m, player, team, rng.random(), rng.choice([0.25, 0.5, rng.random()])))
    return matches, lineups, facts


MATCHES = (
    "match_id long, kickoff timestamp, winner long, gameweek int, home_team_id long, away_team_id long, "
    "home_score int, away_score int"
)


def frames(spark, matches, lineups, facts):
    return (
        spark.createDataFrame(matches, MATCHES).repartition(3),
        spark.createDataFrame(lineups, "match_id long, team_id long, player_id long"),
        spark.createDataFrame(facts, "match_id long, player_id long, team_id long, rating double, performance double"),
    )


def steps_of(facts):
    by_match = itertools.groupby(sorted(facts), key=lambda f: f[0])
    return [
        (m, p[1], q[1], round(p[3] - q[3], 3)) for m, rows in by_match for p, q in itertools.combinations_with_replacement(sorted(rows), 2)
    ]


def expected_forecasts(matches, lineups, facts):
    kickoff = {m[0]: m[1] for m in matches}
    found = {}
    for m, at, winner, _, home, away, *_ in matches:
        known = {k for k, t in kickoff.items() if t and at and t < at}
        side = {}
        for team in (home, away):
            players = [p for mm, t, p in lineups if (mm, t) == (m, team)]
            strengths = []
            for p in players:
                past = [(kickoff[f[0]], f[0], f[3]) for f in facts if f[1] == p and f[0] in known]
                seen = [
                    0.5 + sum(s for k, a, b, s in steps_of(facts) if k in known and {a, b} == {p, q}) for q in players if q != p
                ]
                if seen:
                    strengths.append((max(past)[2] if past else 0.5) * sum(seen) / len(seen))
            side[team] = sum(strengths) / len(strengths) if strengths else None
        chance = 50.0 if None in side.values() else 50 + 50 * (side[home] - side[away])
        outcome = {home: 1.0, away: 0.0, 0: 0.5}.get(winner)
        found[m] = (chance, 100 - chance, outcome, None if outcome is None else (chance / 100 - outcome) ** 2)
    return found


def test_forecasts_use_earlier_matches_only(spark):
    matches, lineups, facts = made_up_season()
    pairs = spark.createDataFrame(steps_of(facts), "match_id long, p long, q long, step double")
    m, lu, f = frames(spark, matches, lineups, facts)
    found = {r[0]: tuple(r)[1:] for r in forecasts.forecast_backtest(m, lu, f, pairs).collect()}
    expected = expected_forecasts(matches, lineups, facts)
    assert found.keys() == expected.keys()
    for match, values in expected.items():
        assert found[match] == pytest.approx(values, abs=1e-9)
    # Without the later half of the season, the forecasts of the first half stay as they are.
    early = F.coalesce(F.col("kickoff") < dt.datetime(2024, 1, 6), F.lit(False))
    for r in forecasts.forecast_backtest(m.filter(early), lu, f, pairs).collect():
        assert tuple(r)[1:] == pytest.approx(found[r[0]], abs=1e-9)


def test_standings(spark):
    matches, *_ = made_up_season(2, 40)
    teams = spark.createDataFrame([(1, "One"), (2, "Two"), (3, "Three")], "team_id long, short_name string")
    table = season.standings(season.match_results(spark.createDataFrame(matches, MATCHES)), teams).collect()
    totals = {}
    for _, _, winner, _, home, away, scored, conceded in matches:
        if None in (scored, conceded) or winner not in (home, away, 0):
            continue
        for team, gf, ga in ((home, scored, conceded), (away, conceded, scored)):
            t = totals.setdefault(team, [0] * 7)
            won, drawn = winner == team, winner == 0
            for i, v in enumerate((1, won, drawn, not won and not drawn, gf, ga, 3 * won + drawn)):
                t[i] += v
    rank = {team: (t[6], t[4] - t[5], t[4]) for team, t in totals.items()}
    names = {1: "One", 2: "Two", 3: "Three"}
    assert {tuple(r) for r in table} == {
        (1 + sum(other > rank[team] for other in rank.values()), team, names.get(team), *t) for team, t in totals.items()
    }


def test_best_elevens_equal_trying_all(spark):
    rng = random.Random(3)
    players = [(i, f"P{i}", rng.choice(ROLES[1:]) if i > 2 else "GK") for i in range(15)] + [(99, "none", "XX")]
    facts = [(week, i, rng.choice([0.1, 0.2, 0.3, rng.random()])) for week in range(3) for i, *_ in players if rng.random() < 0.97]
    facts += [(3, i, 0.5) for i in range(2, 6)]  # a week that cannot field an eleven
    found = season.best_elevens(
        spark.createDataFrame(facts, "match_id long, player_id long, performance double"),
        spark.createDataFrame([(w, w) for w in range(4)], "match_id long, gameweek int"),
        spark.createDataFrame(players, "player_id long, name string, role string"),
    ).collect()
    role = {i: r for i, _, r in players}
    for week in range(4):
        score = {i: round(s, 6) for w, i, s in facts if w == week and role[i] in ROLES}
        valid = [
            c for c in itertools.combinations(sorted(score), 11)
            if all(sum(role[i] == r for i in c) >= q for r, q in season.QUOTAS.items()) and sum(role[i] == "GK" for i in c) == 1
        ]
        best = max(valid, key=lambda c: (round(sum(score[i] for i in c), 9), [-i for i in c]), default=())
        chosen = {r["player_id"]: r["score"] for r in found if r["gameweek"] == week}
        assert sum(chosen.values()) == pytest.approx(sum(score[i] for i in best))
        assert len(chosen) == len(best)
        for i in chosen:  # no player left out is preferred to a chosen one of the same role
            assert all((-score[o], o) > (-score[i], i) for o in score if o not in chosen and role[o] == role[i])


def test_pass_network(spark):
    rng = random.Random(4)
    events = [
        (i, m, rng.randrange(1, 7), None if i % 17 == 0 else i // 2, rng.choice([8, 8, 10]), rng.choice([[1801], [1802], None]))
        for i, m in enumerate(rng.choices(range(3), k=400))
    ]
    rows = [(i, m, p, p % 2, seq, kind, tags) for i, m, p, seq, kind, tags in events]
    df = spark.createDataFrame(
        rows, "event_id long, match_id long, player_id long, team_id long, seq long, event_type int, tags array<int>"
    ).repartition(4)
    edges = []
    for m in range(3):
        play = sorted((r for r in rows if r[1] == m and r[4] is not None), key=lambda r: (r[4], r[0]))
        edges += [
            (a[2], b[2]) for a, b in zip(play, play[1:]) if a[5] == 8 and a[6] == [1801] and a[2] != b[2] and a[3] == b[3]
        ]
    assert sorted(tuple(r) for r in passing.pass_edges(df).collect()) == sorted(edges)
    ranks = {r[0]: r[1] for r in graph.pagerank_steps(spark.createDataFrame(edges, "src long, dst long"), 4).collect()}
    found = {r["player_id"]: tuple(r)[1:] for r in passing.pass_network_ranks(df, 4).collect()}
    assert found == {
        p: (sum(a == p for a, _ in edges), sum(b == p for _, b in edges), rank) for p, rank in ranks.items()
    }


def test_live_table_from_text_files(spark, scratch):
    """Bare lines in text files, stopped and started again; a re-sent and changed record counts for nothing."""
    first, second = feed_values(500), feed_values(501, 2000)
    changed = [v.replace('"winner": 100', '"winner": 200') for v in first[:1]]
    files = [first[3:], [f"  {first[0]}\t", "", "{broken", *second[:4]], changed + second[4:], ["  "]]

    def write(i):
        with open(f"{scratch}/source/{i}.txt", "w") as out:
            out.write("".join(f"{line}\n" for line in files[i]))

    def run():
        job = LeagueTableJob(spark, f"{scratch}/state", teams_frame(spark), buckets=4)
        lines = spark.readStream.option("maxFilesPerTrigger", 1).text(f"{scratch}/source")
        job.start(lines, f"{scratch}/checkpoint", available_now=True).awaitTermination()
        return job

    os.mkdir(f"{scratch}/source")
    for part in ((0, 1), (2, 3)):
        for i in part:
            write(i)
            os.utime(f"{scratch}/source/{i}.txt", (1e9 + i, 1e9 + i))
        job = run()
    found = {tuple(r) for r in job.latest().collect()}
    assert found == {(1, 100, "Alpha", 2, 2, 0, 0, 2, 0, 6), (2, 200, "Beta", 2, 0, 0, 2, 0, 2, 0)}
    assert [r["value"] for r in job.rejects().collect()] == ["{broken"]
    job.process_batch(spark.createDataFrame([(v,) for v in changed + second], "value string"), 2)  # a retry
    assert {tuple(r) for r in job.latest().collect()} == found
