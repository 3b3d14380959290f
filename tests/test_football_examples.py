"""Worked example of one match under both rule readings, plus odd feed lines."""

from __future__ import annotations

import json

import pytest

from kestrel.operators import chemistry as C
from kestrel.operators import matches as M
from kestrel.operators.metrics import CORRECTED, LITERAL
from tests.football_fixture import MATCH_ID, feed_values, league

METRICS = ("pass_acc", "duel_eff", "fk_eff", "shot_eff", "contribution", "performance", "rating")

EXPECTED = {
    LITERAL: {
        1: (0.333333, 0.75, 1.0, 0.25, 0.6125, 0.6075, 0.55375),
        2: (0.0, -1.0, 0.0, 0.0, -0.166667, -0.166667, 0.166667),
        3: (0.0, 1.0, 0.0, 0.0, 0.166667, 0.166667, 0.333333),
        4: (0.0, -1.0, 0.0, 0.0, -0.2625, -0.2625, 0.11875),
    },
    CORRECTED: {
        1: (0.75, 0.75, 0.666667, 0.5, 0.7, 0.695, 0.5975),
        2: (0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.25),
        3: (0.0, 1.0, 0.0, 0.0, 0.083333, 0.083333, 0.291667),
        4: (0.0, 0.0, 0.0, 0.0, 0.0, -0.05, 0.225),
    },
}

CHEMISTRY = {
    LITERAL: {(1, 2): 0.360208, (2, 3): 0.25, (1, 4): 0.66375, (2, 4): 0.857292},
    CORRECTED: {(1, 2): 0.42375, (2, 3): 0.729167, (1, 4): 0.58875, (2, 4): 0.2375},
}


def _facts(lg, rules):
    return {r["player_id"]: tuple(round(r[c], 6) for c in METRICS) for r in lg.facts(rules).collect()}


@pytest.mark.parametrize("rules", [LITERAL, CORRECTED])
def test_metrics(spark, rules):
    assert _facts(league(spark), rules) == EXPECTED[rules]


@pytest.mark.parametrize("rules", [LITERAL, CORRECTED])
def test_chemistry(spark, rules):
    got = {(r["p"], r["q"]): round(r["chemistry"], 6) for r in league(spark).chemistry(rules).collect()}
    for pair, value in CHEMISTRY[rules].items():
        assert got[pair] == value
    assert all(p <= q for p, q in got)


def test_appearances_and_minutes(spark):
    got = {r["player_id"]: (r["subst"], r["minutes"], r["minutes_played"]) for r in league(spark).appearances.collect()}
    assert got == {1: (0, 0, 90), 2: (2, 60, 60), 3: (1, 60, 30), 4: (0, 0, 90)}


def test_own_goals_both_ways(spark):
    f = {r["player_id"]: (r["own_goals"], r["own_goals_tagged"]) for r in league(spark).facts(LITERAL).collect()}
    assert f[4] == (0, 1)


def test_repeated_and_broken_lines_change_nothing(spark):
    values = feed_values()
    # re-sent copies, a line padded with white space, a truncated line and an event before its match
    noisy = values[1:3] + values + [values[5], "  " + values[6] + "\r\n", values[7][:30], "not json"]
    base = _facts(league(spark), LITERAL)
    assert _facts(league(spark, noisy), LITERAL) == base


def test_substitutions_as_text_null(spark):
    lg = league(spark, feed_values(subs="null"))
    assert M.match_substitutions(lg.matches_full).count() == 0
    assert lg.matches.count() == 1


def test_report(spark):
    r = league(spark).reports().first()
    assert (r["home_team"], r["away_team"], r["home_score"], r["away_score"]) == ("Alpha", "Beta", 1, 0)
    assert [tuple(g) for g in r["goals"]] == [("Player 1", "Alpha", 1)]
    assert r["yellow_cards"] == ["Player 2"] and r["red_cards"] == []


def test_win_chances_sum_to_100(spark):
    lg = league(spark)
    facts = lg.facts(LITERAL)
    hist = C.chemistry_history(C.player_pairs(facts, LITERAL), lg.matches)
    row = C.match_win_chances(facts, hist, lg.matches, LITERAL).first()
    assert row["match_id"] == MATCH_ID
    assert abs(row["home_chance"] + row["away_chance"] - 100) < 1e-9


def test_rating_carries_over_two_matches(spark):
    values = feed_values(500, 1000, date="2024-01-06 15:00:00") + feed_values(501, 2000, date="2024-01-13 15:00:00")
    lg = league(spark, values)
    rows = sorted((r["match_id"], r["rating"]) for r in lg.facts(CORRECTED).filter("player_id = 1").collect())
    first = 0.5975
    second = (0.695 + first) / 2
    assert [round(r, 6) for _, r in rows] == [round(first, 6), round(second, 6)]
    lit = sorted(r["rating"] for r in lg.facts(LITERAL).filter("player_id = 1").collect())
    assert [round(x, 6) for x in lit] == [0.55375, 0.55375]


def test_profiles(spark):
    lg = league(spark)
    p = {r["player_id"]: r for r in lg.profiles(LITERAL).collect()}
    assert p[5]["no_matches"] == 0 and p[5]["rating"] == 0.5
    assert p[1]["no_matches"] == 1 and p[1]["foul"] == 1 and p[1]["goals"] == 0
    c = {r["player_id"]: r for r in lg.profiles(CORRECTED).collect()}
    assert c[1]["goals"] == 1 and c[4]["owngoal"] == 1
    assert json.loads(json.dumps(p[1].asDict(), default=str))["name"] == "Player 1"


def test_rejects(spark):
    from kestrel.sources import feed as FD
    from tests.football_fixture import lines_frame

    values = feed_values()
    # made-up broken lines: truncated, not an object, no kind key, null ids
    odd = [values[3][:25], "[1, 2]", '{"x": 1}', '{"wyId": null}', '{"matchId": 5, "id": "x"}']
    rejects = FD.feed_rejects(lines_frame(spark, values + odd))
    assert sorted(r["value"] for r in rejects.collect()) == sorted(odd)
