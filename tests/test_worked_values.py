"""Values worked out by hand on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from kestrel.operators.chemistry import chemistry_history, match_win_chances
from kestrel.operators.graph import rank_contributions
from kestrel.operators.metrics import CORRECTED, LITERAL


@pytest.mark.parametrize(("rules", "home"), [(LITERAL, 50.125), (CORRECTED, 57.5)])
def test_match_win_chances(spark, rules, home):
    """Literal: (0.6*0.6 + 0.4*0.4)/2 = 0.26 against (0.5*0.55 + 0.3*0.8)/2 = 0.2575.

    Corrected: (0.6 + 0.4)/2 * 0.7 = 0.35 against (0.5 + 0.3)/2 * 0.5 = 0.2.
    """
    facts = spark.createDataFrame(
        [(1, 1, 10, 0.6), (1, 2, 10, 0.4), (1, 3, 20, 0.5), (1, 4, 20, 0.3)],
        "match_id long, player_id long, team_id long, rating double",
    )
    history = spark.createDataFrame(
        [(1, 1, 1, True, 0.5), (1, 2, 1, True, 0.7), (2, 2, 1, True, 0.4), (1, 3, 1, False, 0.9),
         (3, 3, 1, True, 0.6), (3, 4, 1, True, 0.5), (4, 4, 1, True, 0.8)],
        "p long, q long, match_id long, teammate boolean, chemistry double",
    )
    matches = spark.createDataFrame([(1, 10, 20), (2, 10, 20)], "match_id long, home_team_id long, away_team_id long")
    rows = match_win_chances(facts, history, matches, rules).collect()
    assert [(r["match_id"], round(r["home_chance"], 9), round(r["away_chance"], 9)) for r in rows] == [(1, home, 100 - home)]


def test_chemistry_history_follows_kickoff(spark):
    pairs = spark.createDataFrame(
        [(7, 1, 2, True, -0.2), (8, 1, 2, False, 0.1), (8, 1, 3, True, 0.05)],
        "match_id long, p long, q long, teammate boolean, step double",
    )
    kickoffs = [(7, dt.datetime(2024, 2, 1)), (8, dt.datetime(2024, 1, 1))]
    matches = spark.createDataFrame(kickoffs, "match_id long, kickoff timestamp")
    got = {(r["p"], r["q"], r["match_id"]): round(r["chemistry"], 9) for r in chemistry_history(pairs, matches).collect()}
    assert got == {(1, 2, 8): 0.6, (1, 2, 7): 0.4, (1, 3, 8): 0.55}


def test_rank_contributions(spark):
    """Every edge counts in the out-degree; edges to unranked nodes carry nothing."""
    edges = spark.createDataFrame(
        [(1, "a", "b"), (2, "a", "b"), (3, "a", "c"), (4, "b", "a")], "line_no long, src string, dst string"
    )
    ranks = spark.createDataFrame([("a", 0.9), ("b", 1.2)], "node string, rank double")
    got = {r["line_no"]: round(r["contribution"], 9) for r in rank_contributions(edges, ranks).collect()}
    assert got == {1: 0.3, 2: 0.3, 4: 1.2}
