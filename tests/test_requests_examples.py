"""Request answering, clustering, snapshot publication and writers on small built rows."""

from __future__ import annotations

import json

import pytest

from kestrel.operators import clustering as K
from kestrel.operators import requests as Q
from kestrel.operators.metrics import CORRECTED, LITERAL
from kestrel.sources import dimensions as D
from kestrel.sources import snapshot as SN
from kestrel.sources.sinks import write_json_lines, write_key_values

ROLES = {"GK": 1, "DF": 100, "MD": 200, "FW": 300}


def _players(spark, counts):
    """Players named '<role><n>' with ids by role; made up for the tests."""
    rows = []
    for role, n in counts.items():
        for i in range(n):
            rows.append((f"{role}{i}", "A", "1990-01-01", "right", role, "180", "A", "70", str(ROLES[role] + i)))
    cols = ("name string, birtharea string, birthdate string, foot string, role string, height string, "
            "passportArea string, Weight string, playerId string")
    return D.players_clean(spark.createDataFrame(rows, cols))


def _requests(spark, bodies):
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    return Q.classify_requests(df)


def _squad(spec):
    names, k = {"name": "Club FC"}, 0
    for role, n in zip(("GK", "DF", "MD", "FW"), spec):
        for i in range(n):
            names[f"player{k}"] = f"{role}{i}"
            k += 1
    return names


def test_validate_squads(spark):
    players = _players(spark, {"GK": 2, "DF": 5, "MD": 5, "FW": 3})
    idx = D.player_name_index(players)
    bodies = [json.dumps({"req_type": 1, "team1": _squad(a), "team2": _squad(b)})
              for a, b in [((1, 4, 4, 2), (1, 3, 2, 1)), ((2, 4, 3, 2), (1, 2, 5, 3))]]
    bodies.append(json.dumps({"req_type": 1, "team1": {"player1": "Nobody"}, "team2": {}}))
    req = _requests(spark, bodies)
    v = {(r["request_id"], r["side"]): r["valid"] for r in Q.validate_squads(req, Q.resolve_squads(req, idx, players)).collect()}
    assert v == {(0, 1): True, (0, 2): True, (1, 1): False, (1, 2): False, (2, 1): False, (2, 2): False}


def test_prediction_chances_and_invalid(spark):
    players = _players(spark, {"GK": 2, "DF": 6, "MD": 4, "FW": 2})
    idx = D.player_name_index(players)
    team1 = {"name": "A", "a": "GK0", "b": "DF0", "c": "DF1", "d": "DF2", "e": "MD0", "f": "MD1", "g": "FW0"}
    team2 = {"name": "B", "a": "GK1", "b": "DF3", "c": "DF4", "d": "DF5", "e": "MD2", "f": "MD3", "g": "FW1"}
    bodies = [json.dumps({"req_type": 3, "team1": team1, "team2": team2}),
              json.dumps({"req_type": 1, "team1": {"name": "A", "a": "GK0"}, "team2": team2})]
    req = _requests(spark, bodies)
    squads = Q.resolve_squads(req, idx, players)
    # chemistry 0.6 for the GK0-DF0 pair and 0.4 for GK1-DF3; ratings 0.5 and 0.5
    chem = spark.createDataFrame([(1, 100, 0.6), (1, 103, 0.4)], "p long, q long, chemistry double")
    ratings = spark.createDataFrame([(1, 0.5), (2, 0.5)], "player_id long, rating double")
    validity = Q.validate_squads(req, squads)
    out = {r["request_id"]: r for r in Q.predict_matches(req, validity, Q.team_strength(req, Q.player_strength(squads, ratings, chem))).collect()}
    assert out[1]["status"] == "Invalid Team" and out[1]["chance_a"] is None
    # side 1: player 1 strength 0.5 * 0.6 = 0.3; side 2: GK1 (id 2) has no pair with a mate -> no strength
    assert (out[0]["chance_a"], out[0]["chance_b"]) == (50.0, 50.0)
    chem2 = spark.createDataFrame([(1, 100, 0.6), (2, 103, 0.4)], "p long, q long, chemistry double")
    s = Q.team_strength(req, Q.player_strength(squads, ratings, chem2))
    out = {r["request_id"]: r for r in Q.predict_matches(req, validity, s).collect()}
    assert round(out[0]["chance_a"], 9) == 55.0 and round(out[0]["chance_b"], 9) == 45.0
    both = Q.player_strength(squads, ratings, chem2, CORRECTED)
    assert {r["player_id"] for r in both.collect()} == {1, 100, 2, 103}
    lower_only = Q.player_strength(squads, ratings, chem2, LITERAL)
    assert {r["player_id"] for r in lower_only.collect()} == {1, 2}


def test_lookups(spark):
    players = _players(spark, {"GK": 1, "DF": 1})
    idx = D.player_name_index(players)
    profiles = players.selectExpr(
        "*", "0L as foul", "0L as goals", "0L as owngoal", "0.125 as passacc", "0.135 as targetshots",
        "0.5 as rating", "3L as no_matches")
    req = _requests(spark, [json.dumps({"req_type": 2, "name": "GK0"}), json.dumps({"req_type": 2, "name": "gk0"}),
                            "{broken", json.dumps({"date": "2024-01-06", "label": "Beta - Alpha FC, 0 - 1"}),
                            json.dumps({"date": "2024-01-06", "label": "Alpha FC - Beta, 1 - 0"}),
                            json.dumps({"date": "2024-01-06"})])
    look = {r["request_id"]: r for r in Q.lookup_players(req, idx, profiles).collect()}
    assert look[0]["status"] == "ok" and look[0]["passacc"] == 12 and look[0]["targetshots"] == 14
    assert look[1]["status"] == "INVALID PLAYER" and look[1]["name"] is None
    reports = spark.createDataFrame(
        [(7, "2024-01-06", "Alpha", "Beta", 1, 0)],
        "match_id long, match_date string, home_team string, away_team string, home_score int, away_score int",
    ).selectExpr("match_id", "to_date(match_date) as match_date", "home_team", "away_team", "home_score", "away_score")
    m = {r["request_id"]: r["match_id"] for r in Q.lookup_matches(req, reports).collect()}
    assert m == {3: None, 4: 7}
    kinds = {r["request_id"]: r["kind"] for r in req.collect()}
    assert kinds == {0: "player", 1: "player", 2: "invalid", 3: "match", 4: "match", 5: "invalid"}
    preds = Q.predict_matches(req, Q.validate_squads(req, Q.resolve_squads(req, idx, players)),
                              Q.team_strength(req, spark.createDataFrame([], "request_id long, side int, player_id long, strength double")))
    ans = {r["request_id"]: r for r in Q.answer_requests(req, Q.lookup_players(req, idx, profiles), preds,
                                                         Q.lookup_matches(req, reports), reports).collect()}
    assert len(ans) == 6
    assert json.loads(ans[1]["answer"]) == "INVALID PLAYER"
    assert json.loads(ans[4]["answer"])["match_id"] == 7
    assert ans[2]["answer"] is None and ans[3]["answer"] is None


def test_clusters_follow_separated_groups(spark):
    rows, pid = [], 0
    for g in range(5):
        for j in range(4):
            rows.append((pid, [float(g * 100 + j % 2), 0.0, 0.0, 0.0, 0.0]))
            pid += 1
    feats = spark.createDataFrame(rows, "player_id long, features array<double>")
    got = {r["player_id"]: r["cluster"] for r in K.cold_start_clusters(feats).collect()}
    groups = {}
    for p, c in got.items():
        groups.setdefault(p // 4, set()).add(c)
    assert all(len(s) == 1 for s in groups.values())
    assert len({next(iter(s)) for s in groups.values()}) == 5


def test_imputation_keeps_established_players(spark):
    profiles = spark.createDataFrame(
        [(1, 0.2, 1), (2, 0.4, 2), (3, 0.9, 5)], "player_id long, rating double, no_matches long")
    clusters = spark.createDataFrame([(1, 0), (2, 0)], "player_id long, cluster int")
    ratings = K.cluster_ratings(clusters, profiles)
    out = {r["player_id"]: (r["cluster"], round(r["rating"], 9)) for r in K.impute_ratings(profiles, clusters, ratings).collect()}
    assert out == {1: (0, 0.3), 2: (0, 0.3), 3: (None, 0.9)}


def test_snapshot_versions_and_writers(spark, scratch):
    a = spark.createDataFrame([(1, "x")], "id long, v string")
    b = spark.createDataFrame([(1, "x"), (2, None)], "id long, v string")
    v1, rows1 = SN.publish(spark, scratch + "/snap", {"t": a}, json_tables=("t",))
    v2, rows2 = SN.publish(spark, scratch + "/snap", {"t": b}, json_tables=("t",))
    assert (v1, v2, rows1["t"], rows2["t"]) == (1, 2, 1, 2)
    assert SN.latest_version(spark, scratch + "/snap") == 2
    assert SN.read_table(spark, scratch + "/snap", "t", 1).count() == 1
    back = SN.read_json_table(spark, scratch + "/snap", "t", "id long, v string")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "x"), (2, None)]
    write_key_values(spark.createDataFrame([("US", 2), ("DE", 1)], "k string, n long"), "k", "n", scratch + "/kv")
    assert [r[0] for r in spark.read.text(scratch + "/kv").collect()] == ["DE,1", "US,2"]
    write_json_lines(b, scratch + "/json")
    assert sorted(tuple(r) for r in spark.read.schema("id long, v string").json(scratch + "/json").collect()) == [(1, "x"), (2, None)]


def test_label_parsing_matches_python(spark):
    import random
    import re

    rnd = random.Random(8)
    names = ["Alpha FC", "Beta", "Gamma AFC", "Fcoast City", "Delta-Town"]
    labels = []
    for _ in range(300):
        a, b = rnd.choice(names), rnd.choice(names)
        sep = rnd.choice([" - ", "-", " -", "- "])
        comma = rnd.choice([", ", ",", " , ", ""])
        score = rnd.choice(["2 - 1", "0-0", "3 -2", "x - 1", "1", "10 - 4"])
        labels.append(f"{a}{sep}{b}{comma}{score}")

    def parse(label):
        if "," not in label:
            return (None, None, None, None)
        left, right = label.split(",", 1)
        ta = tb = sa = sb = None
        if "-" in left:
            x, y = left.split("-", 1)
            ta, tb = re.sub(" A?FC$", "", x.strip(" \t\r\n")), re.sub(" A?FC$", "", y.strip(" \t\r\n"))
        if "-" in right:
            x, y = right.split("-", 1)
            x, y = x.strip(" \t\r\n"), y.strip(" \t\r\n")
            sa = int(x) if re.fullmatch(r"[+-]?[0-9]+", x) else None
            sb = int(y) if re.fullmatch(r"[+-]?[0-9]+", y) else None
        return (ta, tb, sa, sb)

    df = spark.createDataFrame([(i, s) for i, s in enumerate(labels)], "i long, label string")
    parts = Q.parse_match_label(df["label"])
    got = {r["i"]: tuple(r)[1:] for r in df.select("i", parts["team_a"], parts["team_b"], parts["score_a"], parts["score_b"]).collect()}
    for i, label in enumerate(labels):
        assert got[i] == parse(label), label


def test_failed_publish_leaves_room_for_the_next(spark, scratch):
    root = scratch + "/snap"
    good = spark.range(3)
    broken = spark.range(3).selectExpr("raise_error('made to fail') as id")
    SN.publish(spark, root, {"a": good, "b": good})
    with pytest.raises(Exception, match="made to fail"):
        SN.publish(spark, root, {"a": spark.range(9), "b": broken})
    assert SN.read_table(spark, root, "a").count() == 3
    version, _ = SN.publish(spark, root, {"a": spark.range(5), "b": good})
    assert version == 2
    assert SN.read_table(spark, root, "a").count() == 5
    assert SN.read_table(spark, root, "a", 1).count() == 3
