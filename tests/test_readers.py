"""Readers: JSON-lines sketches with a declared schema, CSV players and teams, raw edge text."""

from __future__ import annotations

import json

from kestrel.operators import graph as G
from kestrel.sources import dimensions as D
from kestrel.sources.links import read_link_text
from kestrel.sources.snapshot import read_json_documents


def test_player_and_team_csv(spark, scratch):
    with open(f"{scratch}/players.csv", "w") as f:
        f.write("name,birtharea,birthdate,foot,role,height,passportArea,Weight,playerId\n")
        f.write("Ana,X,1990-01-02,left,GK,170,X,60,7\n")
        f.write('"Bo, Jr",Y,bad,right,FW,,Y,0,8\n')
    with open(f"{scratch}/teams.csv", "w") as f:
        f.write("name,Id\nAlpha FC,1\nAlpha FC ,1\nFcoast City,2\nNoid,\n")
    players = {r["player_id"]: r for r in D.players_clean(D.read_players_csv(spark, f"{scratch}/players.csv")).collect()}
    assert set(players) == {7, 8}
    assert players[8]["name"] == "Bo, Jr" and players[8]["birth_date"] is None and players[8]["height"] is None
    teams = {r["team_id"]: r["short_name"] for r in D.teams_clean(D.read_teams_csv(spark, f"{scratch}/teams.csv")).collect()}
    assert teams == {1: "Alpha", 2: "Fcoast City"}


def test_edge_text_file(spark, scratch):
    with open(f"{scratch}/edges.txt", "w") as f:
        f.write("1\t2\n# comment\n2\t1\r\n3 4\n")
    edges = G.link_edges(read_link_text(spark, f"{scratch}/edges.txt"))
    assert sorted((r["src"], r["dst"]) for r in edges.collect()) == [("1", "2"), ("2", "1")]


def test_json_documents_over_several_lines(spark, scratch):
    profiles = [{"playerId": 7, "name": "Ana", "rating": 0.5}, {"playerId": 8, "name": None, "rating": 0.75}]
    with open(f"{scratch}/profiles.json", "w") as f:
        json.dump(profiles, f, indent=2)
    df = read_json_documents(spark, f"{scratch}/profiles.json", "playerId long, name string, rating double")
    assert sorted(tuple(r) for r in df.collect()) == [(7, "Ana", 0.5), (8, None, 0.75)]
