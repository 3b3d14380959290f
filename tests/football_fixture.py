"""A one-match feed built by hand: team 100 starts players 1 and 2, player 3 replaces 2
at minute 60; team 200 fields player 4.  Names and ids are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from kestrel.plans.feed_jobs import League

MATCH_ID = 500


def _match(match_id=MATCH_ID, date="2024-01-06 15:00:00", subs='normal'):
    substitutions = [{"playerIn": 3, "playerOut": 2, "minute": 60}] if subs == "normal" else "null"
    def lineup(ids):
        return [
            {"playerId": i, "goals": "1" if i == 1 else "0", "ownGoals": "0",
             "yellowCards": "1" if i == 2 else "0", "redCards": "null"}
            for i in ids
        ]

    return {
        "wyId": match_id, "dateutc": date, "duration": "Regular", "winner": 100, "venue": "Ground",
        "gameweek": 1, "label": "Alpha FC - Beta, 1 - 0",
        "teamsData": {
            "100": {"side": "home", "score": 1, "scoreP": 0,
                    "formation": {"lineup": lineup([1, 2]), "bench": [], "substitutions": substitutions}},
            "200": {"side": "away", "score": 0, "scoreP": 0,
                    "formation": {"lineup": lineup([4]), "bench": [], "substitutions": []}},
        },
    }


EVENTS = [
    (1, 8, 85, [1801]), (1, 8, 85, [302, 1801]), (1, 8, 85, [1802]), (1, 1, 0, [703]), (1, 1, 0, [702]),
    (1, 3, 35, [101, 1801]), (1, 3, 31, []), (1, 10, 0, [101, 1801]), (1, 10, 0, [1802]), (1, 2, 0, []),
    (3, 1, 0, [703]), (4, 7, 0, [102]), (0, 8, 85, [1801]), (99, 8, 85, [1801]),
]


def feed_values(match_id=MATCH_ID, first_event_id=1000, **kw):
    values = [json.dumps(_match(match_id, **kw))]
    for seq, (player, etype, sub, tags) in enumerate(EVENTS, start=1):
        values.append(json.dumps({
            "id": first_event_id + seq, "matchId": match_id, "playerId": player, "teamId": 100 if player < 4 else 200,
            "eventId": etype, "subEventId": sub, "tags": [{"id": t} for t in tags], "seq": seq,
            "matchPeriod": "1H", "eventSec": float(seq),
        }))
    return values


def lines_frame(spark, values):
    t0 = dt.datetime(2024, 1, 6, 15, 0)
    rows = [(i, t0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "feed_offset long, arrived_at timestamp, value string")


def players_frame(spark):
    rows = [("name", "birtharea", "birthdate", "foot", "role", "height", "passportArea", "Weight", "playerId")]
    rows += [(f"Player {i}", "Area", "1990-01-01", "right", r, "180", "Area", "75", str(i))
             for i, r in [(1, "FW"), (2, "MD"), (3, "DF"), (4, "GK"), (5, "DF")]]
    cols = "name string, birtharea string, birthdate string, foot string, role string, height string, " \
           "passportArea string, Weight string, playerId string"
    return spark.createDataFrame(rows, cols)


def teams_frame(spark):
    return spark.createDataFrame([("name", "Id"), ("Alpha FC", "100"), ("Beta", "200")], "name string, Id string")


def league(spark, values=None):
    return League(lines_frame(spark, values or feed_values()), players_frame(spark), teams_frame(spark))
