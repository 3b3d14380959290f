"""Career folds equal a plain sequential fold, for careers shorter and longer than their memory."""

from __future__ import annotations

import datetime as dt
import random

from kestrel.operators.ratings import career_folds


def sequential(values, init, restart):
    s, out = init, []
    for v in values:
        s = v if (restart and s == 0) else (s + v) / 2
        out.append(s)
    return out


def frame(spark, careers):
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for player, values in careers.items():
        for i, v in enumerate(values):
            rows.append((player, 1000 * player + i, t0 + dt.timedelta(days=i), float(v)))
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, "player_id long, match_id long, kickoff timestamp, v double")


def test_folds_equal_a_sequential_fold(spark):
    rnd = random.Random(5)
    careers = {
        1: [0.9, 0.2],
        2: [0, 0.8, 0, 0.6],
        3: [0, 0, 0, 0.25, 0.5, 0, 1],
        4: [rnd.random() * (rnd.random() > 0.3) for _ in range(40)],
        5: [rnd.uniform(-1, 1) for _ in range(23)],
        6: [rnd.random() * (rnd.random() > 0.3) for _ in range(300)],
        7: [0.0] * 100 + [0.8, 0.2, 0.0, 0.4],  # first value after a long run of zeros
        8: [0.8] + [0.0] * 100 + [0.5, 0.5],  # a long run of zeros after the first value
        9: [rnd.uniform(-1, 1) for _ in range(65)],
    }
    df = career_folds(
        frame(spark, careers),
        {"rating": ("v", 0.5, False), "halving": ("v", 0.0, True)},
    )
    got = {}
    for r in df.collect():
        got.setdefault(r["player_id"], []).append((r["match_id"], r["rating"], r["halving"]))
    for player, values in careers.items():
        rows = [x for x in sorted(got[player])]
        assert [round(x[1], 9) for x in rows] == [round(x, 9) for x in sequential(values, 0.5, False)]
        if min(values) >= 0:
            assert [round(x[2], 9) for x in rows] == [round(x, 9) for x in sequential(values, 0.0, True)]


def test_worked_sequences(spark):
    df = career_folds(frame(spark, {1: [0.9, 0.2], 2: [0, 0.8, 0, 0.6]}),
                      {"rating": ("v", 0.5, False), "halving": ("v", 0.0, True)})
    got = {(r["player_id"], r["match_id"]): (round(r["rating"], 9), round(r["halving"], 9)) for r in df.collect()}
    assert [got[(1, 1000)][0], got[(1, 1001)][0]] == [0.7, 0.45]
    assert [got[(2, 2000 + i)][1] for i in range(4)] == [0.0, 0.8, 0.4, 0.5]
