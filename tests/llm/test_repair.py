"""The cheapest repair against trying every list of edits; all turns are made up for the test."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from kestrel.llm import repair

ORDER = re.compile(r"(s?(ua)+)?")
GIVEN = {"user": "u", "assistant": "a"}


def every_repair(turns):
    """Cost, audit and repaired turns of every list of edits with at most two insertions in a place."""
    new = [(5, "I", (role, "")) for role in GIVEN]
    insertions = [()] + [c for n in (1, 2) for c in itertools.product(new, repeat=n)]
    ways = []
    for role, text, fault in turns:
        extra = 5 if fault == "truncated" else 0
        stays = [(extra, "K", (role, text))] + [(1 + extra, "R", (r, text)) for r in GIVEN]
        ways.append([(2, "D", None)] + ([] if fault in ("blank", "duplicate") else stays))
    steps = [insertions] + [x for w in ways for x in ([(e,) for e in w], insertions)]
    for parts in itertools.product(*steps):
        edits = [e for part in parts for e in part]
        repaired = [e[2] for e in edits if e[2]]
        if ORDER.fullmatch("".join(role[0] for role, _ in repaired)):
            yield sum(e[0] for e in edits), "".join(e[1] for e in edits), repaired


def first_faults(said):
    faults = []
    for i, (role, text) in enumerate(said):
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not words else "duplicate" if (role, text) in said[:i] else None
        faults.append(fault or (None if words[-1] in ".!?" else "truncated"))
    return faults


def test_equals_trying_everything(spark):
    rng = random.Random(4)
    texts = ["Yes.", "No!", "cut", " \n", "", "Why? ", "so. \x0b", "end. ", None]
    conversations = {
        c: [(rng.choice([0, 1, 2, 3, 5, None]), rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(texts))
            for _ in range(rng.randint(1, 3))]
        for c in range(120)
    }
    rows = [(c, *turn, "clash") for c, turns in conversations.items() for turn in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string").repartition(4)
    found = {r["conv_id"]: r for r in repair.repair_conversations(df).collect()}
    assert sorted(found) == sorted(conversations)
    for c, turns in conversations.items():
        ordered = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or " ", " " if t[2] is None else t[2]))
        said = [(role or " ", " " if text is None else text) for _, role, text in ordered]
        faults = first_faults(said)
        r = found[c]
        assert [r["blank"], r["duplicate"], r["truncated"]] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = {t[0] for t in turns} - {None}
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = [a[0][0] + b[0][0] for a, b in zip(said, said[1:])]
        assert r["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)
        cost, audit, repaired = min(every_repair([(*s, f) for s, f in zip(said, faults)]), key=lambda x: x[:2])
        assert (r["cost"], r["audit"]) == (cost, audit)
        assert [(t["role"], t["text"]) for t in r["repaired"]] == repaired


def test_insertions_when_they_are_cheap(monkeypatch):
    """With cheap insertions the search also completes what is missing."""
    monkeypatch.setitem(repair.COST, "I", 1)
    repair.cheapest_edits.cache_clear()
    assert repair.cheapest_edits((("s", "-"),)) == (2, "D")
    assert repair.cheapest_edits((("u", "-"), ("u", "-"), ("a", "-"))) == (1, "KIKK")
    assert repair.cheapest_edits((("s", "-"), ("a", "-"))) == (1, "KIK")
    repair.cheapest_edits.cache_clear()


def test_long_conversation():
    turns = tuple(("ua"[i % 2], "-") for i in range(3001))
    cost, audit = repair.cheapest_edits(turns)
    assert (cost, len(audit), audit.count("D")) == (2, 3001, 1)
    assert len(repair.apply_edits(turns, audit)) == 3000


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_conversations(df).isEmpty()
    assert repair.cheapest_edits(()) == (0, "")
