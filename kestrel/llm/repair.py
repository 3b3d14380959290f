"""Repair conversations at the least cost: an optional system turn, then user and assistant in turns.

Every turn is kept, given another role or deleted, and empty turns may be inserted.  The cheapest list
of edits is a shortest path through a graph whose nodes are (turns read, role expected next).  The
weight of a path is one whole number: its high digits are the cost, its low digits the edits' letters in
order, in a field of fixed width filled up with zeros at the end.  So the smaller number is the cheaper
list and, at equal cost, the alphabetically first, and the search needs nothing but integer minima.  The
smallest weight also spells out the edits.  Nodes are visited from the last turn to the first: an edit
put in front moves the letters behind it one digit down, so no node depends on how many edits precede it.

Faults of a turn, of which the first that fits counts: ``blank`` (no character but white space),
``duplicate`` (role and text were said before) and ``truncated`` (its last character is no full stop,
exclamation or question mark).  Blank and duplicate turns must go.

Nulls and edge cases: null roles and texts count as one space; turns without a number come first;
turns with equal numbers are ordered by role and text, so repeated rows are adjacent duplicates; an
empty role cannot be kept; other columns are ignored.  A conversation is held by one task, as one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.expressions import WORD_PATTERN, bind

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # for a truncated turn that stays
ROLES = {"u": "user", "a": "assistant"}

DIGIT = 3  # bits per letter
CODE = {letter: i for i, letter in enumerate(sorted(COST), 1)}  # 0 fills up the end
LETTER = {i: letter for letter, i in CODE.items()}

# What may follow, by the role expected next: at the start, after a system turn, and then in turns.
START, FIRST_USER, ASSISTANT, USER = range(4)
NEXT = {START: {"s": FIRST_USER, "u": ASSISTANT}, FIRST_USER: {"u": ASSISTANT}, ASSISTANT: {"a": USER}, USER: {"u": ASSISTANT}}
MAY_END = (START, USER)

# Turns as the search sees them: role initial and first fault's initial, "-" where there is none.
TurnKind = tuple[str, str]


def _answer(state: int) -> tuple[str, int]:
    """The role that a changed or inserted turn gets, and the state after it."""
    initial = "a" if state == ASSISTANT else "u"
    return initial, NEXT[state][initial]


@lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: tuple[TurnKind, ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that bring the turns into order."""
    # Two insertions complete any beginning, so no useful list is longer than two edits a turn and two more.
    width = DIGIT * (2 * len(turns) + 2)
    top, letters = width - DIGIT, (1 << width) - 1

    def before(letter: str, extra: int, rest: int) -> int:
        """The weight of a path that starts with this edit."""
        cost = (rest >> width) + COST[letter] + extra
        return (cost << width) | (CODE[letter] << top) | ((rest & letters) >> DIGIT)

    def with_insertions(nodes: dict[int, int]) -> dict[int, int]:
        for _ in range(2):
            for state in NEXT:
                after = nodes.get(_answer(state)[1])
                if after is not None:
                    inserted = before(INSERT, 0, after)
                    nodes[state] = min(nodes.get(state, inserted), inserted)
        return nodes

    nodes = with_insertions({state: 0 for state in MAY_END})
    for initial, fault in reversed(turns):
        extra = TRUNCATED_COST if fault == "t" else 0
        new = {}
        for state in NEXT:
            ways = [before(DELETE, 0, nodes[state])]
            if fault not in "bd":
                ways.append(before(REROLE, extra, nodes[_answer(state)[1]]))
                if initial in NEXT[state]:
                    ways.append(before(KEEP, extra, nodes[NEXT[state][initial]]))
            new[state] = min(ways)
        nodes = with_insertions(new)
    best = nodes[START]
    code = best & letters
    spelled = (LETTER.get((code >> at) & 7, "") for at in range(top, -1, -DIGIT))
    return best >> width, "".join(spelled)


def apply_edits(turns: Sequence[TurnKind], audit: str) -> list[tuple[int | None, str | None]]:
    """The repaired conversation: per turn, its place in the original (null if new) and its new role, if any."""
    state, at, repaired = START, 0, []
    for letter in audit:
        if letter == KEEP:
            repaired.append((at, None))
            state = NEXT[state][turns[at][0]]
        elif letter != DELETE:
            initial, state = _answer(state)
            repaired.append((None if letter == INSERT else at, ROLES[initial]))
        at += letter != INSERT
    return repaired


PLACE = T.StructType().add("at", T.IntegerType()).add("role", T.StringType())
EDITS = T.StructType().add("cost", T.LongType()).add("audit", T.StringType()).add("places", T.ArrayType(PLACE))


@F.udf(EDITS, useArrow=True)
def _repair(roles, faults):
    turns = tuple((role[:1], (fault or "-")[0]) for role, fault in zip(roles, faults))
    cost, audit = cheapest_edits(turns)
    return cost, audit, apply_edits(turns, audit)


def _faults(turns: Column) -> Column:
    """First fault of every turn of a sorted conversation; null where there is none."""
    key = lambda t: F.struct(t["role"], t["text"])
    places = F.transform(turns, lambda t, i: F.struct(t["role"].alias("role"), t["text"].alias("text"), i.alias("i")))
    # Sorted by role and text, a repeated turn follows an equal one; its place is noted.
    repeated = bind(
        F.array_sort(places),
        lambda s: F.array_sort(
            F.transform(
                s,
                lambda t, j: F.struct(
                    t["i"].alias("i"), ((j > 0) & key(t).eqNullSafe(key(F.get(s, j - 1)))).alias("repeated")
                ),
            )
        ),
    )
    last = lambda text: F.right(F.regexp_replace(text, r"[\x20\x09-\x0D]+\z", ""), F.lit(1))
    return F.zip_with(
        turns,
        repeated,
        lambda t, r: F.when(~t["text"].rlike(WORD_PATTERN), BLANK)
        .when(r["repeated"], DUPLICATE)
        .when(~last(t["text"]).isin(".", "!", "?"), TRUNCATED),
    )


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: what was wrong with it, the cheapest edits and the repaired turns.

    ``gaps`` counts missing turn numbers, ``illegal`` adjacent turns in a wrong order of roles;
    ``audit`` has one letter per edit (K keep, R new role, D delete, I insert).
    """
    said = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text_col), F.lit(" ")).alias("text"),
    )
    number = F.col(turn_col)
    sorted_turns = turns.groupBy(id_col).agg(
        F.sort_array(F.collect_list(said)).alias("turns"),
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).cast("long").alias("gaps"),
    )
    initials = F.transform("turns", lambda t: F.substring(t["role"], 1, 1))
    wrong = F.filter(
        F.transform(initials, lambda c, i: F.concat(F.when(i > 0, F.get(F.col("initials"), i - 1)), c)),
        lambda pair: pair.isNotNull() & ~pair.isin("su", "ua", "au"),
    )
    judged = (
        sorted_turns.withColumn("faults", _faults(F.col("turns")))
        .withColumn("initials", initials)
        .withColumn("illegal", F.size(wrong).cast("long"))
        .withColumn("_edits", _repair("turns.role", "faults"))
    )
    count = lambda fault: F.size(F.filter("faults", lambda f: f == fault)).cast("long").alias(fault)
    repaired = F.transform(
        "_edits.places",
        lambda p: F.struct(
            F.coalesce(p["role"], F.get("turns", p["at"])["role"]).alias("role"),
            F.coalesce(F.get("turns", p["at"])["text"], F.lit("")).alias("text"),
        ),
    )
    return judged.select(
        id_col, "gaps", count(BLANK), count(DUPLICATE), count(TRUNCATED), "illegal", "_edits.cost", "_edits.audit",
        repaired.alias("repaired"),
    )
