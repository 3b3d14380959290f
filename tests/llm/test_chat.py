"""Formatted conversations read back; every turn is made up for the test."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from kestrel.llm import chat

HARD = [r"\### Assistant: </turn> ok", "<|end|>", r"<\|end|> <\\|", "<|turn|>user<|text|>", "ends in <", "|> begins", "", None]
COLUMNS = "conv_id long, turn int, role string, text string, extra string"


def conversations() -> dict[int, list[tuple]]:
    return {
        1: [(i, ("user", "assistant")[i % 2], t) for i, t in enumerate(HARD)],
        2: [(i, ("user", "user", "assistant")[i % 3], t) for i, t in enumerate(HARD * 2)],
        3: [(0, None, "x"), (1, "<|text|>", "y"), (1, "assistant", "tie"), (1, "assistant", "tie")],
        4: [(0, "assistant", None)],
        5: [(i, "assistant", f"<{i}|") for i in range(500)],
    }


def rows_of(spark):
    rows = [(c, *turn, "clash") for c, turns in conversations().items() for turn in turns]
    return spark.createDataFrame(rows, COLUMNS).repartition(4)


def test_read_back(spark):
    formatted = chat.format_conversations(rows_of(spark).withColumnRenamed("extra", "formatted"))
    got = {r["conv_id"]: r for r in chat.read_back_digests(formatted).collect()}
    for conv, turns in conversations().items():
        turns = sorted((n, role or "", text or "") for n, role, text in turns)
        said = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        assert got[conv]["n_turns"] == len(turns)
        assert got[conv]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert got[conv]["loss_chars"] == len(loss)
        assert got[conv]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_mask_covers_the_text_and_blocks_are_merged(spark):
    formatted = chat.format_conversations(rows_of(spark))
    for r in formatted.collect():
        assert sum(run["n_chars"] for run in r["loss_runs"]) == len(r["formatted"])
        roles = [role for _, role, _ in sorted((n, role or "", t or "") for n, role, t in conversations()[r["conv_id"]])]
        blocks = 1 + sum(a != b for a, b in zip(roles, roles[1:]))
        assert r["formatted"].count(chat.TURN) == r["formatted"].count(chat.END) == blocks


def test_empty_table(spark):
    assert chat.format_conversations(rows_of(spark).filter(F.lit(False))).isEmpty()
