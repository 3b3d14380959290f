r"""Render conversations as training text with a loss mask.

Turns become ``<|turn|>role<|text|>text<|end|>``.  Adjacent turns of one role are merged into one
block, their texts parted by ``<|next|>``, so the original turns can still be read back.  Only the
texts of trained roles count towards the loss.  Texts and roles that contain ``<|`` themselves are
escaped by a backslash between the two characters (one more if there are backslashes already),
which keeps every control string unique and is undone by removing one backslash.

The mask is a list of runs: the lengths of successive stretches of the formatted text, each with
its loss flag; the runs add up to the whole text.

Nulls and edge cases: null text and null roles count as empty, turns with equal numbers are ordered
by role and text, repeated rows are kept, an empty table gives no conversations, and only the four
named columns are read.  A conversation is one row, sorted and held by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.expressions import bind, hex_digest

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
TRAINED_ROLES = ("assistant",)
# Boundaries between control strings and what they enclose.
BOUNDARY_PATTERN = r"(?=<\|(?:turn|text|next|end)\|>)|(?<=<\|(?:turn|text|next|end)\|>)"


def escape(text: Column) -> Column:
    """Make ``<|`` impossible inside ``text``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _piece(text: Column | str, loss: Column | bool = False) -> Column:
    return F.struct(
        (F.lit(text) if isinstance(text, str) else text).alias("text"),
        (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"),
    )


def _pieces(turns: Column, trained_roles: Sequence[str]) -> Column:
    """Control strings and texts of sorted turns, in order; adjacent turns of one role share a block."""

    def block(turn: Column, i: Column) -> Column:
        role_at = lambda at: F.get(turns, at)["role"]
        opens = (i == 0) | (role_at(i - 1) != turn["role"])
        closes = F.coalesce(role_at(i + 1) != turn["role"], F.lit(True))
        start = F.when(opens, F.array(_piece(TURN), _piece(escape(turn["role"])), _piece(TEXT))).otherwise(
            F.array(_piece(NEXT))
        )
        said = _piece(escape(turn["text"]), turn["role"].isin(*trained_roles))
        return F.concat(start, F.when(closes, F.array(said, _piece(END))).otherwise(F.array(said)))

    return F.filter(F.flatten(F.transform(turns, block)), lambda p: p["text"] != "")


def format_conversations(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    trained_roles: Sequence[str] = TRAINED_ROLES,
) -> DataFrame:
    """(id, formatted, loss_runs): one row per conversation."""
    said = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    pieces = turns.groupBy(id_col).agg(
        bind(F.sort_array(F.collect_list(said)), lambda t: _pieces(t, trained_roles)).alias("pieces")
    )
    runs = F.transform("pieces", lambda p: F.struct(F.length(p["text"]).alias("n_chars"), p["loss"].alias("loss")))
    return pieces.select(id_col, F.array_join("pieces.text", "").alias("formatted"), runs.alias("loss_runs"))


def read_turns(formatted: Column) -> Column:
    """The original turns (role, text) of a formatted conversation."""

    def texts(block: Column) -> Column:
        role = unescape(F.substring_index(block, TEXT, 1))
        said = F.substring_index(F.substring_index(block, TEXT, -1), END, 1)
        return F.transform(
            F.split(said, _literal(NEXT)), lambda t: F.struct(role.alias("role"), unescape(t).alias("text"))
        )

    blocks = F.filter(F.split(formatted, _literal(TURN)), lambda b: b != "")
    return F.flatten(F.transform(blocks, texts))


def read_loss_text(formatted: Column, loss_runs: Column) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    parts = F.filter(F.split(formatted, BOUNDARY_PATTERN), lambda p: p != "")
    masked = F.zip_with(
        parts, loss_runs, lambda p, run: F.when(run["loss"], unescape(F.substring(p, F.lit(1), run["n_chars"])))
    )
    return F.array_join(masked, "")


def _literal(text: str) -> str:
    return rf"\Q{text}\E"


def read_back_digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Check values of formatted conversations, all taken from the formatted text and its mask.

    Per conversation: the number of original turns, a digest of ``role, newline, text, newline`` per
    turn, length and digest of the text under the loss mask, and the length of the whole.
    """
    turns = F.transform(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        formatted.withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("loss_text", read_loss_text(F.col("formatted"), F.col("loss_runs")))
        .select(
            id_col,
            F.size("turns").cast("long").alias("n_turns"),
            hex_digest(F.array_join(turns, "")).alias("turns_sha256"),
            F.length("loss_text").cast("long").alias("loss_chars"),
            hex_digest(F.col("loss_text")).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
