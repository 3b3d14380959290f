"""Small column expressions used across the domains.

All of them are compositions of ``pyspark.sql.functions`` built-ins, so they stay
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from raw text fields: space, tab, carriage return, line feed.
WHITE_SPACE = " \t\r\n"

# An optional sign followed by ASCII digits: the text of an integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Suffixes that mark a club name: " FC" and " AFC", removed once at the end.
CLUB_SUFFIX_PATTERN = r" A?FC$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim spaces, tabs, CR and LF from both ends."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def int_text(c: Column | str) -> Column:
    """The int value of text that is an optional sign and digits after trimming, else null."""
    t = strip_ws(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def long_text(c: Column | str) -> Column:
    """The bigint value of integer text after trimming, else null."""
    t = strip_ws(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def single_object_keys(c: Column | str) -> Column:
    """Top-level keys of text that is exactly one JSON object, else null.

    The parser alone would accept an object followed by other text; as the only element of an
    array it must stand alone.
    """
    alone = F.json_array_length(F.concat(F.lit("["), _col(c), F.lit("]"))) == 1
    return F.when(alone, F.json_object_keys(_col(c)))


def safe_ratio(num: Column, den: Column, default: float = 0.0) -> Column:
    """``num / den``, or ``default`` when the denominator is zero or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(default))


def count_tag(tags: Column | str, tag: int) -> Column:
    """Number of entries of ``tags`` equal to ``tag`` (0 for a null list)."""
    return F.coalesce(F.size(F.filter(_col(tags), lambda t: t == F.lit(tag))), F.lit(0))


def has_tag(tags: Column | str, tag: int) -> Column:
    """Whether ``tags`` contains ``tag`` (false for a null list)."""
    return F.coalesce(F.array_contains(_col(tags), F.lit(tag)), F.lit(False))


def without_club_suffix(c: Column | str) -> Column:
    """Drop one trailing ' FC' or ' AFC' from a club name."""
    return F.regexp_replace(_col(c), CLUB_SUFFIX_PATTERN, "")
