"""Column expressions shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Texts vary from a word to megabytes, so batches sent to Python are bounded by bytes, not by rows.
BATCH_BYTES = 8 << 20


def limit_batches(spark: SparkSession) -> None:
    """Send texts to Python functions in batches of at most ``BATCH_BYTES`` for the rest of the session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    Written out directly, an array used inside a lambda is computed again for every element;
    passing it through a one-element array makes it a lambda variable instead.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Words of ``text`` in order; an empty array for null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE_PATTERN), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words of ``text`` (0 for null)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def hex_digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the UTF-8 text."""
    return F.sha2(text, 256)


def unit_draw(seed: int | Column, *keys: Column) -> Column:
    """A draw from [0, 1) that depends only on ``keys`` and ``seed``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))
