"""Quality rules: repetition and length within a text, and lines that many documents share.

Within a document the rules count words, symbols, repeated lines and words in repeated five-word
runs.  Across documents, lines are normalized and hashed, and the documents of one host (source)
that hold a line are counted.  A line found in more than ``max_line_share`` of the host's differing
texts, and in at least ``min_line_docs``, is boilerplate and is removed.  A document that loses more than
``max_lost`` of its words this way, by default half of them, is depleted and rejected.

Nulls and edge cases: null text is empty (no words, so it fails the length rule); a null host is a
host of its own; a line repeated within one document counts once, and so do rows with the same text,
both among those with a line and among all of the host, so exact copies neither turn a text into
boilerplate nor hide it; an empty table gives an empty result.  Only the
three named columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.expressions import WHITE_SPACE_PATTERN, WORD_PATTERN, bind, word_count, words

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
RUN = 5
MAX_LINE_SHARE = 0.02
MIN_LINE_DOCS = 20
MAX_LOST = 0.5
SYMBOL_PATTERN = r"[#*$%&|<>]"


def repeated_run_words(words: Column, run: int = RUN) -> Column:
    """Number of words inside runs of ``run`` words that occur twice or more in the text."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(run)), F.lit(run)))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def repeated_starts(sorted_runs: Column) -> Column:
        same = lambda r, i: (F.get(sorted_runs, i)["run"] == r["run"])
        again = F.filter(
            sorted_runs,
            lambda r, i: F.coalesce(same(r, i + 1), F.lit(False)) | ((i > 0) & same(r, F.greatest(i - 1, F.lit(0)))),
        )
        return F.sort_array(F.transform(again, lambda r: r["start"]))

    def count(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda r, i: F.struct(r.alias("run"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(
            bind(bind(placed, repeated_starts), covered)
        )

    def hashed(h: Column) -> Column:
        runs = F.transform(h, lambda first, i: F.xxhash64(first, *[F.get(h, i + j) for j in range(1, run)]))
        return F.when(F.size(h) <= run, F.lit(0)).otherwise(bind(F.slice(runs, F.lit(1), F.size(h) - (run - 1)), count))

    return bind(F.transform(words, lambda w: F.xxhash64(w)), hashed)


def text_statistics(text: Column) -> dict[str, Column]:
    """Per-document counts behind the base rules, for non-null ``text``."""
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return {
        "n_words": word_count(text),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long"),
        "n_dup_lines": bind(filled, lambda l: F.size(l) - F.size(F.array_distinct(l))).cast("long"),
        "n_repeat_words": repeated_run_words(words(text)).cast("long"),
    }


def _line_key(line: Column) -> Column:
    """Hash of a line in lower case, digits as 0 and with single spaces between words."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), WHITE_SPACE_PATTERN, " ")
    return F.xxhash64(F.btrim(plain))


def _lines(text: Column) -> Column:
    """(key, n): hash and number of words of every line of ``text`` that has a word."""
    line = lambda l: F.struct(_line_key(l).alias("key"), word_count(l).alias("n"))
    return F.filter(F.transform(F.split(text, "\n"), line), lambda l: l["n"] > 0)


def boilerplate_lines(
    docs: DataFrame,
    text_col: str = "text",
    host_col: str = "source",
    max_line_share: float = MAX_LINE_SHARE,
    min_line_docs: int = MIN_LINE_DOCS,
) -> DataFrame:
    """(host, line_keys): the lines that too many documents of a host share.

    Rows with the same text count as one document.  A line in more than the share ``s`` of documents
    can occur at most ``1/s`` times as often as an average document has lines, so the array of a host
    stays small however many documents it has.
    """
    texts = docs.select(F.col(host_col).alias("host"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    sizes = (
        texts.select(F.col("host").alias("sized_host"), F.xxhash64("body").alias("text_key"))
        .distinct()
        .groupBy("sized_host")
        .agg(F.count(F.lit(1)).alias("host_docs"))
    )
    keys = F.array_distinct(F.transform(_lines(F.col("body")), lambda l: l["key"]))
    shared = (
        texts.select("host", F.xxhash64("body").alias("text_key"), F.explode(keys).alias("key"))
        .groupBy("host", "key")
        .agg(F.count_distinct("text_key").alias("line_docs"))
        .filter(F.col("line_docs") >= min_line_docs)
    )
    return (
        shared.join(sizes, F.col("host").eqNullSafe(F.col("sized_host")))
        .filter(F.col("line_docs") > F.col("host_docs") * max_line_share)
        .groupBy("host")
        .agg(F.collect_list("key").alias("line_keys"))
    )


def remove_boilerplate(text: Column, line_keys: Column) -> Column:
    """``text`` without the lines whose keys are listed."""
    kept = F.filter(F.split(text, "\n"), lambda l: ~F.array_contains(line_keys, _line_key(l)))
    return F.when(line_keys.isNull(), text).otherwise(F.array_join(kept, "\n"))


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_line_share: float = MAX_LINE_SHARE,
    min_line_docs: int = MIN_LINE_DOCS,
    max_lost: float = MAX_LOST,
) -> DataFrame:
    """One row per document: id, its counts, base_failed, lost_words (on boilerplate lines) and kept."""
    shared = boilerplate_lines(docs, text_col, host_col, max_line_share, min_line_docs)
    body = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(
        F.col(id_col), F.col(host_col).alias("_host"), _lines(body).alias("_lines"),
        *[c.alias(name) for name, c in text_statistics(body).items()],
    )
    lost = F.aggregate(
        F.filter("_lines", lambda l: F.array_contains("line_keys", l["key"])),
        F.lit(0).cast("long"),
        lambda total, l: total + l["n"],
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return (
        counted.join(shared, F.col("_host").eqNullSafe(F.col("host")), "left")
        .withColumn("lost_words", F.coalesce(lost, F.lit(0)).cast("long"))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_words") <= max_lost * F.col("n_words")))
        .select(
            id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_words", "base_failed",
            "kept",
        )
    )
