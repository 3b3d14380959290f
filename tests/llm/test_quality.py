"""Quality counts against plain Python, and boilerplate lines on made-up hosts."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from kestrel.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_counts(text: str | None) -> dict:
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    inside = {i + j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(inside),
        "base_failed": len(words) < 10 or 100 * len(inside) > 20 * len(words),
    }


def test_counts_match_plain_python(odd_documents, odd_texts):
    judged = quality.judge_documents(odd_documents.withColumn("lines", F.lit("clash")))
    got = {r["doc_id"]: r.asDict() for r in judged.collect()}
    assert len(got) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        assert {k: got[i][k] for k in expected_counts(text)} == expected_counts(text), text
        assert not (got[i]["base_failed"] and got[i]["kept"])


def test_shared_lines_deplete_documents(spark):
    own = F.concat_ws(" ", *[F.xxhash64("doc_id", F.lit(i)).cast("string").substr(1, 7 + i % 3) for i in range(12)])
    word = lambda n: F.translate(n, "-0123456789", "mabcdefghij")
    docs = spark.range(400).select(F.col("id").alias("doc_id")).select(
        "doc_id", F.lit("host").alias("source"),
        F.when(F.col("doc_id") < 60, F.lit("Accept  all cookies to read on\nLog in or sign up to see more of this page"))
        .when(F.col("doc_id") < 80, F.concat(F.lit("accept all cookies to read on\n"), word(own)))
        .when(F.col("doc_id") < 140, F.lit("one text stored many times is no boilerplate of the others here"))
        .otherwise(word(own)).alias("text"),
    )
    # Equal texts count once, so a line only spreads through differing texts.
    assert quality.judge_documents(docs).filter("not kept").isEmpty()
    numbered = docs.withColumn("text", F.concat(word(F.col("doc_id").cast("string")), F.lit("\n"), F.col("text")))
    judged = {r["doc_id"]: r for r in quality.judge_documents(numbered).collect()}
    assert all(not judged[i]["kept"] for i in range(60))
    assert all(judged[i]["kept"] and judged[i]["lost_words"] == 6 for i in range(60, 80))
    assert all(judged[i]["kept"] for i in range(140, 400))
    lines = quality.boilerplate_lines(numbered)
    cleaned = numbered.join(lines, F.col("source") == F.col("host")).select(
        "doc_id", quality.remove_boilerplate(F.col("text"), F.col("line_keys")).alias("text")
    )
    assert {r["text"] for r in cleaned.filter("doc_id < 3").collect()} == {"a", "b", "c"}


def test_documents_that_are_mostly_shared_lines_are_depleted(spark):
    # Ten shared words next to eight or twelve of the document's own.
    name = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    own = lambda n: F.concat_ws(" ", *[F.concat(name, F.lit(f"word{i}x")) for i in "abcdefghijkl"[:n]])
    docs = spark.range(60).select(
        F.col("id").alias("doc_id"), F.lit("host").alias("source"),
        F.concat(
            F.when(F.col("id") < 30, own(8)).otherwise(own(12)),
            F.lit("\nread more of our stories by signing up for free today"),
        ).alias("text"),
    )
    assert {r["doc_id"] for r in quality.judge_documents(docs).filter("kept").collect()} == set(range(30, 60))


def test_copies_do_not_hide_shared_lines(spark):
    letters = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    footer = "\nAll rights reserved by the owners of this site and by those who wrote for it"
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit("host").alias("source"),
        F.when(F.col("id") < 25, F.concat(letters, F.lit(footer)))
        .when(F.col("id") < 1000, F.concat(letters, F.lit(" is told in ten words that no other text here has")))
        .otherwise(F.lit("one text that is stored two thousand times on this host")).alias("text"),
    )
    # 25 of 1001 differing texts are more than 2%, though 25 of 3000 rows are not.
    judged = quality.judge_documents(docs)
    assert {r["doc_id"] for r in judged.filter("not kept").collect()} == set(range(25))


def test_empty_table(odd_documents):
    assert quality.judge_documents(odd_documents.filter("false")).isEmpty()
