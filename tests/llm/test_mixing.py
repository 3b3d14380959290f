"""Mixing sources to target weights, against a plain Python statement of the shares."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from kestrel.llm import mixing


def expected_targets(sizes: dict, weights=(3, 1, 2), share=1.5, cap=2) -> dict:
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_sources, target = share * sum(sizes.values()), set(names), {}
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * level >= cap * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_sources}
        target |= {s: cap * sizes[s] for s in full}
        left -= sum(cap * sizes[s] for s in full)
        open_sources -= full
    return target


def test_targets_fill_capped_sources_first(spark):
    sizes = {"a": 10, "b": 500, "c": 40, "d": 3, "é": 90, None: 60, "empty": 0}
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    assert got == pytest.approx(expected_targets(sizes))
    assert sum(got.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_plan_of_odd_documents(odd_documents, odd_texts):
    plan = {r["doc_id"]: r for r in mixing.mix_plan(odd_documents.withColumn("target", F.lit("clash"))).collect()}
    assert len(plan) == len(odd_texts)
    sizes: dict = {}
    for i, text in enumerate(odd_texts):
        n = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert plan[i]["size"] == n
        sizes[plan[i]["source"]] = sizes.get(plan[i]["source"], 0) + n
    targets = expected_targets(sizes)
    for r in plan.values():
        assert r["target"] == pytest.approx(targets[r["source"]])
        assert int(r["target"] / r["source_size"]) <= r["copies"] <= 2


def test_taken_words_come_near_the_targets_and_reruns_agree(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50).cast("int") + 1).alias("text"),
        F.when(F.col("id") % 3 == 0, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"),
    )
    plan = mixing.mix_plan(docs)
    taken = plan.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("n"), F.first("target").alias("t"))
    for r in taken.collect():
        assert r["n"] == pytest.approx(r["t"], rel=0.12)
    again = mixing.mix_plan(docs.repartition(5))
    assert plan.exceptAll(again).isEmpty()


def test_small_uneven_sources_come_near_their_targets(spark):
    # Twelve sources of 40 documents each, of 1 to 400 words: a single draw misses some by a third.
    size = (F.col("id") * F.col("id") * 7919) % 400 + 1
    docs = spark.range(480).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), size.cast("int")).alias("text"),
        F.concat(F.lit("s"), F.col("id") % 12).alias("source"),
    )
    plan = mixing.mix_plan(docs)
    taken = plan.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("n"), F.first("target").alias("t"))
    for r in taken.collect():
        assert r["n"] == pytest.approx(r["t"], rel=0.05)


def test_mixed_documents_keep_their_columns(odd_documents):
    docs = odd_documents.withColumn("_rate", F.lit(1))
    copies = {r["doc_id"]: r["copies"] for r in mixing.mix_plan(docs).collect()}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    got = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert got == {k: n for k, n in copies.items() if n}


def test_empty_table(odd_documents):
    empty = odd_documents.filter("false")
    assert mixing.mix_plan(empty).isEmpty()
    assert mixing.mixed_documents(empty).isEmpty()
