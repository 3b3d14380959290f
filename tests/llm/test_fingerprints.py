"""Syncmer fingerprints against a plain Python selection of anchors."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from kestrel.llm import fingerprints
from kestrel.llm.expressions import words


def test_anchors_are_closed_syncmers(odd_documents):
    rows = odd_documents.select(
        F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("h"),
        fingerprints.anchors(F.col("text")).alias("found"),
    ).collect()
    k = fingerprints.K
    for h, found in rows:
        runs = [h[i : i + k] for i in range(len(h) - k + 1)]
        closed = [r for r in runs if min(r) in (r[0], r[-1])]
        assert len(found) == (len(closed) or bool(h))


def test_short_texts_differ(spark):
    texts = [" ".join(f"w{n}x{i}x{j}" for j in range(n)) for n in range(1, 10) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(["", *texts])), "doc_id long, text string")
    got = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(docs).collect()}
    assert [i for i, r in got.items() if not r["fingerprint"]] == [0]
    assert len({r["fingerprint"] for r in got.values()}) == len(got)
    assert got[0]["near_next"] == got[len(texts)]["near_next"] == 0


def test_edited_texts_and_likeness(odd_documents, odd_texts):
    docs = odd_documents.withColumn("part", F.lit("clash"))
    for parts in (1, 4, 64):
        got = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(docs, parts=parts).collect()}
        assert len(got) == len(odd_texts)
        for i, text in enumerate(odd_texts):
            text, after = text or "", odd_texts[(i + 1) % len(odd_texts)] or ""
            tail = len(text) // 4
            edited = text[: len(text) - tail] + after[:tail]
            assert got[i]["n_chars"] == len(text)
            assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
            assert 0 <= got[i]["near_edited"] <= 1
            assert got[i]["near_next"] == 1 or text != after
    same = [i for i, t in enumerate(odd_texts) if odd_texts.count(t) > 1]
    assert len({got[i]["fingerprint"] for i in same}) == 1


def test_an_edit_moves_a_fingerprint_less_than_another_text(odd_documents, odd_texts):
    got = fingerprints.edited_fingerprints(odd_documents).filter("n_chars between 300 and 3000 and near_next < 1")
    for r in got.collect():
        if len(set(odd_texts[r["doc_id"]].split())) > 20:
            assert r["near_edited"] > 0.5 > r["near_next"]


def test_likeness_follows_the_order_of_passages(spark):
    block = lambda n: " ".join(f"b{n}w{i}" for i in range(120))
    a, b, c, d = map(block, range(4))
    texts = {
        "same": [a, b, c, d], "shifted": ["a few words in front", a, b, c, d], "inserted": [a, b, "some more words", c, d],
        "reversed": [d, c, b, a], "repeated": [a, b, c, d, a], "other": [block(9)], "empty": [],
    }
    rows = [(name, " ".join([a, b, c, d]), " ".join(parts)) for name, parts in texts.items()]
    marks = spark.createDataFrame(rows, "name string, a string, b string").select(
        "name", fingerprints.anchors(F.col("a")).alias("a"), fingerprints.anchors(F.col("b")).alias("b")
    )
    got = {r[0]: r[1] for r in marks.select("name", fingerprints.likeness(F.col("a"), F.col("b"))).collect()}
    assert got["same"] == 1 and got["other"] == got["empty"] == 0
    assert min(got["shifted"], got["inserted"], got["repeated"]) > 0.9
    assert got["reversed"] < 0.5


def test_empty_and_single_row(odd_documents):
    assert fingerprints.edited_fingerprints(odd_documents.filter("false")).isEmpty()
    alone = fingerprints.edited_fingerprints(odd_documents.filter("doc_id = 9")).first()
    assert alone["near_next"] == 1
