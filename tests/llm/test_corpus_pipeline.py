"""The corpus pipeline on a few made-up documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.llm.jobs import is_held_out


def test_stages_apply_their_decisions(spark, odd_documents, tmp_path):
    # Made-up address and card number.
    more = spark.createDataFrame(
        [(900 + i, f"write to ann{i}@mail.example or pay with 4111 1111 1111 1111 today", "en", "a", 70) for i in range(3)],
        odd_documents.schema,
    )
    odd_documents.unionAll(more).withColumn("component", F.lit("clash")).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    seen = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        if i < 4:
            assert docs.columns == list(corpus_pipeline.COLUMNS)
        seen.append({r["doc_id"]: r.asDict() for r in docs.collect()})
    languages, distinct, redacted, mixed, encoded = seen
    assert all(any(c.isalpha() for c in r["text"]) for r in languages.values())
    assert 9 in distinct and 10 not in distinct
    assert redacted.keys() == distinct.keys()
    assert redacted[901]["text"] == "write to [email] or pay with [card] today"
    assert mixed.keys() <= redacted.keys() and encoded.keys() == mixed.keys()
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()


def test_corpus_without_usable_labels_is_kept(spark, odd_documents, tmp_path):
    with_letter = {r["doc_id"] for r in odd_documents.collect() if any(c.isalpha() for c in r["text"] or "")}
    unlabelled = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    held_out = odd_documents.withColumn("lang", F.when(is_held_out(F.col("doc_id")), F.lit("en")))
    for docs in (unlabelled, held_out):
        stored = {r["doc_id"]: r["lang"] for r in docs.collect()}
        kept = corpus_pipeline.identify_languages(spark, docs, str(tmp_path)).collect()
        assert {r["doc_id"]: r["lang"] for r in kept} == {i: stored[i] for i in with_letter}


def test_copies_get_distinct_segmentations(spark, odd_documents, tmp_path):
    copied = odd_documents.unionAll(odd_documents.filter("doc_id % 2 = 0"))
    found = {}
    for r in corpus_pipeline.encode_documents(spark, copied, str(tmp_path)).collect():
        found.setdefault(r["doc_id"], []).append(tuple(r["token_ids"]))
    for r in odd_documents.collect():
        cuts = found[r["doc_id"]]
        assert len(cuts) == (2 if r["doc_id"] % 2 == 0 else 1)
        # Blanks and signs outside the vocabulary can be cut in one way only.
        assert len(set(cuts)) == len(cuts) or not any(c.isalpha() for c in r["text"] or "")


def test_empty_corpus(spark, odd_documents, tmp_path):
    odd_documents.filter("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
