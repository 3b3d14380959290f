"""Sampled segmentations against all segmentations of short texts, and exact decoding."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import pieces


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


def all_segmentations(text: str, vocabulary) -> dict[tuple[int, ...], float]:
    """Every segmentation of a text of known characters, with its normalized probability."""
    ids = {b: i for i, b in enumerate(vocabulary.piece_bytes) if b and i not in set(vocabulary.byte_ids.tolist())}

    def cut(rest: bytes):
        if not rest:
            yield ()
        for n in range(1, len(rest) + 1):
            if rest[:n] in ids:
                for tail in cut(rest[n:]):
                    yield (ids[rest[:n]], *tail)

    weights = {s: math.exp(sum(vocabulary.weights[i] for i in s)) for s in cut(f" {text}".encode())}
    return {s: w / sum(weights.values()) for s, w in weights.items()}


def test_samples_follow_the_lattice(vocabulary):
    expected = all_segmentations("a then", vocabulary)
    n = 4000
    sampled = pieces.sample_texts(["a then"] * n, np.arange(n).astype(np.uint64), 3, vocabulary)
    firsts, contained, estimated = Counter(), Counter(), Counter()
    for samples in sampled:
        found = [tuple(ids.tolist()) for _, _, ids in samples]
        assert len(set(found)) == 3
        for (log_prob, log_inclusion, _), s in zip(samples, found):
            assert math.exp(log_prob) == pytest.approx(expected[s])
            estimated[s] += expected[s] / math.exp(log_inclusion) / n
            contained[s] += 1
        firsts[found[0]] += 1
    for s, p in sorted(expected.items(), key=lambda x: -x[1])[:6]:
        assert firsts[s] / n == pytest.approx(p, abs=0.03)
        assert contained[s] / n >= firsts[s] / n
    # Weighting by the inclusion scores makes sums over samples unbiased.
    assert sum(estimated.values()) == pytest.approx(1.0, abs=0.03)


def test_texts_with_few_segmentations_give_all(vocabulary):
    expected = all_segmentations("an", vocabulary)
    (found,) = pieces.sample_texts(["an"], np.array([5], np.uint64), 50, vocabulary)
    likely = {s for s, p in expected.items() if p > 1e-11}
    assert likely <= {tuple(ids.tolist()) for _, _, ids in found} <= set(expected)
    assert all(log_inclusion == 0 for _, log_inclusion, _ in found)


def test_every_text_decodes_exactly(odd_documents, odd_texts, vocabulary):
    # Made-up hard texts: the vocabulary's own space sign, bytes and pieces spelled out, rare scripts.
    hard = ["▁ ▁a", "<0x0A></s>", "漢字 \U0001f600\x00\x7f", "  two  spaces  "]
    spark = odd_documents.sparkSession
    rows = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(hard)], "doc_id long, text string")
    docs = odd_documents.select("doc_id", "text").unionAll(rows).withColumn("pieces", F.lit("clash"))
    cut = pieces.sampled_segmentations(F.col("text"), F.col("doc_id"), 2, vocabulary)
    found = docs.select("doc_id", "text", F.explode(cut).alias("cut"))
    decoded = found.select("doc_id", "text", pieces.decoded(F.col("cut.pieces"), vocabulary).alias("back"))
    for r in decoded.collect():
        assert r["back"] == (r["text"] or "")
    # The same rows in other company give the same samples.
    again = docs.repartition(7).select("doc_id", "text", F.explode(cut).alias("cut"))
    assert sorted(map(tuple, found.select("doc_id", "cut.pieces").collect())) == sorted(
        map(tuple, again.select("doc_id", "cut.pieces").collect())
    )
    assert found.filter("doc_id < 0").isEmpty()
