"""Repeated strings against a set of all earlier windows; every text is made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kestrel.llm import repeats


def expected(texts: dict[int, str | None]) -> dict[int, tuple]:
    seen, result = set(), {}
    for doc in sorted(texts):
        raw = (texts[doc] or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - repeats.LENGTH + 1):
            window = raw[i : i + repeats.LENGTH]
            if window in seen:
                gone[i : i + repeats.LENGTH] = b"\1" * repeats.LENGTH
            seen.add(window)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result[doc] = (len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g))
    return result


def passages(n: int) -> list[str]:
    """Texts that share passages of about the length of a window, whole copies and periodic stretches."""
    rng = random.Random(4)
    plain = lambda k: "".join(rng.choices("etaoin shrdlué\n", k=k))
    shared = [plain(rng.randint(90, 400)) for _ in range(8)]
    texts = ["".join(rng.choice((plain(rng.randint(0, 150)), rng.choice(shared))) for _ in range(5)) for _ in range(n)]
    return [*texts, texts[3], texts[3] + "x", "ab" * 400, "x" + "ab" * 300, "z" * 1000, "\0" * 250, "\0" * 99 + "\x01" * 200]


@pytest.mark.parametrize("piece", [1 << 21, 150])
def test_removed_bytes_match_brute_force(spark, odd_documents, odd_texts, monkeypatch, tmp_path, piece):
    monkeypatch.setattr(repeats, "PIECE_BYTES", piece)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", piece)
    texts = dict(enumerate(odd_texts if piece > 150 else odd_texts[:12])) | {500 - i: t for i, t in enumerate(passages(60))}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, doc string")
    got = repeats.without_repeats(docs.repartition(6), f"{tmp_path}/segments").collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == expected(texts)


def test_repeated_rows_and_rows_without_id(spark, tmp_path):
    texts = dict(zip((2**60, 2**60 + 1, 2**60 + 2), passages(6)))
    rows = [*texts.items(), *texts.items(), (None, texts[2**60]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    wanted = expected(texts)
    got = [(r["doc_id"], bytes(r["kept"])) for r in repeats.without_repeats(docs, f"{tmp_path}/segments").collect()]
    whole = [(None, texts[2**60].encode()), (None, b"")]
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(got, key=key) == sorted([(i, wanted[i][3]) for i in texts] * 2 + whole, key=key)


def test_empty_table(odd_documents, tmp_path):
    assert repeats.without_repeats(odd_documents.filter(F.lit(False)), f"{tmp_path}/segments").isEmpty()
