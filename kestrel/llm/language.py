"""Identify the language of texts with a string kernel and ridge regression.

Two texts are as similar as the share of character n-grams (one to three characters) they have in
common: a blended-spectrum presence kernel.  The kernel is approximated from ``landmarks`` training
texts (Nyström), and one ridge regression per language separates it from the rest.  N-grams are
hashed to ``BUCKETS`` places; as the kernel is linear in the presence vector, landmarks and
regression weights fold into one matrix, and a batch of texts is scored by one matrix product.

Nulls and edge cases: a text that is null or has no letter is ``und`` with score 0, and so is every
text if there were no labelled texts to learn from.  Whole texts are read.  Ties go to the language
that sorts first.  Only the columns named in a call are read; repeated rows are predicted alike.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.expressions import unit_draw

BITS = 14
BUCKETS = 1 << BITS
LONGEST = 3
UNKNOWN = "und"
BATCH = 128
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _letters() -> np.ndarray:
    """For every code point of the Basic Multilingual Plane: its lower-case letter, or a space."""
    plane = np.full(1 << 16, ord(" "), np.uint32)
    for code in range(1 << 16):
        c = chr(code)
        if c.isalpha():
            plane[code] = ord(c.lower()[0])
    return plane


_LETTERS = _letters()


def presence(text: str) -> np.ndarray:
    """Which n-gram places a text fills, as BUCKETS booleans."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    plain = _LETTERS[np.minimum(codes, (1 << 16) - 1)]
    codes = np.where(codes < 1 << 16, plain, codes).astype(np.uint64)
    filled = np.zeros(BUCKETS, bool)
    grams = codes
    for n in range(1, LONGEST + 1):
        if n > 1:
            grams = (grams[:-1] << np.uint64(21)) | codes[n - 1 :]
        filled[((grams + np.uint64(n)) * _MIX) >> np.uint64(64 - BITS)] = True
    return filled


class LanguageModel(NamedTuple):
    """``weights[place, language]`` for presence vectors scaled to length one."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Regression value of every text and language."""
        rows = np.stack([presence(t) for t in texts]).astype(np.float32)
        rows /= np.sqrt(rows.sum(axis=1, keepdims=True))
        return rows @ self.weights


def _scaled(packed: np.ndarray) -> np.ndarray:
    """Presence vectors of length one from rows of packed bits."""
    rows = np.unpackbits(packed, axis=1).astype(np.float32)
    rows /= np.sqrt(rows.sum(axis=1, keepdims=True))
    return rows


def fit(packed: np.ndarray, labels: list[str], landmarks: int = 256, ridge: float = 1e-2) -> LanguageModel:
    """Fit the model to packed presence vectors; every language gives its share of the landmarks.

    Only the landmarks and one batch of texts are unpacked at a time.
    """
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32))
    place = np.array([languages.index(x) for x in labels])
    each = max(1, landmarks // len(languages))
    chosen = np.concatenate([np.flatnonzero(place == i)[:each] for i in range(len(languages))])
    marks = _scaled(packed[chosen])
    values, axes = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    to_features = marks.T @ (axes[:, good] / np.sqrt(values[good])).astype(np.float32)
    batches = range(0, len(packed), BATCH)
    features = np.concatenate([_scaled(packed[i : i + BATCH]) @ to_features for i in batches]).astype(np.float64)
    wanted = np.where(place[:, None] == np.arange(len(languages)), 1.0, -1.0)
    # Every language counts alike, however many texts it has.
    share = 1.0 / np.bincount(place)[place][:, None]
    gram = features.T @ (features * share) + ridge / len(features) * np.eye(features.shape[1])
    solved = np.linalg.solve(gram, features.T @ (wanted * share))
    return LanguageModel(languages, to_features @ solved.astype(np.float32))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train_language_model(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 1000,
    landmarks: int = 256,
    seed: int = 11,
) -> LanguageModel:
    """Train on about ``texts_per_language`` labelled texts of each language, drawn by a hash of the id."""
    rows = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("body"), F.col(lang_col).alias("lang")
    ).filter(F.col("lang").isNotNull() & has_letter(F.col("body")))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return fit(np.zeros((0, BUCKETS // 8), np.uint8), [])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, texts_per_language / n)])

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([np.packbits(presence(t.as_py())).tobytes() for t in texts], pa.binary())

    drawn = rows.filter(unit_draw(seed, F.col("id").cast("string")) < F.element_at(share, F.col("lang")))
    sample = sorted((r["lang"], bytes(r["bits"])) for r in drawn.select("lang", packed("body").alias("bits")).collect())
    bits = np.frombuffer(b"".join(b for _, b in sample), np.uint8).reshape(len(sample), BUCKETS // 8)
    return fit(bits, [lang for lang, _ in sample], landmarks)


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """(lang_pred, score) of a text column; the score lies between 0 and 1."""
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for start in range(0, len(texts), BATCH):
            values = model.scores(texts.slice(start, BATCH).to_pylist())
            names += [model.languages[i] for i in values.argmax(axis=1)]
            scores += list(np.clip((values.max(axis=1) + 1.0) / 2, 0.0, 1.0))
        return pa.array([{"lang_pred": n, "score": float(s)} for n, s in zip(names, scores)], kind)

    # Otherwise a filter on the result would run the prediction a second time.
    predict = predict.asNondeterministic()
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(has_letter(text), predict(F.when(has_letter(text), text).otherwise(F.lit("-")))).otherwise(unknown)
