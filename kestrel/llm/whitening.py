"""Whiten embeddings: rotate them onto their principal components and give each unit variance.

Vectors are whole numbers of fixed steps (:func:`fixed_point`), so their sums and second moments are
exact and do not depend on how Spark deals the rows to tasks.  Spark adds up one matrix per task; only
the finished covariance, as large as the square of the dimensions, reaches the driver.

Its eigenvectors are found in single precision and then refined by the iteration of Ogita and Aishima,
which needs nothing but matrix products, here in extended precision.  Where eigenvalues lie too close
together for it, their shared subspace is solved on its own, shifted so that their differences count.

Nulls and edge cases: vectors that are null, empty or hold null or non-finite entries are left out;
so are those of another length than the most frequent one (the longer of equally frequent ones).
Repeated rows count as often as they occur.  Directions in which the vectors do not vary have no
component, so equal vectors, a single vector or an empty table give rows without whitened values.
Entries count as at most 2^40 steps in size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 40
EXACT = 1 << 53  # whole numbers below this are exact in double precision
BLOCK_ROWS = 4096


def fixed_point(vector: Column, steps: int = 1 << 16, offset: int = 0) -> Column:
    """Entries rounded down to whole steps of ``1 / steps``, plus ``offset``; null for unusable vectors."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(vector) > 0)

    def whole(c: Column) -> Column:
        bounded = F.greatest(F.least(c.cast("double") * steps, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))
        return F.floor(bounded).cast("long") + F.lit(offset).cast("long")

    return F.when(usable, F.transform(vector, whole))


@dataclass(frozen=True)
class Whitening:
    """Mean (``sums / n``) and principal components of ``n`` vectors, by falling eigenvalue."""

    n: int
    sums: list[int]
    components: np.ndarray  # one unit vector per row
    eigenvalues: np.ndarray
    total_variance: float

    @property
    def dims(self) -> int:
        return len(self.sums)


def _total(rows: DataFrame, *keys: str) -> list:
    """Sums by key of what the tasks found; whole numbers, hence exact."""
    return rows.groupBy(*keys).agg(F.sum("value").alias("value")).collect()


def _exact_product(y: np.ndarray) -> np.ndarray:
    """``y.T @ y`` of whole numbers without rounding."""
    top = int(np.abs(y).max(initial=0))
    if top * top * len(y) < EXACT:
        return (y.T.astype(np.float64) @ y.astype(np.float64)).astype(np.int64)
    return y.astype(object).T @ y.astype(object)


def _moments(vectors: DataFrame, dims: int, centre: list[int]) -> tuple[list[int], list[list[int]]]:
    """Exact sums and summed products of the vectors less ``centre``."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dims + 1, dims), dtype=object)
        for batch in batches:
            x = np.array(batch["x"].tolist(), dtype=np.int64).reshape(-1, dims) - np.array(centre, dtype=np.int64)
            for at in range(0, len(x), BLOCK_ROWS):
                block = x[at : at + BLOCK_ROWS]
                total[:dims] += _exact_product(block)
                total[dims] += block.sum(axis=0)
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "value": [Decimal(int(v)) for v in total.ravel()]})

    total = np.zeros((dims + 1, dims), dtype=object)
    for r in _total(vectors.mapInPandas(products, "i int, j int, value decimal(38,0)"), "i", "j"):
        total[r["i"], r["j"]] = int(r["value"])
    return total[dims].tolist(), total[:dims].tolist()


def refined_eigenvectors(a: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and eigenvectors (columns) of a symmetric matrix in extended precision."""
    a = np.asarray(a, dtype=np.longdouble)
    size = np.abs(a).max(initial=0)
    if len(a) < 2 or size == 0:
        return np.diag(a).copy(), np.eye(len(a), dtype=np.longdouble)
    scaled = a / size
    x = np.linalg.eigh(scaled.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(rounds):
        x, correction, close = _refined(scaled, x)
        if correction < 64 * np.finfo(np.longdouble).eps * len(a):
            break
    values = np.einsum("ij,ij->j", x, scaled @ x)
    for group in _groups(close):
        # Within the group, the differences between the eigenvalues are all that is left after the shift.
        basis = x[:, group]
        middle = values[group].mean()
        inner = basis.T @ (scaled @ basis - middle * basis)
        if len(group) < len(a):
            shifts, turn = refined_eigenvectors((inner + inner.T) / 2, rounds)
        else:
            shifts, turn = np.linalg.eigh(((inner + inner.T) / 2).astype(np.float64))
        x[:, group], values[group] = basis @ turn, middle + shifts
    for _ in range(2):  # corrections between close values are rounded, which costs orthogonality
        x = x + x @ (np.eye(len(a), dtype=x.dtype) - x.T @ x) / 2
    order = np.argsort(-values, kind="stable")
    return values[order] * size, x[:, order]


def _refined(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """One step of the iteration: better vectors, the size of the correction, and pairs too close for it."""
    lack = np.eye(len(a), dtype=a.dtype) - x.T @ x
    inner = x.T @ (a @ x)
    values = np.diag(inner) / (1 - np.diag(lack))
    off = inner - np.diag(values)
    gap = values[None, :] - values[:, None]
    norm = lambda m: np.sqrt((m * m).sum())
    close = np.abs(gap) <= 2 * (norm(off) + norm(a) * norm(lack))
    apart = np.where(close, 1, gap)
    step = np.where(close, lack / 2, (inner + values[None, :] * lack) / apart)
    return x + x @ step, float(np.abs(step).max()), close


def _groups(close: np.ndarray) -> list[np.ndarray]:
    """Chains of two or more columns in which each is too close to the next."""
    left, groups = set(range(len(close))), []
    while left:
        group, new = set(), {left.pop()}
        while new:
            group |= new
            new = {int(j) for i in new for j in np.flatnonzero(close[i])} - group
        left -= group
        if len(group) > 1:
            groups.append(np.array(sorted(group)))
    return groups


def fit_whitening(vectors: DataFrame, vector_col: str = "x", components: int = 32) -> Whitening:
    """Mean and leading principal components of all fixed-point vectors."""
    x = vectors.select(F.col(vector_col).alias("x")).filter(F.size("x") > 0)
    lengths = x.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    dims, n = lengths["dims"], lengths["count"]
    x = x.filter(F.size("x") == dims)
    sums = [0] * dims
    for r in _total(x.select(F.posexplode("x").alias("i", "v")).select("i", F.col("v").cast("decimal(20,0)").alias("value")), "i"):
        sums[r["i"]] = int(r["value"])
    # Centred on the whole number next to the mean before multiplying; the rest is taken off exactly.
    centre = [round(s / n) for s in sums]
    rest, products = _moments(x, dims, centre)
    exact = [[n * products[i][j] - rest[i] * rest[j] for j in range(dims)] for i in range(dims)]
    covariance = np.array([[np.longdouble(str(v)) for v in row] for row in exact]) / np.longdouble(n) / np.longdouble(n)
    values, x_vectors = refined_eigenvectors(covariance)
    total = float(np.trace(covariance))
    kept = [i for i in range(min(components, dims)) if values[i] > total * dims * np.finfo(np.float64).eps]
    return Whitening(
        n, sums, x_vectors[:, kept].T.astype(np.float64), values[kept].astype(np.float64), total
    )


def _deviations(x: np.ndarray, model: Whitening) -> np.ndarray:
    """``n * x - sums`` as exact whole numbers."""
    far = model.n * max(int(np.abs(x).max(initial=0)), 1) >= 1 << 61
    x = x.astype(object) if far else x
    return model.n * x - np.array(model.sums, dtype=object if far else np.int64)


def whitened_values(x: np.ndarray, model: Whitening) -> np.ndarray:
    """Centred vectors on the components, each divided by its standard deviation."""
    centred = _deviations(x, model).astype(np.float64) / model.n
    return centred @ (model.components / np.sqrt(model.eigenvalues)[:, None]).T


def squared_deviations(x: np.ndarray, model: Whitening) -> list[int | None]:
    """Exact sum of ``(n * x - sums)^2`` of every vector; null where it exceeds a long."""
    d = _deviations(x, model)
    if d.dtype != object and int(np.abs(d).max(initial=0)) ** 2 * model.dims < 1 << 63:
        return (d * d).sum(axis=1).tolist()
    exact = ((d.astype(object)) ** 2).sum(axis=1)
    return [int(v) if v < 1 << 63 else None for v in exact]


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "x") -> DataFrame:
    """``vectors`` with ``whitened`` (one value per component) and ``deviation`` in place of the vector.

    Vectors that the model does not fit are left out.
    """
    kept = [c for c in vectors.columns if c != vector_col]

    @F.pandas_udf("struct<whitened: array<double>, deviation: long>")
    def found(x: pd.Series) -> pd.DataFrame:
        rows = np.array(x.tolist(), dtype=np.int64).reshape(-1, model.dims)
        return pd.DataFrame(
            {
                "whitened": list(whitened_values(rows, model)),
                "deviation": pd.array(squared_deviations(rows, model), dtype="Int64"),
            }
        )

    usable = vectors.filter((F.size(vector_col) == model.dims) & (F.size(vector_col) > 0))
    return usable.select(*kept, found(vector_col).alias("_found")).select(*kept, "_found.whitened", "_found.deviation")


def identity_error(vectors: DataFrame, model: Whitening, vector_col: str = "x") -> float:
    """Largest entry of the whitened vectors' covariance less the identity, measured over all vectors."""
    k = len(model.eigenvalues)
    if k == 0:
        return 0.0

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            z = whitened_values(np.array(batch["x"].tolist(), dtype=np.int64).reshape(-1, model.dims), model)
            total[:k] += z.T @ z
            total[k] += z.sum(axis=0)
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "value": total.ravel()})

    x = vectors.select(F.col(vector_col).alias("x")).filter(F.size("x") == model.dims)
    total = np.zeros((k + 1, k))
    for r in _total(x.mapInPandas(products, "i int, j int, value double"), "i", "j"):
        total[r["i"], r["j"]] = r["value"]
    mean = total[k] / model.n
    return float(np.abs(total[:k] / model.n - np.outer(mean, mean) - np.eye(k)).max())
