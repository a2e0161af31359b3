"""Whitens vectors: their components become uncorrelated, with a variance of one.

Numbers are scaled to integers, so that sums over any number of machines are
exact. Covariances follow by polarisation: twice the covariance of two dimensions
is the variance of their sum less the two variances. So tasks only add up squares
of centred values, for every dimension and for the sum of every two. These few
totals, which do not grow with the rows, go to the driver for the eigenvectors.
"""

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.staging import staged

# Integers are floor(SCALE * number) + SHIFT; larger numbers than LARGEST would not add up in 38 digits.
SCALE, SHIFT, LARGEST = 64, 1_000_000, 2.0**34
# Squares of integers below this add up in 64 bits.
_SAFE = 1 << 62


class Whitening(NamedTuple):
    """Exact ``sums`` of ``n`` integer vectors, eigenvalues by size with their unit vectors (columns), and the trace."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def centred(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows less the whole part of the mean, exactly, and the rest of the mean times n."""
        return rows - np.array([s // self.n for s in self.sums]), np.array([s % self.n for s in self.sums], object)

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Per row the sum of (n * x - sum)^2, exactly; None where it takes more than 64 bits."""
        whole, rest = self.centred(rows)
        if self.n * (int(np.abs(whole).max(initial=0)) + 1) * len(rest) < 1 << 31:
            off = self.n * whole - rest.astype(np.int64)
            return (off * off).sum(axis=1).tolist()
        off = self.n * whole.astype(object) - rest
        return [d if d < 1 << 63 else None for d in (off * off).sum(axis=1)]

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        whole, rest = self.centred(rows)
        off = whole - np.array([r / self.n for r in rest])
        return off @ self.vectors / np.sqrt(self.values)


def integer_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(k, x): the usable vectors as integers; all have the length that most of them have, ties to the longest."""
    rows = vectors.select(vectors[key].alias("k"), vectors[vector].cast("array<double>").alias("v"))
    rows = rows.where(F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST)))
    rows = staged(rows.select("k", F.transform("v", lambda c: F.floor(c * SCALE) + SHIFT).alias("x")), "integer-vectors")
    width = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.where(F.size("x") == (width.width if width else 0))


def _matrix(vectors) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def totals(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Adds up a ``measure`` of the integer vectors: an array that is itself a sum over the rows of a matrix.

    Each task sends its own total, one row per number of it.
    """
    import pandas as pd

    number = Decimal if kind.startswith("decimal") else float

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                found = measure(_matrix(batch["x"]))
                total = found if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"at": range(len(total)), "total": [number(t) for t in total.tolist()]})

    added = rows.select("x").mapInPandas(add, f"at int, total {kind}").groupBy("at").agg(F.sum("total").alias("total"))
    return [r.total for r in added.orderBy("at").collect()]


def squares(rows: np.ndarray) -> np.ndarray:
    """Sums of squares of every column, then of every sum of two columns, as exact Python integers."""
    if 4 * int(np.abs(rows).max()) ** 2 * len(rows) >= _SAFE:
        rows = rows.astype(object)
    # The first term for a column alone is the column itself, so the pair of a column with itself is left out.
    pairs = [((rows[:, i:i + 1] + rows[:, i + 1:]) ** 2).sum(axis=0) for i in range(rows.shape[1] - 1)]
    return np.concatenate([(rows ** 2).sum(axis=0), *pairs]).astype(object)


def fit(rows: DataFrame) -> Whitening | None:
    """The whitening of integer vectors ``x``; None without rows."""
    sums = totals(rows, lambda x: np.append(x.astype(object).sum(axis=0), len(x)), "decimal(38,0)")
    if not sums:
        return None
    *sums, n = map(int, sums)
    means = np.array([s // n for s in sums])
    found = [int(t) for t in totals(rows, lambda x: squares(x - means), "decimal(38,0)")]
    # Values were centred by whole numbers; what that leaves of the mean is taken out exactly.
    size, rest = len(sums), [s % n for s in sums]
    first, second = np.triu_indices(size, 1)
    alone = [n * q - r * r for q, r in zip(found, rest)]
    matrix = np.diag([v / (n * n) for v in alone])
    for i, j, q in zip(first.tolist(), second.tolist(), found[size:]):
        both = n * q - (rest[i] + rest[j]) ** 2
        matrix[i, j] = matrix[j, i] = (both - alone[i] - alone[j]) / (2 * n * n)
    values, vectors = np.linalg.eigh(matrix)
    trace = sum(alone) / (n * n)
    # Directions in which the vectors do not differ cannot be scaled to a variance of one.
    real = np.flatnonzero(values > size * np.finfo(float).eps * max(values.max(initial=0), 0.0))[::-1]
    return Whitening(n, sums, values[real], vectors[:, real], trace)


def whiten(vectors: DataFrame, components: int = 32, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per usable row: key, n, deviation, ``whitened`` (an array by falling variance), and on every row the
    same ``explained`` (each component's share of the variance) and identity_error.

    identity_error is how far the covariance of the whitened values is from the
    identity at most, measured over all rows. Vectors take no part that are
    null, of an unusual length, or hold null, non-finite or huge numbers. Where
    vectors differ in fewer directions, there are fewer components: none if all
    are equal. ``deviation`` is null where it takes more than 64 bits.
    """
    import pandas as pd

    schema = "k {}, n bigint, deviation bigint, whitened array<double>".format(vectors.schema[key].dataType.simpleString())
    rows = integer_vectors(vectors, key, vector)
    fitted = fit(rows)
    if fitted:
        kept = min(components, len(fitted.values))
        fitted = fitted._replace(values=fitted.values[:kept], vectors=fitted.vectors[:, :kept])

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch["x"])
                yield pd.DataFrame({"k": batch["k"], "n": fitted.n, "deviation": pd.array(fitted.deviations(x), "Int64"),
                                    "whitened": list(fitted.whitened(x))})

    error = None
    if fitted and len(fitted.values):
        def products(x: np.ndarray) -> np.ndarray:
            y = fitted.whitened(x)
            return np.concatenate([y.sum(axis=0), (y.T @ y).ravel()])

        found = np.array(totals(rows, products, "double")) / fitted.n
        mean, second = found[:kept], found[kept:].reshape(kept, kept)
        error = float(np.abs(second - np.outer(mean, mean) - np.eye(kept)).max())
    shares = [float(e / fitted.trace) for e in fitted.values] if fitted else []
    return rows.mapInPandas(project, schema).select(
        F.col("k").alias(key), "n", "deviation", "whitened", F.array(*map(F.lit, shares)).cast("array<double>").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))
