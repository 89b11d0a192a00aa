"""Whiten vectors with their leading principal components.

The components come from subspace iteration, without ever forming the covariance
matrix: each pass over the stored vectors multiplies the covariance by a few
directions, summed up inside the tasks.  Chebyshev polynomials of the covariance damp
the part of the spectrum that is not wanted.  A Rayleigh-Ritz step then gives
components, and the iteration goes on until each one's residual certifies it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from ..session import materialize
from .vector_blocks import is_finite_vector, matrix, of_usual_length

# A component is certified when its residual is below this part of the largest eigenvalue.
TOLERANCE = 1e-13
# Directions with less variance than this part of the largest one's are taken for rounding.
NO_VARIANCE = 1e-12
MOST_ROUNDS = 200
MOST_DEGREE = 12
# Between two orthogonalisations, directions may grow apart by this power of e.
GROWTH = 18.0


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: ``n`` fitted vectors with sums ``sums``, their leading components and variances."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean.  The mean's whole part goes first, so that large values lose no digits."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([(s % self.n) / self.n for s in self.sums])
        return (x - whole).astype(float) - rest

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)


def summed(vectors: DataFrame, compute: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all vectors of the flat array that ``compute`` gives for a batch of them.

    Tasks send one array each; they are added up in a shuffle, and only the sum reaches the driver.
    """
    arrow = {"double": pa.float64(), "long": pa.int64()}[kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = compute(matrix(batch["x"]))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "value": pa.array(total, arrow)})

    parts = vectors.select("x").mapInArrow(run, f"at long, value {kind}")
    found = parts.groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    return found["value"].to_numpy()[np.argsort(found["at"].to_numpy())]


def lowest_eigenvalue(apply: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 8) -> float:
    """A value below most of the spectrum, by a few Lanczos steps; never below 0."""
    basis, diagonal, beside = [start / np.linalg.norm(start)], [], []
    for _ in range(min(steps, len(start))):
        w = apply(basis[-1][:, None])[:, 0]
        diagonal.append(w @ basis[-1])
        known = np.array(basis)
        for _ in range(2):
            w = w - known.T @ (known @ w)
        beside.append(np.linalg.norm(w))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            break
        basis.append(w / beside[-1])
    inner = beside[: len(diagonal) - 1]
    values = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(inner, 1) + np.diag(inner, -1))
    return max(0.0, values[0] - beside[-1])


def leading_components(apply: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues and their unit eigenvectors (as columns) of a symmetric operator.

    ``apply`` multiplies the operator, of ``size`` rows and without negative eigenvalues, by the columns given.
    """
    random = np.random.default_rng(7)
    width = min(size, 2 * count)
    q = np.linalg.qr(random.standard_normal((size, width)))[0]
    low = lowest_eigenvalue(apply, random.standard_normal(size)) if width < size else 0.0
    for _ in range(MOST_ROUNDS):
        # Rayleigh-Ritz: the best eigenvectors within the subspace
        y = apply(q)
        values, turn = np.linalg.eigh((q.T @ y + y.T @ q) / 2)
        values, q, y = values[::-1], q @ turn[:, ::-1], y @ turn[:, ::-1]
        certified = np.linalg.norm(y - q * values, axis=0) <= TOLERANCE * abs(values[0])
        done = int(np.argmin(np.append(certified, False)))
        if done >= min(count, width) or width == size:
            return values[:count], q[:, :count]
        # The polynomial is small between ``low`` and the smallest value found and grows above it.
        centre = (low + values[-1]) / 2
        # An interval that is too narrow would let the largest ones drown the others.
        half = max((values[-1] - low) / 2, (values[done] - centre) / 20, NO_VARIANCE * values[0])
        kept, kept_values = q[:, :done], values[:done]

        def step(x: np.ndarray) -> np.ndarray:
            # certified components count as damped, so that they don't drown the others
            others = apply(x) - kept @ ((kept_values - centre)[:, None] * (kept.T @ x))
            return (others - centre * x) / half

        per_degree = np.arccosh(max((values[done] - centre) / half, 1.0001))
        before, now = q[:, done:], step(q[:, done:])
        for _ in range(int(np.clip(GROWTH / per_degree, 2, MOST_DEGREE)) - 1):
            before, now = now, 2 * step(now) - before
        q = np.linalg.qr(np.hstack([kept, now / np.linalg.norm(now, axis=0)]))[0]
    raise RuntimeError(f"components not certified after {MOST_ROUNDS} rounds")


def fit_whitening(vectors: DataFrame, count: int) -> Whitening | None:
    """Fit on the vectors ``x``, each distinct one counted once; None without any.

    Components without variance are left out, so there can be fewer than ``count``.
    """
    distinct = materialize(vectors.select("x").distinct(), "distinct-vectors")
    sums = summed(distinct, lambda x: np.append(x.sum(axis=0), len(x)), "long").tolist()
    if not sums:
        return None
    *sums, n = sums
    bare = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    total = summed(distinct, lambda x: np.array([(bare.centred(x) ** 2).sum()]))[0] / n if sums else 0.0
    if not total > 0:
        return bare

    def apply(q: np.ndarray) -> np.ndarray:
        def products(x: np.ndarray) -> np.ndarray:
            centred = bare.centred(x)
            return (centred.T @ (centred @ q)).ravel()

        return summed(distinct, products).reshape(q.shape) / n

    values, components = leading_components(apply, len(sums), count)
    real = values > NO_VARIANCE * values[0]
    return Whitening(n, sums, components[:, real], values[real], total)


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """The largest entry of the whitened distinct vectors' covariance less the identity, by one more pass."""
    k = len(fitted.variances)
    distinct = vectors.select("x").distinct()
    covariance = summed(distinct, lambda x: (lambda w: (w.T @ w).ravel())(fitted.whiten(x))).reshape(k, k) / fitted.n
    return float(abs(covariance - np.eye(k)).max())


def deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Squared distances of ``n`` times each vector from the sums, exact; null where a long can't hold it."""
    total = np.array(sums, object)
    rough = ((x.astype(float) * n - total.astype(float)) ** 2).sum(axis=1)
    if rough.max(initial=0) < 2.0**62:
        return pa.array(((x * n - np.array(sums, np.int64)) ** 2).sum(axis=1), pa.int64())
    exact = ((x.astype(object) * n - total) ** 2).sum(axis=1)
    return pa.array([int(v) if v < 2**63 else None for v in exact], pa.int64())


ADDED = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten_vectors(rows: DataFrame, vector: Column, keep: dict[str, Column], count: int = 16) -> DataFrame:
    """``keep`` and a row for each of up to ``count`` components, for every row with a usable whole-number vector.

    ``whitened`` is the centred vector's part along the component, scaled to a variance of 1; ``explained`` is the
    component's share of all variance.  ``deviation`` is the squared distance of ``n`` times the vector from the
    sum of the ``n`` distinct vectors.  ``identity_error`` tells how far the whitened values' covariance is from the
    identity.  Repeated vectors are fitted once and returned each time.  Vectors that are null, hold nulls or are not of
    the most frequent length have no rows; nor has a table whose vectors are all equal, as it has no components.
    """
    usable = rows.where(is_finite_vector(vector))
    names = {f"k{i}": column for i, column in enumerate(keep.values())}
    chosen = usable.select(F.transform(vector, lambda c: c.cast("long")).alias("x"), *[c.alias(k) for k, c in names.items()])
    stored = of_usual_length(materialize(chosen, "whitening-input"))
    kept = [StructField(k, stored.schema[n].dataType) for k, n in zip(keep, names, strict=True)]
    schema = StructType([*kept, *StructType.fromDDL(ADDED).fields])
    fitted = fit_whitening(stored, count)
    k = len(fitted.variances) if fitted else 0
    if not k:
        return rows.sparkSession.createDataFrame([], schema)
    error = identity_error(stored, fitted)
    explained = fitted.variances / fitted.total_variance
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"]) if batch.num_rows else np.zeros((0, len(fitted.sums)), np.int64)
            each = np.repeat(np.arange(len(x)), k)
            columns = [
                *[column.take(pa.array(each)) for column in batch.columns[1:]],
                np.tile(np.arange(1, k + 1), len(x)),
                np.full(len(each), fitted.n),
                deviations(x, fitted.n, fitted.sums).take(pa.array(each)),
                fitted.whiten(x).ravel(),
                np.tile(explained, len(x)),
                np.full(len(each), error),
            ]
            arrays = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return stored.mapInArrow(run, schema)
