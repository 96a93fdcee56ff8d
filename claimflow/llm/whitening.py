"""Principal components of vectors by Golub-Kahan-Lanczos bidiagonalisation, and vectors whitened by them.

With X for the centred rows, each step takes two passes over them: one for the length of Xv, made
orthogonal to the earlier left vectors, and one for the next right vector Xᵀu.  The left vectors are
as long as the table, so none is stored: each is X times a short vector, and tasks work it out from
their own rows again.  A pass brings the driver some sums per dimension and step, however many rows
there are.  What is left is the singular value decomposition of a small matrix.

A step may find that no direction is left to go on with, and some directions can be hidden from one
starting vector, as where two components deviate equally.  So the search goes on from a new random
direction until that changes nothing more.

Entries count in whole 256ths.  Sums of whole numbers are exact, however the rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.byte_text import bound_batches
from claimflow.session import stored

COMPONENTS = 4
STEPS_PER_UNIT = 256
#: Deviations this small next to the largest are rounding.
NOTHING = 1e-12
LONG_MAX = 2**63 - 1


@dataclass
class Whitening:
    """``n`` distinct vectors with ``sums`` per dimension, their total variance, and a row of ``axes``
    and a variance for each component.  ``identity_error`` is the largest entry by which the covariance
    of the whitened vectors differs from the identity."""

    n: int
    sums: list[int]
    total: float
    axes: np.ndarray
    variances: np.ndarray
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.axes.T / np.sqrt(self.variances)

    def distances(self, x: np.ndarray) -> list[int | None]:
        """Sums of squares of n times each vector less the sums; none if beyond 64 bits."""
        largest = self.n * max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) + max(map(abs, self.sums))
        exact = largest**2 * len(self.sums) <= LONG_MAX
        apart = x.astype(np.int64 if exact else object) * self.n - np.array(self.sums, dtype=np.int64 if exact else object)
        return [int(d) if d <= LONG_MAX else None for d in (apart * apart).sum(axis=1)]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key`` and ``x``, the entries in whole 256ths, rounded down, of vectors without null or non-finite
    entries that have the commonest length (the shortest of these)."""
    finite = ~F.exists(vector, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == F.lit(float("inf"))))
    rows = vectors.filter(F.col(vector).isNotNull() & finite & (F.size(vector) > 0))
    width = rows.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), "width").head()
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT))
    return rows.filter(F.size(vector) == (width["width"] if width else 0)).select(F.col(key).alias("key"), x.alias("x"))


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], whole: bool = False) -> np.ndarray:
    """The sum of what ``part`` makes of every batch of vectors."""
    kind = "long" if whole else "double"

    def add(batches):
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(_matrix(batch.column("x")))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "value"])

    sums = rows.select("x").mapInArrow(add, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    return sums.column("value").to_numpy()[np.argsort(sums.column("at").to_numpy())]


def _orthogonal(vector: np.ndarray, to: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - to.T @ (to @ vector)
    return vector


def _bidiagonalise(rows: DataFrame, mean: np.ndarray, count: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The right singular vectors (as rows) and values of the centred rows, the largest ``components``."""
    width, draw = len(mean), np.random.default_rng(1)
    right, left, back = np.zeros((0, width)), np.zeros((0, width)), np.zeros((0, width))
    small = np.zeros((0, 0))
    settled, v = None, None
    while True:
        if v is None:
            v = _orthogonal(draw.standard_normal(width), right)
            v = _orthogonal(v / np.linalg.norm(v), right)
            v /= np.linalg.norm(v)
        right = np.vstack([right, v])
        # Xv less its part along the left vectors u, as X times a short vector; u·Xv is v·Xᵀu.
        along = back @ v
        w = v - along @ left

        def length(x: np.ndarray, w=w, left=left) -> np.ndarray:
            x = x - mean
            u = x @ w
            return np.append(u @ (x @ left.T), u @ u)

        *rest, square = _summed(rows, length)
        rest = np.array(rest)
        k = len(right)
        largest = np.linalg.norm(small, 2) if k > 1 else 0.0
        alpha = np.sqrt(max(0.0, square - rest @ rest))
        small = np.pad(small, ((0, 1), (0, 1)))
        small[: k - 1, -1] = along + rest
        if alpha > NOTHING * largest:
            small[-1, -1] = alpha
            w = (w - rest @ left) / alpha
            u = _summed(rows, lambda x, w=w: (x - mean).T @ ((x - mean) @ w))
        else:
            w, u = np.zeros(width), np.zeros(width)
        left, back = np.vstack([left, w]), np.vstack([back, u])
        v = _orthogonal(u, right)
        beta = np.linalg.norm(v)
        p, values, q = np.linalg.svd(small)
        if k == width or values[0] == 0:
            break
        if beta * np.abs(p[-1, :components]).max() <= 1e-15 * values[0] and k >= min(components, width, count - 1):
            if settled is not None and np.allclose(values[:components], settled, rtol=1e-13, atol=0):
                break
            settled, v = values[:components].copy(), None
        else:
            v = v / beta if beta > NOTHING * values[0] else None
    return (q @ right)[:components], values[:components]


def learn_whitening(usable: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The components of the distinct vectors of ``usable_vectors``, those that deviate most first; none
    without vectors.  There are fewer than asked for if the vectors vary in fewer directions."""
    bound_batches(usable.sparkSession)
    rows = stored(usable.select("x").distinct(), "vectors")
    # Sums of the upper and lower halves of each entry stay within 64 bits.
    halves = _summed(rows, lambda x: np.concatenate([(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0), [len(x)]]), whole=True)
    if not len(halves):
        return None
    width, n = len(halves) // 2, int(halves[-1])
    sums = [(int(a) << 32) + int(b) for a, b in zip(halves[:width], halves[width:-1])]
    found = Whitening(n, sums, 0.0, np.zeros((0, width)), np.zeros(0))
    mean = found.mean
    found.total = float(_summed(rows, lambda x: np.array([((x - mean) ** 2).sum()]))[0]) / n
    if found.total == 0:
        return found
    axes, values = _bidiagonalise(rows, mean, n, components)
    real = values > NOTHING * values[0]
    found.axes, found.variances = axes[real], values[real] ** 2 / n
    size = len(found.axes)

    def moments(x: np.ndarray) -> np.ndarray:
        y = found.whitened(x)
        return np.concatenate([(y.T @ y).ravel(), y.sum(axis=0)])

    sums_of = _summed(rows, moments) / n
    covariance = sums_of[: size * size].reshape(size, size) - np.outer(sums_of[size * size :], sums_of[size * size :])
    found.identity_error = float(np.abs(covariance - np.eye(size)).max())
    return found


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """A row per usable vector and component, numbered from 1: ``key``, ``n``, ``deviation`` (the squared
    distance of n times the vector from the sum of all), ``whitened`` (its place along the component, in
    standard deviations), ``explained`` (the component's share of all variance) and ``identity_error``.

    Repeated vectors count once for the components, and every row is returned, also with a repeated key
    or none.  Vectors that are null or hold null or non-finite entries, or are not as long as most, are
    left out.  Vectors that are all alike have no components, so no rows.  A deviation beyond 64 bits is
    null.
    """
    usable = usable_vectors(vectors, key, vector)
    model = learn_whitening(usable, components)
    number = usable.schema["key"].dataType.simpleString()
    size = len(model.axes) if model else 0

    def place(batches):
        for batch in batches:
            if not size or not len(batch):
                continue
            x = _matrix(batch.column("x"))
            each = lambda values, kind: pa.array(np.tile(values, len(x)), kind)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").take(pa.array(np.repeat(np.arange(len(x)), size))),
                    each(np.arange(1, size + 1), pa.int32()),
                    each([model.n], pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), size))),
                    pa.array([d for d in model.distances(x) for _ in range(size)], pa.int64()),
                    pa.array(model.whitened(x).ravel()),
                    each(model.variances / model.total, pa.float64()),
                    pa.array(np.full(len(x) * size, model.identity_error)),
                ],
                ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    schema = f"key {number}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return usable.mapInArrow(place, schema).withColumnRenamed("key", key)
