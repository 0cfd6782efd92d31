"""Whitening: vectors as uncorrelated coordinates of unit variance along their strongest directions.

The directions are the right singular vectors of the centred vectors X, found
by Golub-Kahan-Lanczos bidiagonalisation. Each step is one pass over the
vectors, in which every task multiplies its own rows: u = Xv, then X'u. Only
sums of one vector's length leave a task. A left vector u is as long as the
table, so it is never stored: u = Xw for a short w, and since X'u is known for
all earlier ones, their part is taken out of w before the pass. The right
vectors are reorthogonalised in full as well.

Entries count in steps of 1/256, as whole numbers, so that sums and squared
deviations are exact. The directions are fitted to each distinct vector once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.workspace import drop_stage, write_stage

STEPS = 256
COMPONENTS = 4
# Parts of the whole below this count as rounding errors.
NOTHING = 1e-12
# A direction is final when it misses at most this part of the strongest one.
SETTLED = 1e-15
INTEGER = pa.decimal128(38, 0)


@dataclass
class Whitening:
    """Directions (columns, strongest first) with the variance of the fitted vectors along them."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Coordinates of each row of x; NaN along a direction without variance."""
        spread = np.where(self.variances > 0, np.sqrt(self.variances), np.nan)
        return (x - self.mean) @ self.directions / spread

    def deviation(self, x: np.ndarray) -> list[int]:
        """The exact sum of (n * entry - sum of all entries there) squared, for each row of x."""
        largest = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0)
        # Python's own integers where 64 bits could overflow.
        whole = x if len(self.sums) * largest**2 < 1 << 63 else x.astype(object)
        return ((whole * self.n - np.array(self.sums, dtype=whole.dtype)) ** 2).sum(axis=1).tolist()


def in_steps(vector: Column) -> Column:
    """A vector's entries in whole steps.

    NULL for a NULL vector and one with a NULL, infinite or NaN entry, or an
    entry of 2**55 or more, whose steps no 64-bit number holds.
    """
    sound = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float(1 << 55), F.lit(False)))
    return F.when(sound, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sum_over(vectors: DataFrame, length: int, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> tuple:
    """The sum of what `measure` gives for the vectors of each batch."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_matrix(batch.column("x"))) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            values = pa.array(total.tolist(), pa.float64() if kind == "double" else INTEGER)
            yield pa.record_batch({"sums": pa.ListArray.from_arrays([0, length], values)})

    parts = vectors.mapInArrow(add, f"sums array<{kind}>")
    return parts.agg(*(F.sum(F.col("sums")[i]) for i in range(length))).first()


def _orthogonal(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """v without its part in the basis; the second time removes what rounding left."""
    for _ in range(2):
        v = v - basis @ (basis.T @ v)
    return v


def _strongest(vectors: DataFrame, mean: np.ndarray, energy: float, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors of the centred vectors (as columns) and their singular values."""
    size = len(mean)
    scale = np.sqrt(energy)
    rng = np.random.default_rng(1)
    right, left, back, b = (np.zeros((size, size)) for _ in range(4))
    v = rng.normal(size=size)
    v /= np.linalg.norm(v)
    for k in range(size):
        right[:, k] = v
        w, alpha = v, 0.0
        for _ in range(2):
            w = w - left @ (back.T @ w)

            def multiply(x: np.ndarray, w: np.ndarray = w) -> np.ndarray:
                centred = x - mean
                u = centred @ w
                return np.append(centred.T @ u, u @ u)

            *product, squared = _sum_over(vectors, size + 1, multiply)
            alpha, product = np.sqrt(squared), np.array(product)
            # Once more if little was left, which then holds more rounding errors of the earlier ones.
            if alpha <= NOTHING * scale or np.abs(back.T @ w).max() <= NOTHING * alpha:
                break
        if alpha > NOTHING * scale:
            left[:, k], back[:, k], b[k, k] = w / alpha, product / alpha, alpha
        p, values, q = np.linalg.svd(b[: k + 1, : k + 1])
        v = _orthogonal(back[:, k], right)
        beta = np.linalg.norm(v)
        if beta <= NOTHING * scale:
            # Nothing leads on from here: start anew in a direction not seen yet.
            beta, v = 0.0, _orthogonal(rng.normal(size=size), right)
        if k + 1 == size:
            break
        # What the steps so far did not cover bounds every direction still unseen.
        unseen = max(energy - (b**2).sum(), 0.0)
        final = (beta * np.abs(p[-1, :wanted]) <= SETTLED * values[0]).all()
        if k >= wanted and final and values[wanted - 1] ** 2 >= values[wanted] ** 2 + unseen:
            break
        b[k, k + 1] = beta
        v /= np.linalg.norm(v)
    return right[:, : k + 1] @ q[:wanted].T, values[:wanted]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The strongest directions of vectors in whole steps (column x), repeats counted once.

    Vectors of another length than most distinct ones are left out.
    """
    distinct, folder = write_stage(vectors.select("x").where("x IS NOT NULL").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    size, n = most or (0, 0)
    components = min(components, size)
    model = Whitening(n, [0] * size, np.zeros((size, components)), np.zeros(components), 0.0, 0.0)
    if components:
        fitted = distinct.where(F.size("x") == size)

        def add(x: np.ndarray) -> np.ndarray:
            safe = int(np.abs(x).max()) * len(x) < 1 << 63
            return x.sum(axis=0, dtype=None if safe else object).astype(object)

        model.sums = [int(s) for s in _sum_over(fitted, size, add, "decimal(38,0)")]
        mean = model.mean
        energy = _sum_over(fitted, 1, lambda x: np.array([((x - mean) ** 2).sum()]))[0]
        model.directions, values = _strongest(fitted, mean, energy, components)
        model.variances, model.total_variance = values**2 / n, energy / n
        model.variances[values <= NOTHING * np.sqrt(energy)] = 0
        used = int((model.variances > 0).sum())

        def moments(x: np.ndarray) -> np.ndarray:
            z = model.whiten(x)[:, :used]
            return np.append(z.sum(axis=0), z.T @ z)

        if used:
            found = np.array(_sum_over(fitted, used + used * used, moments)) / n
            centre, products = found[:used], found[used:].reshape(used, used)
            model.identity_error = float(np.abs(products - np.outer(centre, centre) - np.eye(used)).max())
    drop_stage(vectors.sparkSession, folder)
    return model


def whiten_vectors(
    vectors: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = COMPONENTS
) -> tuple[DataFrame, Whitening]:
    """Each vector's whitened coordinates, with the directions that give them.

    Columns: key, deviation decimal(38,0) (see `Whitening.deviation`) and
    whitened array<double>, one entry for each direction and NULL where the
    fitted vectors do not vary. Vectors that `in_steps` gives as NULL and
    those of another length than most are left out; rows with a NULL or
    repeated key stay. An empty table gives an empty one.
    """
    stepped = vectors.select(F.col(key).alias("id"), in_steps(F.col(column)).alias("x"))
    model = fit_whitening(stepped, components)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x")) if batch.num_rows else np.zeros((0, len(model.sums)), dtype=np.int64)
            z = model.whiten(x)
            places = pa.array(np.arange(len(z) + 1, dtype=np.int32) * z.shape[1])
            entries = pa.array(z.ravel(), mask=np.isnan(z.ravel()))
            yield pa.record_batch({
                "id": batch.column("id"), "deviation": pa.array(model.deviation(x), INTEGER),
                "whitened": pa.ListArray.from_arrays(places, entries),
            })

    kind = stepped.schema["id"].dataType.simpleString()
    sound = stepped.where((F.size("x") == len(model.sums)) & F.col("x").isNotNull() & (F.size("x") > 0))
    whitened = sound.mapInArrow(whiten, f"id {kind}, deviation decimal(38,0), whitened array<double>")
    return whitened.withColumnRenamed("id", key), model
