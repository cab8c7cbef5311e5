"""Whitening of embeddings: uncorrelated components of variance one, ordered by how much they explain.

The covariance is summed over the cluster; only its numbers reach the driver.
Its eigenvectors are found in single precision and then corrected in double
precision by matrix products alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.llm.batches import slices
from transitpulse.llm.blocks import whole_matrix
from transitpulse.llm.storage import stored

#: Rows that a task turns into doubles at once.
HELD_ROWS = 4096
#: Refinement ends after so many steps at the latest; it doubles the correct digits in each.
MOST_STEPS = 12


def _clusters(values: np.ndarray, close: float) -> Iterator[np.ndarray]:
    """Groups of two or more places whose values lie in a chain of steps of at most ``close``."""
    order = np.argsort(values, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(values[order]) > close) + 1):
        if len(group) > 1:
            yield group


def refine_eigenvectors(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of the symmetric matrix ``a`` from the approximate eigenvectors ``x``.

    Each step measures how far ``x`` is from orthogonal and from diagonalising
    ``a``, and corrects both at once. Eigenvalues too close to tell apart at
    the present error are settled by a small problem of their own: ``a`` on
    the span of their vectors, less their mean, in double precision.
    """
    eye = np.eye(len(a))
    size = np.linalg.norm(a, 2)
    before = np.inf
    for _ in range(MOST_STEPS):
        skew = eye - x.T @ x
        image = x.T @ a @ x
        values = np.diag(image) / (1 - np.diag(skew))
        error = 2 * (np.linalg.norm(image - np.diag(values), 2) + size * np.linalg.norm(skew, 2))
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > error
        change = np.where(apart, (image + values * skew) / np.where(apart, gap, 1), skew / 2)
        x = x + x @ change
        for group in _clusters(values, error):
            basis = np.linalg.qr(x[:, group])[0]
            mean = values[group].mean()
            x[:, group] = basis @ np.linalg.eigh(basis.T @ (a @ basis - mean * basis))[1]
        if error >= before / 2:  # as exact as double precision gets
            break
        before = error
    return np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x), x


def eigenvectors(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues from the largest on, and unit eigenvectors as columns, each with its largest component positive."""
    scale = np.trace(covariance) or 1.0
    values, vectors = refine_eigenvectors(covariance / scale, np.linalg.eigh((covariance / scale).astype(np.float32))[1]
                                          .astype(np.float64))
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order] / np.linalg.norm(vectors[:, order], axis=0)
    return values[order] * scale, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(vectors))])


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``part`` over all rows of the column ``numbers``; ``kind`` is the numbers' type.

    Every task sends one row with its own sum, and Spark adds them up.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(whole_matrix(batch.column(0))).ravel() for batch in slices(batches, HELD_ROWS))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["sums"])

    rows = (vectors.select("numbers").mapInArrow(run, f"sums array<{kind}>").select(F.posexplode("sums").alias("place", "sum"))
            .groupBy("place").agg(F.sum("sum").alias("sum")).collect())
    return np.array([row["sum"] for row in sorted(rows)])


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``rows`` distinct vectors with the exact ``sums`` of their components.

    ``axes`` holds a column for each component, divided by the root of its
    variance. ``explained`` are the components' shares of the total variance,
    and ``identity_error`` is the largest deviation of the whitened vectors'
    covariance from the identity.
    """

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, numbers: np.ndarray) -> np.ndarray:
        """Deviations from the mean. The mean's whole part is taken off exactly, so that large numbers lose nothing."""
        whole = self.sums // self.rows
        return (numbers - whole).astype(np.float64) - (self.sums - whole * self.rows) / self.rows

    def whitened(self, numbers: np.ndarray) -> np.ndarray:
        return self.centred(numbers) @ self.axes

    def deviations(self, numbers: np.ndarray) -> list[int]:
        """Squared distance of each row from the mean, times the square of ``rows``; exact."""
        most = int(np.abs(numbers - self.sums // self.rows).max(initial=0) + 1) * self.rows
        kind = np.int64 if most * most * max(1, numbers.shape[1]) < 1 << 63 else object
        # Both products are large and nearly equal, so the whole part of the mean goes first.
        whole = self.sums // self.rows
        away = (numbers - whole).astype(kind) * self.rows - (self.sums - whole * self.rows).astype(kind)
        return (away * away).sum(axis=1).tolist()


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening:
    """Fit on each distinct vector of ``numbers`` once; all have one length.

    Components without variance have no whitened form and are left out, so
    there may be fewer than asked for.
    """
    distinct = stored(vectors.select("numbers").distinct(), "distinct-vectors")
    rows = distinct.count()
    sums = summed(distinct, lambda x: x.sum(axis=0), "long")
    model = Whitening(rows, sums, np.zeros((len(sums), 0)), np.zeros(0))

    def products(x: np.ndarray) -> np.ndarray:
        y = model.centred(x)
        return y.T @ y

    covariance = summed(distinct, products, "double").reshape(len(sums), -1) / rows
    values, axes = eigenvectors((covariance + covariance.T) / 2)
    total = np.trace(covariance)
    kept = np.flatnonzero(values > total * len(sums) * np.finfo(float).eps)[:components]
    model = Whitening(rows, sums, axes[:, kept] / np.sqrt(values[kept]), values[kept] / (total or 1.0))
    if not len(kept):
        return model

    def whitened_products(x: np.ndarray) -> np.ndarray:
        y = model.whitened(x)
        return y.T @ y

    identity = summed(distinct, whitened_products, "double").reshape(len(kept), -1) / rows
    return Whitening(rows, sums, model.axes, model.explained, float(np.abs(identity - np.eye(len(kept))).max()))


def _transform(vectors: DataFrame, components: int) -> DataFrame:
    model = fit_whitening(vectors, components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, HELD_ROWS):
            numbers = whole_matrix(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(str, model.deviations(numbers)), pa.string()),
                 pa.array(model.whitened(numbers).tolist(), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    return (vectors.select("vec_id", "numbers").mapInArrow(run, "vec_id long, deviation string, whitened array<double>")
            .select("vec_id", F.lit(model.rows).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
                    "whitened", F.lit(model.explained.tolist()).cast("array<double>").alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project vectors of whole numbers on their first ``components`` principal axes, each scaled to variance one.

    Reads ``vec_id`` and ``numbers`` (a list of longs). The fit takes every
    distinct vector once. Returns for each row ``vec_id``, ``n`` (distinct
    vectors), ``deviation`` (sum of the squares of ``n * x - S``, S being the
    sums over the fit; exact), ``whitened`` and ``explained`` (lists, strongest
    component first) and ``identity_error`` (largest entry of the whitened
    fit's covariance minus the identity).

    Null vectors and those with null components are left out. Each length of
    vectors is fitted on its own. Repeated rows each give a row, null ids
    included. Components without variance are missing from the lists: one
    distinct vector gives empty lists, an empty table gives no rows. The
    driver holds a square matrix of the vectors' length.
    """
    usable = vectors.filter(F.coalesce(F.forall("numbers", lambda x: x.isNotNull()), F.lit(False)))
    sizes = [row["size"] for row in usable.select(F.size("numbers").alias("size")).distinct().orderBy("size").collect()]
    parts = [_transform(usable.filter(F.size("numbers") == size), components) for size in sizes if size]
    if parts:
        return reduce(DataFrame.unionByName, parts)
    return vectors.sparkSession.createDataFrame([], "vec_id long, n long, deviation decimal(38,0), whitened array<double>, "
                                                    "explained array<double>, identity_error double")
