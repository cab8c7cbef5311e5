"""Embedding rows that can be compared, and centroids fitted on a bounded sample of them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.llm.batches import matrix

#: Vectors that an index is fitted on at most; a hash of the id picks them.
SAMPLE_ROWS = 20_000


def is_finite(vector: str = "embedding") -> Column:
    """True for vectors that are not null and hold finite numbers only."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    return F.coalesce(finite, F.lit(False))


def is_usable(vector: str = "embedding") -> Column:
    """True for vectors that are not null, not zero and hold finite numbers only."""
    return is_finite(vector) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


def sample_matrix(vectors: DataFrame, rows: int) -> np.ndarray:
    """About :data:`SAMPLE_ROWS` of the ``rows`` vectors in ``embedding``, the same ones at every call."""
    share = int(1_000_000 * min(1.0, SAMPLE_ROWS / max(1, rows)))
    drawn = vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share).select("embedding").toArrow()
    sample = matrix(drawn["embedding"])
    return sample[np.lexsort(sample.T)] if len(sample) else sample


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every row of ``a`` to every row of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def centroids(sample: np.ndarray, count: int, balance: float = 0.0, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """``count`` cluster centres by k-means.

    ``balance`` above 0 raises the cost of a cluster with its size over the
    mean size, which moves boundary vectors out of crowded clusters.
    """
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(count, len(sample)), replace=False)].copy()
    burden = np.zeros(len(centres))
    for _ in range(rounds):
        distance = squared_distances(sample, centres)
        own = (distance + burden).argmin(axis=1)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        filled = sizes > 0
        centres[filled] = sums[filled] / sizes[filled, None]
        if balance:
            burden = balance * distance.min(axis=1).mean() * (sizes * len(centres) / len(sample) - 1)
    return centres
