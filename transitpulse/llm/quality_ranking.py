"""Document quality learnt from preference pairs (Bradley-Terry), with a cut-off by score quantile."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.llm.batches import map_slices, matrix
from transitpulse.llm.storage import stored

#: Labelled rows, on average, that are paired with each other.
GROUP_ROWS = 8192
#: Good documents that each bad one is compared with.
PAIRS_PER_ROW = 8
#: Score at the cut between accepted and rejected documents.
THRESHOLD = 0.3
RIDGE = 1e-3
#: Score quantiles that may become the cut, and the width to which scores are told apart for it.
QUANTILES, CUT_WIDTH = 401, 1e-3

_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'", b"!?", b"|<>{}[]()\\/=+_\"", b"#$%&*@^~`", b"\n",
           bytes(range(128, 256)))


def text_features(text: bytes) -> list[float]:
    """Shape of a UTF-8 text: shares of character groups, word lengths and repetition. An empty text has zeros."""
    size = len(text)
    words = text.split()
    if not words:
        return [0.0] * (2 * len(_GROUPS) + 9)
    shares = [1 - len(text.translate(None, group)) / size for group in _GROUPS]
    lower = text.lower()
    distinct = len(set(lower.split()))
    lines = [line for line in text.split(b"\n") if line]
    n = len(words)
    repeated_next = sum(map(bytes.__eq__, words, words[1:])) / n
    repeated_lines = 1 - len(set(lines)) / max(1, len(lines))
    # Square roots spread out small shares, where most of the difference lies.
    return [*shares, *(s ** 0.5 for s in shares), np.log1p(n), 1 / n, size / n / 10, distinct / n,
            distinct / n ** 0.8, repeated_next, repeated_next ** 0.5, repeated_lines, repeated_lines ** 0.5]


@dataclass(frozen=True)
class QualityModel:
    """Linear score over standardised features; ``cut`` is the score quantile below which documents are rejected."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def strength(self, features: np.ndarray) -> np.ndarray:
        """Bradley-Terry strength: the difference of two is the log odds that the first document is preferred."""
        return standardised(features, self.mean, self.scale) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Strength from 0 to 1, with :data:`THRESHOLD` at the cut."""
        odds = self.strength(features) - self.cut + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(odds, -700, 700)))


def standardised(features: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.clip((features - mean) / scale, -8, 8)


def pair_differences(x: np.ndarray, good: np.ndarray, seed: int = 0) -> np.ndarray:
    """Features of a good document minus those of a bad one, for random pairs in which every row takes part."""
    better, worse = x[good], x[~good]
    if not len(better) or not len(worse):
        return x[:0]
    rng = np.random.default_rng(seed)
    n = max(len(better), len(worse) * PAIRS_PER_ROW)
    return better[rng.permutation(n) % len(better)] - worse[rng.permutation(n) % len(worse)]


def pair_sums(diff: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number of pairs, then slope and curvature of their logistic loss, summed, as one vector."""
    p = 1 / (1 + np.exp(np.clip(diff @ weights, -700, 700)))
    return np.concatenate([[len(diff)], diff.T @ p, ((diff * (p * (1 - p))[:, None]).T @ diff).ravel()])


def best_cut(scores: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The score quantile with the largest share of good documents kept plus bad ones rejected.

    ``good`` and ``bad`` count the documents at each of the ascending ``scores``.
    """
    ranks, ends = np.linspace(0, (good + bad).sum() - 1, QUANTILES), np.cumsum(good + bad)
    lower, upper = (scores[np.searchsorted(ends, whole(ranks), side="right")] for whole in (np.floor, np.ceil))
    cuts = lower + (upper - lower) * (ranks % 1)
    rejected = np.searchsorted(scores, cuts)
    below = lambda counts: np.append(0, np.cumsum(counts))[rejected] / counts.sum()
    agreement = 1 - below(good) + below(bad)
    best = np.flatnonzero(np.isclose(agreement, agreement.max()))
    return float(cuts[best[len(best) // 2]])


def _labelled_groups(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Features and labels of all labelled documents, stored as one row for each group of about :data:`GROUP_ROWS`."""
    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [text_features(t or b"") for t in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "features"])

    def gather(rows: pa.Table) -> pa.Table:
        x, good = matrix(rows["features"]), rows["quality"].to_numpy() == 1
        order = np.lexsort([good, *x.T])  # the same fit in any order of rows
        return pa.table({"part": rows["part"][:1], "features": [x[order].tobytes()], "good": [good[order].tobytes()]})

    parts = max(1, round(labels.count() / GROUP_ROWS))
    # Features come before the join, so that no text is shuffled.
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    rows = (map_slices(texts, "doc_id long, features array<double>", features).join(labels, "doc_id")
            .select(F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"), "features", "quality"))
    return stored(rows.groupBy("part").applyInArrow(gather, "part long, features binary, good binary"), "quality-features")


def _sums(groups: DataFrame, fn: Callable[[np.ndarray, np.ndarray, int], np.ndarray]) -> np.ndarray:
    """Sum of the vectors ``fn(features, good, part)`` over all groups; each task returns one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for part, features, good in zip(*(column.to_pylist() for column in batch.columns)):
                good = np.frombuffer(good, bool)
                total = total + fn(np.frombuffer(features).reshape(len(good), -1), good, part)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["sums"])

    return matrix(groups.mapInArrow(run, "sums array<double>").toArrow()["sums"]).sum(axis=0)


def _cut(groups: DataFrame, model: QualityModel) -> float:
    """The best cut over the scores of all labelled documents, counted by score."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for features, good in zip(batch["features"].to_pylist(), batch["good"].to_pylist()):
                good = np.frombuffer(good, bool)
                steps = np.floor(model.strength(np.frombuffer(features).reshape(len(good), -1)) / CUT_WIDTH).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(steps), pa.array(good.astype(np.int64))], ["step", "good"])

    counts = (groups.mapInArrow(count, "step long, good long").groupBy("step")
              .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")).toArrow().sort_by("step"))
    step, good, bad = (counts[name].to_numpy() for name in ("step", "good", "bad"))
    return best_cut(step * CUT_WIDTH, good, bad)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn quality from all labelled rows of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; other values and
    ids without a document are ignored). Good and bad documents are paired
    within random groups, and the logistic loss on the feature differences of
    all pairs is minimised by Newton's method; each step adds up sums of the
    groups. The cut maximises agreement with the labels over the quantiles of
    all scores. With one class only, all weights are zero and everything is
    accepted (or rejected, if all are bad). Without any labelled document,
    every text is accepted.
    """
    labels = labels.filter("quality in (0, 1)").select(F.col("doc_id").cast("long"), "quality")
    groups = _labelled_groups(docs, labels)
    width = len(text_features(b""))
    weights = np.zeros(width)
    totals = _sums(groups, lambda x, good, _: np.concatenate([[len(x), good.sum()], x.sum(axis=0)]))
    if not len(totals):
        return QualityModel(weights, np.ones(width), weights, -1.0)
    n, n_good, mean = totals[0], totals[1], totals[2:] / totals[0]
    scale = np.sqrt(_sums(groups, lambda x, *_: ((x - mean) ** 2).sum(axis=0)) / n) + 1e-6
    if n_good in (0, n):
        return QualityModel(mean, scale, weights, -1.0 if n_good else 1.0)
    for _ in range(50):
        sums = _sums(groups, lambda x, good, part: pair_sums(pair_differences(standardised(x, mean, scale), good, part), weights))
        pairs = max(1.0, sums[0])
        slope = sums[1:width + 1] / pairs - RIDGE * weights
        curve = sums[width + 1:].reshape(width, width) / pairs + RIDGE * np.eye(width)
        step = np.linalg.solve(curve, slope)
        weights = weights + step * min(1.0, 5 / (np.linalg.norm(step) + 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return QualityModel(mean, scale, weights, _cut(groups, QualityModel(mean, scale, weights, 0.0)))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of a text from 0 to 1, higher for better ones; a null text counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = np.array([text_features(t or b"") for t in texts.to_pylist()]).reshape(len(texts), -1)
        return pa.array(model.score(features) if len(texts) else [], pa.float64())

    return score(text.cast("binary"))
