"""Language-model scores from a class-based bigram model (Brown classes).

The probability of a token is that of its class after the class before it,
times that of the word within its class. The number of classes follows the
vocabulary. Exchange clustering starts with the most frequent words, in memory.
Then all frequent words are exchanged in passes over the whole corpus, until the
likelihood stops growing, and each rarer word joins the class that fits its
neighbours best. Only unseen words and those seen once or twice belong to a
class by their shape.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.llm.batches import map_slices, slices
from transitpulse.llm.storage import free_shuffles, stored

#: Words that exchange clustering starts with.
FIRST_WORDS = 800
#: Words seen less often have too few neighbours to choose a class by.
LEAST_SEEN = 3
#: Words whose counts and classes every task holds and passes exchange; those of all others are joined.
HELD_WORDS = 200_000
#: Distinct words that a task counts before it passes its counts on.
COUNTED_AT_ONCE = 250_000
#: Neighbours that a task collects before it counts them.
NEIGHBOURS_AT_ONCE = 4_000_000
ROUNDS = 8
#: Gain in log likelihood for each token below which passes end.
LEAST_GAIN = 0.02
#: Words whose neighbours are summed together, and tasks whose counts are summed at once.
BLOCK_WORDS, FAN_IN = 256, 256
SMOOTHING = 0.5

_LAST = np.array([3 if b >= 128 else 0 if chr(b).isalpha() else 1 if chr(b).isdigit() else 2 for b in range(256)]).tolist()
SHAPES = 32


def shape(word: bytes) -> int:
    """Shape from 0 to 31 by the kind of the last byte, the length and whether the word is plain ASCII."""
    return _LAST[word[-1]] + 4 * min(len(word) // 4, 3) + 16 * (not word.isascii())


def tokens(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text with A-Z in lower case, cut at ASCII white space."""
    return (text or b"").lower().split()


@dataclass(frozen=True)
class ClassModel:
    """Trained counts and probabilities.

    Texts are lines of symbols: one for each held word, then one for each shape
    (all other words), then the end of a text.
    """

    #: Count and class of every training word that is not held.
    counts: DataFrame
    total: int
    distinct: int
    ends: int
    held: list[bytes]
    held_counts: np.ndarray
    #: Class of each symbol; chosen classes come first, then the shapes, then the end of a text.
    classes: np.ndarray
    #: log10 probability of a class (column) after another (row).
    transitions: np.ndarray
    #: Denominator of a word's probability within its class.
    class_mass: np.ndarray

    @property
    def base_mass(self) -> float:
        return self.total + SMOOTHING * (self.distinct + 1)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])
    for batch in slices(batches):
        for text in batch.column(0).to_pylist():
            counts.update(tokens(text))
        if len(counts) >= COUNTED_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], schema=schema)
            counts.clear()
    yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], schema=schema)


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, fixed: np.ndarray, classes: int, rounds: int = ROUNDS) -> np.ndarray:
    """Class of each symbol so that classes predict their successors best.

    ``pairs[a, b]`` counts symbol b after a. Symbols with ``fixed`` of 0 or more
    keep that class (numbered from ``classes`` on); the others move, one at a
    time, to the class that raises the likelihood most, until none moves.
    """
    own = np.where(fixed >= 0, fixed, np.arange(len(fixed)) % classes)
    total = int(own.max()) + 1 if len(own) else 0
    movable = np.flatnonzero(fixed < 0)
    grid = np.zeros((total, total))
    np.add.at(grid, (own[:, None], own[None, :]), pairs)
    for _ in range(rounds):
        moved = 0
        for w in movable:
            after = np.bincount(own, pairs[w], total)
            before = np.bincount(own, pairs[:, w], total)
            itself, old = pairs[w, w], own[w]
            after[old] -= itself
            before[old] -= itself
            grid[old] -= after
            grid[:, old] -= before
            grid[old, old] -= itself
            # Gain of each class k: its row and its column grow by the word's counts.
            rows, columns = grid[:classes], grid[:, :classes].T
            gain = (_entropy(rows + after) - _entropy(rows)).sum(1) + (_entropy(columns + before) - _entropy(columns)).sum(1)
            k = np.arange(classes)
            corner = grid[k, k]
            gain += (_entropy(corner + after[k] + before[k] + itself) - _entropy(corner + after[k])
                     - _entropy(corner + before[k]) + _entropy(corner))
            out, into = grid.sum(1)[:classes], grid.sum(0)[:classes]
            gain -= (_entropy(out + after.sum() + itself) - _entropy(out)) + (_entropy(into + before.sum() + itself) - _entropy(into))
            best = int(gain.argmax())
            moved += best != old
            own[w] = best
            grid[best] += after
            grid[:, best] += before
            grid[best, best] += itself
        if not moved:
            break
    return own


def best_classes(grid: np.ndarray, classes: int, near: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Class below ``classes`` that predicts the neighbours of each of several words best.

    ``grid`` has the successor counts between classes. Row i of ``near`` counts
    the classes after word i, then those before it. A word's own counts are
    taken out of its present class ``own[i]`` before that is compared.
    """
    total = len(grid)
    log = lambda counts: np.log(np.maximum(counts, 0) + SMOOTHING)
    after, before = near[:, :total], near[:, total:]
    seen = after.sum(axis=1)
    gain = near @ np.vstack([log(grid[:classes]).T, log(grid[:, :classes])])
    gain -= seen[:, None] * (log(grid.sum(axis=1)) + log(grid.sum(axis=0)))[:classes]
    inside = np.flatnonzero(own < classes)
    home, after, before, seen = own[inside], after[inside], before[inside], seen[inside]
    gain[inside, home] = ((after * log(grid[home] - after)).sum(axis=1) + (before * log(grid[:, home].T - before)).sum(axis=1)
                          - seen * (log(grid.sum(axis=1)[home] - seen) + log(grid.sum(axis=0)[home] - seen)))
    return gain.argmax(axis=1)


def likelihood(grid: np.ndarray) -> float:
    """Log likelihood of the corpus under ``grid``, less a part that doesn't depend on the classes."""
    return float(_entropy(grid).sum() - _entropy(grid.sum(axis=0)).sum() - _entropy(grid.sum(axis=1)).sum())


def _least_held(counts: DataFrame) -> int:
    """The smallest count at which at most :data:`HELD_WORDS` words are as frequent, from a histogram on a log scale."""
    steps = 16
    histogram = (counts.groupBy(F.floor(F.log2("n") * steps).alias("step"))
                 .agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("least")).collect())
    least, words = 1 << 62, 0
    for step in sorted(histogram, key=lambda h: -h["step"]):
        words += step["words"]
        if words > HELD_WORDS:
            break
        least = step["least"]
    return least


def _lines(docs: DataFrame, held: list[bytes], name: str) -> DataFrame:
    """Every text of ``docs`` as a ``line`` of symbols (see :class:`ClassModel`) of four bytes each, with its end.

    ``others`` lists the distinct words that are not held, and ``picks`` has
    the place in that list for each such word of the line.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {w: k for k, w in enumerate(held)}
        for batch in slices(batches):
            lines, picks, others, ends_at = [], [], [], [0]
            for text in batch.column(1).to_pylist():
                words, rest = tokens(text), {}
                line = np.fromiter(map(number.get, words, repeat(-1)), np.int32, len(words))
                open_ = np.flatnonzero(line < 0)
                own = np.array([rest.setdefault(words[k], len(rest)) for k in open_.tolist()], np.int32)
                shapes = np.array([len(held) + shape(w) for w in rest], np.int32)
                line[open_] = shapes[own]
                lines.append(line.tobytes() + end)
                picks.append(own.tobytes())
                others += rest
                ends_at.append(len(others))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lines, pa.binary()), pa.array(picks, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends_at, pa.int32()), pa.array(others, pa.binary()))],
                ["doc_id", "line", "picks", "others"])

    end = np.int32(len(held) + SHAPES).tobytes()
    return stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
                  .mapInArrow(run, "doc_id long, line binary, picks binary, others array<binary>")
                  .withColumn("row", F.monotonically_increasing_id()), name, codec="zstd")


def _with_classes(lines: DataFrame, counts: DataFrame) -> DataFrame:
    """``lines`` with ``counts`` and ``classes`` of their ``others``: nulls for unseen words, null where there are none."""
    found = (lines.select("row", F.posexplode("others").alias("place", "word")).join(counts, "word", "left")
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "n", "class"))).alias("found")))
    return lines.drop("others").join(found, "row", "left").select(
        "doc_id", "line", "picks", F.col("found.n").alias("counts"), F.col("found.class").alias("classes"))


def _numbers(column: pa.Array) -> np.ndarray:
    """All numbers of four bytes in a column of binaries, one after another."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int32)


def _classes_of(line: np.ndarray, own: np.ndarray, picks: np.ndarray, joined: list[int | None] | None) -> np.ndarray:
    """Class of each symbol of one text, with the classes that the join found for words that are not held."""
    whole = own[line]
    if len(picks):
        found = np.array([-1 if c is None else c for c in joined])[picks]
        places = np.flatnonzero((line >= len(own) - SHAPES - 1) & (line < len(own) - 1))
        whole[places] = np.where(found < 0, whole[places], found)
    return whole


def _successors(lines: DataFrame, own: np.ndarray) -> np.ndarray:
    """How often each class follows each other one (row) in all ``lines``; ``own`` has the class of every symbol.

    Words that are not held have the class of their shape, unless ``lines`` come with joined ``classes``.
    """
    side, joined = int(own[-1]) + 1, "classes" in lines.columns

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid = np.zeros(side * side, np.int64)
        for batch in slices(batches):
            if joined:
                line = np.concatenate([_classes_of(np.frombuffer(line, np.int32), own, np.frombuffer(picks, np.int32), classes)
                                       for line, picks, classes in zip(*(column.to_pylist() for column in batch.columns))])
            else:
                line = own[_numbers(batch.column(0))]
            grid += np.bincount(np.append(own[-1], line[:-1]) * side + line, minlength=len(grid))
        pair = np.flatnonzero(grid)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(grid[pair])], ["pair", "n"])

    found = (lines.select("line", *(["picks", "classes"] if joined else [])).mapInArrow(count, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    grid = np.zeros(side * side)
    grid[found["pair"].to_numpy()] = found["n"].to_numpy()
    return grid.reshape(side, side)


def _exchanged(lines: DataFrame, own: np.ndarray, grid: np.ndarray, classes: int) -> np.ndarray:
    """``own`` after each held word beyond the first has moved to its best class, by its neighbours in all ``lines``.

    Counts travel as one row for each block of words, and those of a bounded
    number of tasks are summed first, so frequent words crowd no task.
    """
    total, held = len(grid), len(own) - SHAPES - 1
    width = BLOCK_WORDS * 2 * total
    schema = "block int, size int, places binary, n binary"

    def row(block: int, places: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        # Steps between places are small numbers, which compress well.
        packed = [pa.compress(part.tobytes(), "zstd", asbytes=True)
                  for part in (np.diff(places, prepend=0).astype(np.int32), n.astype(np.int64))]
        return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([len(n)], pa.int32()),
                                           *(pa.array([part], pa.binary()) for part in packed)], ["block", "size", "places", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[np.ndarray] = []

        def counted() -> Iterator[pa.RecordBatch]:
            key, n = np.unique(np.concatenate([np.zeros(0, np.int64), *keys]), return_counts=True)
            keys.clear()
            cuts = np.searchsorted(key, np.arange(0, held + BLOCK_WORDS, BLOCK_WORDS) * 2 * total)
            for block, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
                if a < b:
                    yield row(block, key[a:b] - block * width, n[a:b])

        for batch in slices(batches):
            symbols = _numbers(batch.column(0))
            line = np.append(own[-1], own[symbols])
            places = np.flatnonzero((symbols >= FIRST_WORDS) & (symbols < held))
            word = symbols[places].astype(np.int64) * 2 * total
            keys += [word + line[places + 2], word + total + line[places]]
            if sum(map(len, keys)) >= NEIGHBOURS_AT_ONCE:
                yield from counted()
        yield from counted()

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        rows = (r for batch in batches for r in zip(*(column.to_pylist() for column in batch.columns)))
        for block, parts in groupby(rows, itemgetter(0)):
            near = np.zeros(width, np.int64)
            for _, size, steps, n in parts:
                places = np.cumsum(np.frombuffer(pa.decompress(steps, 4 * size, "zstd"), np.int32))
                near[places] += np.frombuffer(pa.decompress(n, 8 * size, "zstd"), np.int64)
            yield block, near

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, near in sums(batches):
            places = np.flatnonzero(near)
            yield row(block, places, near[places])

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, near in sums(batches):
            near = near.reshape(BLOCK_WORDS, 2 * total)
            word = np.flatnonzero(near.any(axis=1))
            best = best_classes(grid, classes, near[word].astype(float), own[block * BLOCK_WORDS + word])
            yield pa.RecordBatch.from_arrays([pa.array(block * BLOCK_WORDS + word), pa.array(best)], ["word", "class"])

    parts = lines.select("line").mapInArrow(count, schema).withColumn("task", F.floor(F.spark_partition_id() / FAN_IN))
    parts = parts.repartition("block", "task").sortWithinPartitions("block").drop("task").mapInArrow(add_up, schema)
    moved = parts.repartition("block").sortWithinPartitions("block").mapInArrow(choose, "word long, class long").toArrow()
    own = own.copy()
    own[moved["word"].to_numpy()] = moved["class"].to_numpy()
    return own


def _further_words(lines: DataFrame, own: np.ndarray, grid: np.ndarray, classes: int) -> DataFrame:
    """``word``, ``n`` and ``class`` of every word that is not held, by the classes beside it in all ``lines``."""
    total, held = len(grid), len(own) - SHAPES - 1

    def count_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = {}
        keys: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            key, n = np.unique(np.concatenate([np.zeros(0, np.int64), *keys]), return_counts=True)
            word, slot = np.divmod(key, 2 * total)
            found = pa.array(list(numbers), pa.binary()).take(pa.array(word))
            numbers.clear()
            keys.clear()
            return pa.RecordBatch.from_arrays([found, pa.array(slot, pa.int32()), pa.array(n, pa.int64())], ["word", "slot", "n"])

        for batch in slices(batches):
            symbols, picks = _numbers(batch.column(0)), _numbers(batch.column(1))
            line = np.append(own[-1], own[symbols])
            places = np.flatnonzero((symbols >= held) & (symbols < len(own) - 1))
            # Places in the lists of single texts become places in the list of the whole slice.
            sizes = batch.column(2).value_lengths().to_numpy()
            picked = [len(p) // 4 for p in batch.column(1).to_pylist()]
            word = np.array([numbers.setdefault(w, len(numbers)) for w in batch.column(2).flatten().to_pylist()], np.int64)
            word = word[picks + np.repeat(np.cumsum(sizes) - sizes, picked)] * 2 * total
            keys += [word + line[places + 2], word + total + line[places]]
            if len(numbers) >= COUNTED_AT_ONCE or sum(map(len, keys)) >= NEIGHBOURS_AT_ONCE:
                yield counted()
        yield counted()

    def choose(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes = batch.column(1).value_lengths().to_numpy()
        slots, n = (part.to_numpy() for part in batch.column(1).flatten().flatten())
        seen = np.add.reduceat(np.where(slots < total, n, 0), np.cumsum(sizes) - sizes)
        best = np.array([classes + shape(w) for w in batch.column(0).to_pylist()])
        near = np.zeros((len(sizes), 2 * total))
        near[np.repeat(np.arange(len(sizes)), sizes), slots] = n
        often = np.flatnonzero(seen >= LEAST_SEEN)
        best[often] = best_classes(grid, classes, near[often], best[often])
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(seen, pa.int64()), pa.array(best, pa.int32())],
                                          ["word", "n", "class"])

    # Every word here is rarer than all held ones, and each task sends one sum for each class beside it.
    beside = (lines.select("line", "picks", "others").mapInArrow(count_neighbours, "word binary, slot int, n long")
              .repartition("word").groupBy("word", "slot").agg(F.sum("n").alias("n"))
              .groupBy("word").agg(F.collect_list(F.struct("slot", "n")).alias("beside")))
    return map_slices(beside, "word binary, n long, class int", choose, 500)


def class_count(distinct: int) -> int:
    """Number of classes for a vocabulary: twice its fourth root, 50 for 400,000 words and 350 for a billion."""
    return max(2, round(2 * distinct ** 0.25))


def train(docs: DataFrame, classes: int | None = None) -> ClassModel:
    """Train on the ``text`` of all of ``docs``; null and empty texts count as an end alone.

    Counts and classes cover the words of all texts and stay in tables in the
    checkpoint folder. The driver gets :data:`HELD_WORDS` of the most frequent
    words at most, and grids of successor counts between classes. ``classes``
    is :func:`class_count` of the vocabulary if not given.
    """
    texts = docs.select(F.lit(0).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    counts = stored(texts.select("text").mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")),
                    "word-counts")
    size = counts.agg(F.count(F.lit(1)).alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("total")).first()
    classes = classes or class_count(size["distinct"])
    often = counts.filter(F.col("n") >= LEAST_SEEN)
    top = sorted(often.filter(F.col("n") >= _least_held(often)).toArrow().to_pylist(), key=lambda r: (-r["n"], r["word"]))
    held = [r["word"] for r in top]
    lines = _lines(texts, held, "training-lines")

    shapes = np.array([*map(shape, held), *range(SHAPES + 1)])
    first = min(FIRST_WORDS, len(held))
    symbol = first + shapes
    symbol[:first] = np.arange(first)
    fixed = np.concatenate([np.full(first, -1), classes + np.arange(SHAPES + 1)])
    own = classes + shapes
    own[:first] = exchange_classes(_successors(lines, symbol), fixed, classes)[:first]
    grid = _successors(lines, own)
    while len(held) > first:
        moved = _exchanged(lines, own, grid, classes)
        after = _successors(lines, moved)
        free_shuffles(docs.sparkSession)
        gain = likelihood(after) - likelihood(grid)
        if gain > 0:
            own, grid = moved, after
        if gain <= LEAST_GAIN * grid.sum():
            break

    further = stored(_further_words(lines, own, grid, classes), "word-classes")
    free_shuffles(docs.sparkSession)
    grid = _successors(_with_classes(lines, further), own)
    free_shuffles(docs.sparkSession)
    transitions = np.log10((grid + SMOOTHING) / (grid.sum(axis=1, keepdims=True) + SMOOTHING * len(grid)))
    # Distinct words of each class; a shape also keeps room for one unseen word.
    distinct = np.bincount(own[:len(held)], minlength=len(grid))
    distinct[classes:-1] += 1
    for row in further.groupBy("class").count().collect():
        distinct[row["class"]] += row["count"]
    mass = grid.sum(axis=0) + SMOOTHING * np.maximum(distinct, 1)
    ends = int(grid[:, -1].sum())
    return ClassModel(further, int(size["total"]) + ends, size["distinct"] + (ends > 0), ends, held,
                      np.array([r["n"] for r in top], np.int64), own, transitions, mass)


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score every text of ``docs``; only ``doc_id`` and ``text`` are read.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those
    seen in training), ``base_score`` (log10 probability under smoothed word
    counts alone) and ``score`` (log10 probability under the class model). A
    null or empty text is an end alone. Repeated rows are scored each by itself.
    """
    transitions, class_logs, ends, own = model.transitions, np.log10(model.class_mass), model.ends, model.classes
    base_log, end_log, held_logs = np.log10(model.base_mass), np.log10(model.ends + SMOOTHING), np.log10(model.held_counts + SMOOTHING)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, line, picks, counts, classes in zip(*(column.to_pylist() for column in batch.columns)):
            line, picks = np.frombuffer(line, np.int32), np.frombuffer(picks, np.int32)
            whole = _classes_of(line, own, picks, classes)
            held = line[line < len(held_logs)]
            known, weight = len(held), held_logs[held].sum()
            if len(picks):
                n = np.array([c or 0 for c in counts])[picks]
                known, weight = known + int((n > 0).sum()), weight + np.log10(n + SMOOTHING).sum()
            rows.append((doc_id, len(line), known + (ends > 0), float(weight + end_log - len(line) * base_log),
                         float(weight - class_logs[whole[:-1]].sum() + transitions[np.append(own[-1], whole[:-1]), whole].sum())))
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                          ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    lines = _with_classes(_lines(docs, model.held, "text-lines"), model.counts)
    return map_slices(lines, "doc_id long, n_tokens long, n_known long, base_score double, score double", run)
