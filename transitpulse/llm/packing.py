"""Packing documents into training sequences of fixed length, by best-fit decreasing."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.llm.batches import map_slices
from transitpulse.llm.tokenization import word_memory
from transitpulse.session import ensure_checkpoint_dir

#: Pieces that one task packs on average. Each group leaves at most a few windows part-filled.
GROUP_PIECES = 20_000


class OpenWindows:
    """Open windows by remaining room, with a segment tree that finds the tightest one for a piece.

    Leaf r of the tree tells whether some window has room r; an inner node
    tells it for its leaves.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << (capacity + 1).bit_length()
        self.tree = bytearray(2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        node = self.leaves + room
        while node and not self.tree[node]:
            self.tree[node] = 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return a window with the least room that holds ``size``, and its room; None if none does."""
        node = self.leaves + size
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        window = self.windows[room].pop()
        if not self.windows[room]:
            self.tree[node] = 0
            while node > 1 and not self.tree[node ^ 1]:
                node >>= 1
                self.tree[node] = 0
        return window, room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece; no length may exceed ``capacity``."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    is_open, opened = OpenWindows(capacity), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        found, room = is_open.take(size) or (opened, capacity)
        opened += room == capacity
        window[piece], offset[piece] = found, capacity - room
        if room > size:
            is_open.add(found, room - size)
    return window, offset


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2, tokens: bool = True) -> DataFrame:
    """Cut every document's ids, ``end_id`` appended, into full windows and a rest.

    ``tokenizer`` is the path of a JSON tokenizer that drops white space and
    that all machines can read. Returns ``doc_id``, ``start``, ``length``,
    ``doc_tokens`` and ``ids_crc32`` (checksum of the piece's ids as
    little-endian 32-bit numbers), and the ids themselves as ``ids`` unless
    ``tokens`` is false. A null or empty text is the end id alone.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        memory, texts = word_memory(tokenizer), [(t or b"").split() for t in batch.column(1).to_pylist()]
        memory.rotate()
        end, rows = np.array([end_id], "<u4").tobytes(), []
        for doc_id, words in zip(batch.column(0).to_pylist(), texts):
            ids = memory.ids(words) + end
            for start in range(0, len(ids), 4 * capacity):
                piece = ids[start:start + 4 * capacity]
                row = (doc_id, start // 4, len(piece) // 4, len(ids) // 4, zlib.crc32(piece))
                rows.append((*row, np.frombuffer(piece, "<i4")) if tokens else row)
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)

    names = ["doc_id", "start", "length", "doc_tokens", "ids_crc32", *["ids"] * tokens]
    return map_slices(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")),
                      ", ".join(f"{n} {'array<int>' if n == 'ids' else 'long'}" for n in names), run)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` (with ``doc_id``, ``start`` and ``length``) plus ``sequence_id`` and ``offset``.

    The pieces of a sequence lie one after another from offset 0 and fill it
    to at most ``capacity``. Full pieces are sequences of their own, with odd
    numbers, and need no packing. The rest
    is dealt into groups by a hash, each packed by best-fit decreasing; the
    number of groups follows the number of pieces. ``pieces`` is read twice
    and should be a stored table. Repeated documents are packed as often as
    they occur; pieces without a ``doc_id`` are packed like any other.
    """
    names = pieces.columns
    groups = max(1, round(pieces.filter(F.col("length") < capacity).count() / GROUP_PIECES))
    full, rest = F.col("length") >= capacity, F.col("length") < capacity
    alone = pieces.filter(full).select("*", (2 * F.monotonically_increasing_id() + 1).alias("sequence_id"),
                                       F.lit(0).cast("long").alias("offset"))
    dealt = pieces.filter(rest).withColumn("group__", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))

    def run(table: pa.Table) -> pa.Table:
        group = table["group__"][0].as_py()
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])  # the same result in any order of rows
        window, offset = best_fit(table["length"].to_numpy(), capacity)
        return (table.select(names).append_column("sequence_id", pa.array(2 * (window * groups + group)))
                .append_column("offset", pa.array(offset)))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return alone.unionByName(dealt.groupBy("group__").applyInArrow(run, f"{fields}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2, tokens: bool = True) -> DataFrame:
    """Tokenize, cut and pack ``docs``: the columns of :func:`token_pieces` and :func:`pack`."""
    ensure_checkpoint_dir(docs.sparkSession)
    return pack(token_pieces(docs, tokenizer, capacity, end_id, tokens).checkpoint(), capacity)
