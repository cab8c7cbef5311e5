"""Byte-level BPE: texts to token ids with character offsets, and back."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.llm.batches import map_slices
from transitpulse.llm.tokenization import byte_memory, byte_ranks, byte_tokenizer

#: Next to another white-space character, a space may not start the following word.
SPACES_IN_A_ROW = re.compile(r"\s\s")


def _words(text: str) -> list[bytes] | None:
    """The text cut before every space, or None where such cuts could change its tokens."""
    if SPACES_IN_A_ROW.search(text):
        return None
    first, *rest = text.encode().split(b" ")
    return [first, *(b" " + word for word in rest)]


def encode_texts(texts: list[str], ranks: str) -> list[np.ndarray]:
    """Ids of each text by the rank file ``ranks``."""
    memory, cut = byte_memory(ranks), [_words(t) for t in texts]
    memory.rotate()
    whole = iter(byte_tokenizer(ranks).encode_batch_fast([t for t, w in zip(texts, cut) if w is None],
                                                         add_special_tokens=False))
    return [np.frombuffer(memory.ids(words), "<u4") if words is not None else np.array(next(whole).ids, "<u4")
            for words in cut]


def token_starts(text: str, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Index of the character in which each token starts.

    Tokens are byte strings and may start inside a character; such a token
    has the same start as the one before it.
    """
    octets = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((octets & 0xC0) != 0x80) - 1
    ends = np.cumsum(lengths[ids])
    return character[ends - lengths[ids]] if len(ids) else ends


def encode(docs: DataFrame, ranks: str, offsets: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row; with ``offsets`` also ``starts``.

    ``ranks`` is the path of a rank file that all machines can read. Each
    match of the split pattern is encoded by itself, without special tokens.
    Null and empty texts have no ids. ``starts`` are the character positions of
    the tokens, from 0.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        ids = encode_texts(texts, ranks)
        columns = {"doc_id": batch.column(0), "ids": _lists(ids)}
        if offsets:
            known = byte_ranks(ranks)
            lengths = np.zeros(max(known.values()) + 1, np.int64)
            lengths[list(known.values())] = list(map(len, known))
            columns["starts"] = _lists([token_starts(t, i, lengths) for t, i in zip(texts, ids)])
        return pa.RecordBatch.from_pydict(columns)

    return map_slices(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                      "doc_id long, ids array<int>" + ", starts array<int>" * offsets, run)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.array([], "<u4")]).astype(np.int32)))


def decode(tokens: DataFrame, ranks: str) -> DataFrame:
    """``tokens`` (with ``ids``) plus ``decoded``, the bytes of the ids in a row.

    Bytes are joined before anything reads them as text, so characters that
    were split between tokens come back whole. A null list gives null; ids
    that the vocabulary lacks raise an error.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        table = {rank: token for token, rank in byte_ranks(ranks).items()}
        texts = [None if ids is None else b"".join(map(table.__getitem__, ids.tolist() if len(ids) else []))
                 for ids in (row.values.to_numpy(zero_copy_only=False) if row.is_valid else None
                             for row in batch.column("ids"))]
        return batch.append_column("decoded", pa.array(texts, pa.binary()))

    tokens = tokens.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema.fields)
    return map_slices(tokens, f"{fields}, decoded binary", run, rows=2048)
