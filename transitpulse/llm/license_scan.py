"""Licence notices in texts, by ordered signature rules."""

from __future__ import annotations

from dataclasses import replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.llm.batches import map_slices
from transitpulse.llm.license_rules import LEAD_WEIGHT, PHRASES, Rule, build_rules

#: Bytes of a UTF-8 text in normal form: A-Z in lower case, ASCII other than letters and digits as spaces.
NORMAL = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
               for b in range(256))

SCHEMA = ("doc_id long, n_words long, phrases array<struct<start:long,label:string>>, "
          "detections array<struct<start:long,end:long,label:string,weight:double>>")


@lru_cache(maxsize=1)
def _rules() -> dict[bytes, tuple[Rule, ...]]:
    """Rules by keyword."""
    rules = build_rules()
    return {keyword: tuple(r for r in rules if r.keyword == keyword) for keyword in {r.keyword for r in rules}}


def phrase_places(text: bytes) -> list[tuple[int, str]]:
    """Position (in characters of the normal form) and label of every place of every fixed phrase."""
    found = []
    for phrase, label in PHRASES.items():
        whole = b" %b " % phrase.encode()
        at = text.find(whole)
        while at >= 0:
            found.append((at, label))
            at = text.find(whole, at + 1)  # the next phrase may begin with the space that ends this one
    return sorted(found)


def detections(text: bytes) -> list[tuple[int, int, Rule]]:
    """Rule matches in a normal form that no better match contains, by place.

    Only rules whose keyword occurs are tried. A match is dropped if it lies
    inside a longer one, or on the same place as one of higher priority. A rule
    comes with the weight of its match.
    """
    weighed = lambda m, rule: replace(rule, weight=round(rule.weight + LEAD_WEIGHT, 2)) if m.groupdict().get("lead") else rule
    found = [(m.start(), m.end(), weighed(m, rule)) for keyword, rules in _rules().items() if keyword in text
             for rule in rules for m in rule.pattern.finditer(text)]
    kept, reach = [], -1
    for start, end, rule in sorted(found, key=lambda f: (f[0], -f[1], f[2].priority)):
        if end > reach:  # what started earlier or at the same place ends before it
            kept.append((start, end, rule))
            reach = end
    return kept


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of every row, as ``doc_id``, ``n_words``, ``phrases`` and ``detections``.

    ``phrases`` holds each place of each fixed phrase (start and label), and
    ``detections`` the matches of the signature rules (start, end, label,
    weight). Places count words from 0, with the end exclusive. A null text
    counts as empty and has neither. Only ``doc_id`` and ``text`` are read.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = (text or b"").translate(NORMAL).split()
            normal = b" %b " % b" ".join(words)
            spaces = np.flatnonzero(np.frombuffer(normal, np.uint8) == 32)
            place = lambda at: int(np.searchsorted(spaces, at))
            rows.append({"doc_id": doc_id, "n_words": len(words),
                         "phrases": [{"start": place(at), "label": label} for at, label in phrase_places(normal)],
                         "detections": [{"start": place(a) - 1, "end": place(b), "label": r.label, "weight": r.weight}
                                        for a, b, r in detections(normal)]})
        return pa.RecordBatch.from_pylist(rows, schema=arrow)

    arrow = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()),
        ("phrases", pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))),
        ("detections", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()),
                                           ("weight", pa.float64())])))])
    return map_slices(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")), SCHEMA, run)
