"""Chat conversations as training windows: a token budget, repeated context, and a loss mask.

A formatted turn is ``<|turn|>role<|text|>text<|end|>``. Control strings
inside roles and texts get a backslash after their first character, so no text
can end a turn or start one, and :func:`unescape` gives the original back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitpulse.llm.batches import slices

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Tails that make a control string after ``<`` or ``[``: this template's and those of common chat models.
CONTROL_TAIL = r"(?=\||/?s>|/?INST\])"
ESCAPE = r"([<\[])(\\*)" + CONTROL_TAIL
UNESCAPE = re.compile(r"([<\[])\\(\\*)" + CONTROL_TAIL)
#: Tokens that the marks of one turn take.
MARK_TOKENS = 6


def unescape(text: str) -> str:
    """The text before escaping."""
    return UNESCAPE.sub(r"\1\2", text)


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPE, r"$1\\$2")


def estimated_tokens(text: Column) -> Column:
    """About one token for four bytes."""
    return F.ceil(F.octet_length(text) / 4)


def format_windows(turns: DataFrame, budget: int = 2048, history_turns: int = 2, tokens: Column | None = None) -> DataFrame:
    """Cut conversations into windows of whole turns and format them.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and
    texts count as empty, and turns are ordered by ``turn`` (null first), then
    role and text. ``tokens`` gives the tokens of a turn's text.

    A conversation that fits the budget is one window. Longer ones are cut by
    running sums of tokens: new turns take half of the budget, and a turn
    longer than a sixth of it has a window to itself. So a window depends on
    sums alone, not on the window before it. Windows after the first start
    with the conversation's system turn, if it opens with one, and up to
    ``history_turns`` turns before the window that fit a sixth of the budget.
    Only a turn longer than a sixth of the budget can make a window larger
    than ``budget``.

    Returns ``conv_id``, ``window`` (grows along the conversation),
    ``formatted``, ``repeated`` (turns at the start that an earlier window has,
    too) and ``loss`` (array of start and end in characters: the texts of the
    assistant's new turns).
    """
    unit = budget // 6
    text = F.coalesce(F.col("text"), F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sized = (turns.select("conv_id", F.col("turn"), F.coalesce(F.col("role"), F.lit("")).alias("role"), text.alias("text"),
                          ((estimated_tokens(text) if tokens is None else tokens) + MARK_TOKENS).cast("long").alias("n"))
             .withColumn("long", (F.col("n") > unit).cast("long")))
    summed = sized.select(
        "*", F.row_number().over(order).alias("place"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("at"),
        # Odd inside a long turn, even between long turns.
        (2 * F.sum("long").over(so_far) - F.col("long")).alias("stretch"),
        F.first(F.when(F.col("role") == "system", F.struct("role", "text"))).over(so_far).alias("system"),
        (F.sum("n").over(Window.partitionBy("conv_id")) <= budget).alias("fits"))
    cell = lambda stretch, number: F.struct(stretch.cast("long").alias("stretch"), number.cast("long").alias("cell"))
    keyed = summed.withColumn("window", F.when(F.col("fits"), cell(F.lit(0), F.lit(0))).otherwise(
        cell(F.col("stretch"), F.floor(F.col("at") / (3 * unit)))))
    # A turn is history for a window that starts within the next few turns.
    ahead = [(F.lead("window", k).over(order), F.lead("at", k).over(order),
              F.lead("window", k - 1).over(order) if k > 1 else F.col("window")) for k in range(1, history_turns + 1)]
    later = F.array_compact(F.array(*[F.when((start != last) & (at - F.col("at") <= unit), start)
                                      for start, at, last in ahead]).cast("array<struct<stretch:bigint,cell:bigint>>"))
    placed = keyed.select("conv_id", "place", "role", "text", "window", later.alias("later"),
                          F.when((F.lag("window").over(order) != F.col("window")), F.col("system")).alias("system"))
    shown = F.concat(
        F.array(F.struct(F.col("window"), F.col("place"), F.lit(False).alias("again"), F.col("role"), F.col("text"))),
        F.transform("later", lambda w: F.struct(w.alias("window"), F.col("place"), F.lit(True).alias("again"),
                                                F.col("role"), F.col("text"))),
        F.when(F.col("system").isNotNull(), F.array(F.struct(
            F.col("window"), F.lit(1).alias("place"), F.lit(True).alias("again"), F.col("system.role"), F.col("system.text"))))
        .otherwise(F.array()))
    gathered = (placed.select("conv_id", F.explode(shown).alias("t")).select("conv_id", "t.*")
                .groupBy("conv_id", "window")
                # The system turn may be history as well; a set keeps it once.
                .agg(F.array_sort(F.collect_set(F.struct("place", "again", "role", "text"))).alias("turns")))
    head = lambda t: F.concat(F.lit(TURN), _escaped(t["role"]), F.lit(TEXT))
    walked = F.aggregate(
        "turns", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss")),
        lambda s, t: F.struct(
            (s["at"] + F.length(head(t)) + F.length(_escaped(t["text"])) + len(END)).alias("at"),
            F.when(~t["again"] & (t["role"] == "assistant"), F.concat(s["loss"], F.array(F.struct(
                (s["at"] + F.length(head(t))).alias("start"),
                (s["at"] + F.length(head(t)) + F.length(_escaped(t["text"]))).alias("end")))))
            .otherwise(s["loss"]).alias("loss")),
        lambda s: s["loss"])
    return gathered.select(
        "conv_id", "window",
        F.array_join(F.transform("turns", lambda t: F.concat(head(t), _escaped(t["text"]), F.lit(END))), "").alias("formatted"),
        F.size(F.filter("turns", lambda t: t["again"])).alias("repeated"), walked.alias("loss"))


def read_window(formatted: str, repeated: int) -> list[tuple[str, str]]:
    """Role and text of the new turns of a formatted window."""
    turns = [turn.removesuffix(END).split(TEXT) for turn in formatted.split(TURN)[1:]]
    return [(unescape(role), unescape(text)) for role, text in turns[repeated:]]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What a reader gets back from formatted windows, one row per conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed,
    text, line feed for every turn once), ``loss_chars`` and ``loss_sha256``
    (characters under the loss mask, unescaped, in a row) and
    ``formatted_chars`` (length of all windows). A digest needs a conversation's
    windows in order, so they pass through one task, which holds one window at
    a time.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in slices(batches):
            rows = []
            for w in batch.to_pylist():
                if state is None or w["conv_id"] != now:
                    if state:
                        rows.append(closed(now, state))
                    now, state = w["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_window(w["formatted"], w["repeated"]):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                for span in w["loss"]:
                    text = unescape(w["formatted"][span["start"]:span["end"]])
                    state[2] += len(text)
                    state[3].update(text.encode())
                state[4] += len(w["formatted"])
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
        if state:
            yield pa.RecordBatch.from_pylist([closed(now, state)], schema=schema)

    def closed(conv_id: int, state: list) -> dict:
        return dict(zip(names, [conv_id, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]))

    text = ("turns_sha256", "loss_sha256")
    schema = pa.schema([(n, pa.string() if n in text else pa.int64()) for n in names])
    ordered = (windows.select(F.col("conv_id").cast("long"), "window", "formatted", "repeated", "loss")
               .repartition("conv_id").sortWithinPartitions("conv_id", "window").drop("window"))
    return ordered.mapInArrow(run, ", ".join(f"{n} {'string' if n in text else 'long'}" for n in names))
