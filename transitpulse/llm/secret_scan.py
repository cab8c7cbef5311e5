"""Secrets in texts: known shapes by pattern, and random-looking strings by sliding-window entropy.

Everything here is a Spark SQL expression over one row, so a scan is one pass
without shuffles or Python on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of patterns, in the order in which spans with one start are listed.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
ASSIGNED_CHARS, ACCESS_CHARS, HEX_CHARS = 6, 20, 24

#: Strings that may be secrets by their looks alone; each holds a letter and a digit.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: What may join the parts of a candidate, as in paths and names.
JOINT = r"[+/_=-]"
#: Parts of candidates that look random but are public: a documented sample key, checksums, identifiers, and pieces
#: between joints that hold a placeholder or a counting sequence.
ALLOWED = (r"(?i:(?<![A-Za-z0-9])(?:[A-Za-z0-9+/]{30}EXAMPLEKEY"
           r"|sha(?:1-[A-Za-z0-9+/_-]{27}|256-[A-Za-z0-9+/_-]{43}|512-[A-Za-z0-9+/_-]{86})={0,2}"
           r"|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}(?![A-Za-z0-9])"
           r"|[A-Za-z0-9]*(?:example|sample|placeholder|change_?me|dummy|redacted|x{6}|0{8}|12345678|abcdefgh)[A-Za-z0-9]*))")
LONG_ACCESS, LONG_HEX = f"AKIA[A-Z0-9]{{{ACCESS_CHARS - 4},}}", f"[0-9a-f]{{{HEX_CHARS},}}"
#: What is cut out of a candidate, with a joint at either end.
KNOWN_PARTS = f"{JOINT}?(?:{ALLOWED}|{LONG_HEX}|{LONG_ACCESS}){JOINT}?"
#: Takes the place of assigned secrets while candidates are looked for; no candidate holds it.
COVER = "\x01"
WINDOW = 20
#: Character classes from narrow to wide: name, pattern for the whole string, least entropy in bits a character.
CLASSES = (("hex", r"^[0-9a-fA-F]+$", 3.0), ("alphanumeric", r"^[0-9A-Za-z]+$", 3.6), ("base64", r"", 3.8))
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
KINDS = ("assign", "access", "hex", "entropy")
REDACTED = "[REDACTED]"

_SPAN = "struct<start:int,rank:int,end:int,value:string>"
_SPANS = f"array<{_SPAN}>"
#: Parts of a text that are placed one after another; a growing list is copied at each step, so it must stay short.
CHUNK = 128


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _placed(parts: Column, span: Callable[[Column, Column], Column], start: Column) -> Column:
    """``span(place, part)`` for consecutive ``parts`` of a text (see :func:`_cut`) from ``start`` on.

    Chunks of parts are measured first and then placed each for itself, so the
    time follows the number of parts.
    """
    length = lambda x: F.length(x["between"]) + F.coalesce(F.length(x["found"]), F.lit(0))
    chunks = lambda p: F.transform(F.sequence(F.lit(0), F.size(p) - 1, F.lit(CHUNK)), lambda k: F.slice(p, k + 1, CHUNK))

    def walk(items: Column, at: Column, size: Callable[[Column], Column], found: Callable[[Column, Column], Column], kind: str) -> Column:
        return F.aggregate(items, F.struct(at.alias("at"), F.array().cast(f"array<{kind}>").alias("found")), lambda s, x: F.struct(
            (s["at"] + size(x)).alias("at"), F.concat(s["found"], F.array(found(s["at"], x))).alias("found")), lambda s: s["found"])

    def place(cut: Column) -> Column:
        sizes = F.transform(cut, lambda chunk: F.aggregate(chunk, F.lit(0), lambda s, x: s + length(x)))
        starts = walk(sizes, start, lambda n: n, lambda at, _: at, "int")
        return F.flatten(F.zip_with(cut, starts, lambda chunk, at: walk(chunk, at, length, span, _SPAN)))

    return _bound(_bound(parts, chunks), place)


def _span(start: Column, rank: int, value: Column) -> Column:
    return F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(value)).alias("end"), value.alias("value"))


def _cut(text: Column, pattern: str, found: Column) -> Column:
    """What lies before each match of ``pattern`` and the match, then the rest with a null; ``found`` holds the matches."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("between"), found.alias("found"))


def _spans(text: Column, pattern: str, found: Column, rank: int) -> Column:
    """Every match of ``pattern`` with its place; ``found`` holds the matches."""
    placed = _placed(_cut(text, pattern, found), lambda at, x: F.when(
        x["found"].isNotNull(), _span(at + F.length(x["between"]), rank, x["found"])), F.lit(0))
    return F.when(F.size(found) > 0, F.array_compact(placed)).otherwise(F.array().cast(_SPANS))


def _uncovered(run: Column) -> Column:
    """Parts of a candidate that neither other patterns nor :data:`ALLOWED` match.

    A joint between such a part and what is cut out belongs to neither.
    """
    value = run["value"]
    parts = _cut(value, KNOWN_PARTS, F.regexp_extract_all(value, F.lit(KNOWN_PARTS), F.lit(0)))
    return _placed(parts, lambda at, x: _span(at, 3, x["between"]), run["start"])


def _random_part(value: Column) -> Column:
    """First and last+1 character of ``value`` inside windows whose entropy reaches the bound of its class, or null.

    With n counts c in a window of w characters, the entropy is
    log2(w) - sum(c * log2(c)) / w. One character enters and one leaves at each
    step, so only two counts and two terms of the sum change.
    """
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    bound = F.lit(CLASSES[-1][2])
    for _, pattern, least in reversed(CLASSES[:-1]):
        bound = F.when(value.rlike(pattern), least).otherwise(bound)
    most = (math.log2(WINDOW) - bound) * WINDOW
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    term = lambda c: F.get(terms, c)

    def step(s: Column, x: Column) -> Column:
        enters, leaves = x["enters"], x["leaves"]
        more, less = F.get(s["counts"], enters - 1), F.get(s["counts"], leaves - 1)
        same = enters == leaves
        total = s["total"] + F.when(same, 0.0).otherwise(
            term(more + 1) - term(more) + F.when(leaves > 0, term(less - 1) - term(less)).otherwise(0.0))
        high = (x["i"] >= WINDOW) & (total <= most)
        return F.struct(
            F.when(same, s["counts"]).otherwise(F.transform(s["counts"], lambda c, k: c
                + F.when(k == enters - 1, 1).when(k == leaves - 1, -1).otherwise(0))).alias("counts"),
            total.alias("total"),
            F.when(high & s["first"].isNull(), x["i"] - WINDOW).otherwise(s["first"]).alias("first"),
            F.when(high, x["i"]).otherwise(s["last"]).alias("last"))

    left = F.slice(F.concat(F.array_repeat(F.lit(0), WINDOW), codes), 1, F.length(value))
    steps = F.transform(F.arrays_zip(codes.alias("enters"), left.alias("leaves")), lambda c, k: F.struct(
        (k + 1).alias("i"), c["enters"].alias("enters"), c["leaves"].alias("leaves")))
    none = F.lit(None).cast("int")
    return F.aggregate(steps, F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"),
                                       none.alias("first"), none.alias("last")),
                       step, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))


def secret_spans(docs: DataFrame, into: str = "secrets") -> DataFrame:
    """``docs`` with a column ``into``: array of (start, rank, end, value), by start, then kind.

    ``rank`` indexes :data:`KINDS`. Places are counted in code points and the
    end is exclusive. Kinds may overlap one another; an ``entropy`` span lies in
    what patterns' spans and the allow-list leave of a string. Null and empty texts have an empty array. All other columns
    pass through; one named ``into`` is replaced.
    """
    own = docs.columns
    work = {n: f"{n}__of_scan" for n in ("text", "assign", "access", "hex", "open", "candidates")}
    text, assigns = F.col(work["text"]), F.col(work["assign"])
    is_secret = lambda match: F.length(F.regexp_extract(match, ASSIGN, 2)) >= ASSIGNED_CHARS
    covered = F.transform(_cut(text, ASSIGN, assigns), lambda x: F.concat(x["between"], F.coalesce(
        F.when(is_secret(x["found"]), F.repeat(F.lit(COVER), F.length(x["found"]))).otherwise(x["found"]), F.lit(""))))
    found = docs.drop(into).withColumn(work["text"], F.coalesce(F.col("text"), F.lit(""))).withColumns({
        work["assign"]: F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(0)),
        work["access"]: F.regexp_extract_all(text, F.lit(LONG_ACCESS), F.lit(0)),
        work["hex"]: F.regexp_extract_all(text, F.lit(LONG_HEX), F.lit(0)),
    # The text without assigned secrets and a joint before them, all else in its place.
    }).withColumn(work["open"], F.when(F.size(assigns) > 0, F.regexp_replace(
        F.array_join(covered, ""), f"{JOINT}(?={COVER})", COVER)).otherwise(text)).withColumn(
        work["candidates"], F.regexp_extract_all(work["open"], F.lit(CANDIDATE), F.lit(0)))
    known = F.concat(F.filter(_spans(text, ASSIGN, assigns, 0), lambda s: is_secret(s["value"])),
                     _spans(text, LONG_ACCESS, F.col(work["access"]), 1), _spans(text, LONG_HEX, F.col(work["hex"]), 2))
    suspicious = lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]") & (F.length(s["value"]) >= WINDOW)
    runs = F.filter(_spans(F.col(work["open"]), CANDIDATE, F.col(work["candidates"]), 3), suspicious)
    suspects = F.filter(F.flatten(F.transform(runs, _uncovered)), suspicious)
    random = F.filter(F.transform(suspects, lambda s: F.struct(s.alias("s"), _random_part(s["value"]).alias("part"))),
                      lambda r: r["part"]["first"].isNotNull())
    spans = F.transform(random, lambda r: F.struct(
        (r["s"]["start"] + r["part"]["first"]).alias("start"), F.lit(3).alias("rank"),
        (r["s"]["start"] + r["part"]["last"]).alias("end"),
        F.substring(r["s"]["value"], r["part"]["first"] + 1, r["part"]["last"] - r["part"]["first"]).alias("value")))
    return (found.withColumn(into, F.array_sort(F.concat(known, spans)))
            .select(*[c for c in own if c != into], into))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of :func:`secret_spans` in ``text`` replaced by :data:`REDACTED`.

    Overlapping spans are replaced as one. Texts without secrets, null texts
    included, stay as they are, and so do all columns.
    """
    found = secret_spans(docs, "secrets__of_scan")
    spans, text = F.col("secrets__of_scan"), F.col("text")
    walked = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda s, x: F.struct(
            F.greatest(s["at"], x["end"]).alias("at"),
            F.when(x["start"] < s["at"], s["parts"]).otherwise(F.concat(s["parts"], F.array(
                F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(REDACTED)))).alias("parts")),
        lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return found.withColumn("text", F.when(F.size(spans) > 0, walked).otherwise(text)).select(*docs.columns)
