"""Text helpers for the comma-separated route and stop lists of alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: All characters that are white space in the Unicode sense (tabs, no-break spaces, ...).
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; plain ``trim`` only removes spaces."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col, F.lit(WHITE_SPACE))


def list_tokens(c: Column | str) -> Column:
    """Array of stripped tokens of a comma-separated list; every token is kept.

    ``''`` yields one empty token, ``'02,'`` yields ``'02'`` and ``''``,
    ``'01,01'`` yields ``'01'`` twice, and other separators are not split.
    NULL yields NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.transform(F.split(col, ",", -1), strip_unicode)


def code_points_prefix(c: Column | str, n: int) -> Column:
    """The first ``n`` characters (code points) of a string."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring(col, 1, n)
