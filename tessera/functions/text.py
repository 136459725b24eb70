"""Text splitting and labelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_quoted(line, sep: str) -> Column:
    """Fields of a delimited line as an array of text.

    A field wrapped in double quotes may hold the separator; its quotes go and
    doubled ones inside become one.  Lines without a double quote -- nearly
    all -- take a plain split.
    """
    line = _col(line)
    # possessive repeats, since a long field would otherwise overflow the matcher's stack
    quoted = '"(?:[^"]++|"")*+"'
    raw = F.regexp_extract_all(F.concat(line, F.lit(sep)), F.lit(f"({quoted}|[^{sep}]*){sep}"), 1)

    def unquote(x: Column) -> Column:
        inner = F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
        return F.when(x.rlike(f"^{quoted}$"), inner).otherwise(x)

    return F.when(F.instr(line, '"') > 0, F.transform(raw, unquote)).otherwise(F.split(line, sep, -1))


def label(*parts, sep: str = "") -> Column:
    """Concatenate parts, skipping nulls (``'$' + null`` is ``'$'``)."""
    return F.concat_ws(sep, *[_col(p) for p in parts])


def split_first(c, sep: str = ","):
    """Split at the first ``sep``: (text before, text after).

    With no separator the first part is the whole value and the second is null.
    The second part keeps any white space that follows the separator.
    """
    c = _col(c)
    pos = F.instr(c, sep)
    before = F.substring_index(c, sep, 1)
    after = F.when(pos > 0, c.substr(pos + len(sep), F.lit(2147483647)))
    return before, after


def part_from_right(c, n: int, sep: str = ",") -> Column:
    """The n-th ``sep``-separated part counted from the right (1 = last).

    A missing or empty part is null; spaces around parts are kept.
    """
    parts = F.split(_col(c), sep, -1)
    return F.nullif(F.try_element_at(parts, F.lit(-n)), F.lit(""))
