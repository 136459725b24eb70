"""Safe arithmetic and numbers stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(num, den) -> Column:
    """``num`` in percent of ``den``; null when either is null or ``den`` is 0.

    Multiplied first, so that a percentage with an exact half in its last
    decimal is not moved below it.
    """
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def number_from_text(c, to: str = "bigint") -> Column:
    """A whole number stored as text: ``'12'`` and ``'12.0'`` are 12.

    Empty or non-numeric text is null.  Fractions are cut toward negative
    infinity before the cast, so the result never depends on rounding mode.
    Decimal arithmetic keeps large numbers exact; numbers too large for ``to`` are null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(F.trim(c).try_cast("decimal(38,6)")).try_cast(to)
