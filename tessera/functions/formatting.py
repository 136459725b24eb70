"""Number formatting for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(c) -> Column:
    """Whole number with comma thousands separators (``1,234,567``).

    Zero is written as empty text, as a ``#,###`` pattern does; null stays null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == 0, F.lit("")).otherwise(F.format_number(c, 0))


def fixed(c, digits: int = 2) -> Column:
    """Exactly ``digits`` decimals, an exact half rounded up; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.format_string(f"%.{digits}f", F.round(c, digits))
