"""Column-level helpers built from Spark's own expressions (no Python UDFs)."""

from tessera.functions.text import label, part_from_right, split_first
from tessera.functions.formatting import fixed, thousands
from tessera.functions.numeric import number_from_text, percent

__all__ = [
    "label", "part_from_right", "split_first",
    "fixed", "thousands", "number_from_text", "percent",
]
