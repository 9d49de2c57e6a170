"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and inner spaces stay."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def ascii_upper(c: Column | str) -> Column:
    """Upper-case the ASCII letters a-z and leave every other character alone."""
    return F.translate(F.col(c) if isinstance(c, str) else c, _LOWER, _UPPER)
