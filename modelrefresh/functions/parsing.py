"""Parsing of configuration values stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole seconds: optional surrounding white space, optional sign, decimal digits.
_SECONDS = r"^\s*([+-]?[0-9]+)\s*$"


def whole_seconds(text: Column) -> Column:
    """``text`` read as a whole number of seconds, else null (also on overflow)."""
    digits = F.regexp_extract(text, _SECONDS, 1)
    return F.when(text.rlike(_SECONDS), digits.try_cast("bigint"))


def python_whole_seconds(text: str | None) -> int | None:
    """The same rule for a single value held by the caller."""
    import re
    if text is None:
        return None
    m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", text)
    return int(m.group(1)) if m else None
