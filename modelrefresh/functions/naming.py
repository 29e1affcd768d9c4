"""The run naming rule: ``<group>_<yyyyMMddHHmmss>_<suffix>``.

A run is a retraining template only if its display name wholly matches the
rule. The group part is two or more of ``a-z``, ``0-9`` and the comma; the
stamp is 14 digits, compared as text and never checked as a date; the suffix
may be empty or contain ``_``. An optional comma-separated list of groups
narrows the group part to an alternation of its items, each taken as a
regular expression, case-sensitive and untrimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The group part of the default naming rule.
DEFAULT_GROUP_PATTERN = "[a-z,0-9]{2,}"
# Java's "." and "$" treat only "\n" as a line end under this flag, as Python's re does.
_UNIX_LINES = "(?d)"


def run_name_pattern(model_name_prefix: str | None = None) -> str:
    """The anchored display-name pattern, optionally narrowed to some groups.

    A list item containing ``_`` would be split apart again when the group is
    read back from the name, so such a list is rejected.
    """
    if model_name_prefix is None:
        group = DEFAULT_GROUP_PATTERN
    else:
        if "_" in model_name_prefix:
            raise ValueError(
                f"model name prefix {model_name_prefix!r} contains '_', which separates "
                "the parts of a run name")
        group = "(" + model_name_prefix.replace(",", "|") + ")"
    return "^" + group + "_[0-9]{14}_.*$"


def run_name_patterns(model_name_prefix: Column) -> Column:
    """As :func:`run_name_pattern`, for a column of checked group lists."""
    group = F.coalesce(F.concat(F.lit("("), F.replace(model_name_prefix, F.lit(","), F.lit("|")), F.lit(")")),
                       F.lit(DEFAULT_GROUP_PATTERN))
    return F.concat(F.lit("^"), group, F.lit("_[0-9]{14}_.*$"))


def matches_name_rule(display_name: Column, pattern: str | Column) -> Column:
    """True when the name is non-null and wholly matches ``pattern``; never null."""
    given = F.lit(pattern) if isinstance(pattern, str) else pattern
    return F.coalesce(F.rlike(display_name, F.concat(F.lit(_UNIX_LINES), given)), F.lit(False))


def group_part(display_name: Column) -> Column:
    """Text before the first ``_``."""
    return F.split_part(display_name, F.lit("_"), F.lit(1))


def stamp_part(display_name: Column) -> Column:
    """Text between the first and second ``_``: the training timestamp."""
    return F.split_part(display_name, F.lit("_"), F.lit(2))
