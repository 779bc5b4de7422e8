"""Decoding of the ``List(A, B, C)`` category text."""

from pyspark.sql import Column, functions as F

# The wrapper is five characters in front ("List(") and one behind (")").
LIST_PREFIX_CHARS = 5
LIST_SUFFIX_CHARS = 1
CATEGORY_SEPARATOR = ", "


def category_tokens(categories: Column) -> Column:
    """The category names of a categories text, in list order, as an array.

    A text of at least six characters loses its first five and its last one
    without being checked, then splits on every comma-plus-space; empty names
    are dropped. Names are not trimmed or case-folded, so a name that itself
    holds a comma-plus-space becomes two names. Null or shorter text gives null,
    which ``explode`` turns into no rows.
    """
    wrapper = LIST_PREFIX_CHARS + LIST_SUFFIX_CHARS
    inner = categories.substr(F.lit(LIST_PREFIX_CHARS + 1), F.length(categories) - wrapper)
    names = F.split(inner, CATEGORY_SEPARATOR, -1)
    return F.when(F.length(categories) >= wrapper, F.array_remove(names, ""))


def distinct_category_tokens(categories: Column) -> Column:
    """``category_tokens`` with repeated names of one text kept once."""
    return F.array_distinct(category_tokens(categories))
