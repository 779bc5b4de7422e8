"""Splitting of ``::``-delimited text lines into fields."""

from pyspark.sql import Column, functions as F

FIELD_SEPARATOR = "::"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return, if it has one."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """All ``::``-separated pieces of a line, trailing empty pieces included."""
    return F.split(line, FIELD_SEPARATOR, -1)


def field_count(pieces: Column) -> Column:
    """Number of fields once trailing empty pieces are dropped.

    ``id::addr::`` has two fields and a blank line or ``::::`` has none.
    """
    return F.coalesce(
        F.array_max(F.transform(pieces, lambda x, i: F.when(x == "", 0).otherwise(i + 1))),
        F.lit(0),
    )


def field(pieces: Column, count: Column, index: int) -> Column:
    """Field ``index`` (zero-based), or null when the line has fewer fields."""
    return F.when(count > index, F.get(pieces, index))


def text_after_field(pieces: Column, index: int) -> Column:
    """The text after the separator that ends field ``index``, as written.

    Trailing separators are removed and an empty remainder becomes null.
    """
    rest = F.array_join(F.slice(pieces, index + 2, F.size(pieces)), FIELD_SEPARATOR)
    trimmed = F.regexp_replace(rest, r"(::)+\z", "")
    return F.when((F.size(pieces) > index + 1) & (trimmed != ""), trimmed)
