"""Judging and parsing of delivered ``::`` text lines.

Every delivered line belongs to a kind (``business``, ``review`` or ``user``),
the first segment of its file path ``KIND/batch-NNN/NAME.csv``. A line is
judged on its own: one trailing carriage return is removed, the rest splits on
``::`` and trailing empty fields do not count. The first failing rule gives
the reason a line is rejected:

``blank``           no non-empty field
``too_few_fields``  under 3 fields for a business line, under 4 for a review
``missing_id``      an empty first field; for reviews also an empty user or business
``bad_rating``      a review whose fourth field is not a valid rating

Accepted lines become typed records of their kind; rejected lines go to a
quarantine table with their reason. All of it is column expressions, so a
file of any size is judged in parallel without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from revlens.functions.lines import field, field_count, split_fields, strip_cr, text_after_field
from revlens.functions.ratings import valid_rating

KINDS = ("business", "review", "user")
MIN_FIELDS = {"business": 3, "review": 4, "user": 1}
ACCEPTED = "accepted"
REJECTED = "rejected"


def kind_of(file: Column) -> Column:
    """The first path segment of a delivery file."""
    return F.substring_index(file, "/", 1)


def batch_of(file: Column) -> Column:
    """The delivery batch number NNN of a ``KIND/batch-NNN/NAME.csv`` path."""
    return F.regexp_extract(file, r"batch-([0-9]+)", 1).try_cast("int")


def _pieces(line: Column) -> Column:
    return split_fields(strip_cr(line))


def judge_lines(lines: DataFrame, kind: Column | None = None) -> DataFrame:
    """Adds ``kind``, ``status`` and ``reason`` (null when accepted) to each line.

    ``lines`` needs ``file`` and ``line``; ``kind`` defaults to the file's first
    path segment. Helper columns ``_f`` (the pieces) and ``_n`` (field count)
    are left on the result for the parsers below and dropped by them.
    """
    kind = kind if kind is not None else kind_of(F.col("file"))
    df = lines.withColumn("kind", kind).withColumn("_f", _pieces(F.col("line")))
    df = df.withColumn("_n", field_count(F.col("_f")))
    f, n, k = F.col("_f"), F.col("_n"), F.col("kind")

    def fld(i: int) -> Column:
        return field(f, n, i)

    reason = (
        F.when(n == 0, "blank")
        .when(((k == "business") & (n < MIN_FIELDS["business"])) | ((k == "review") & (n < MIN_FIELDS["review"])), "too_few_fields")
        .when((fld(0) == "") | ((k == "review") & ((fld(1) == "") | (fld(2) == ""))), "missing_id")
        .when((k == "review") & valid_rating(fld(3)).isNull(), "bad_rating")
        .when(~k.isin(*KINDS), "unknown_kind")
    )
    return df.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    )


def _accepted(lines: DataFrame, kind: str, keep: list[str]) -> DataFrame:
    judged = judge_lines(lines, F.lit(kind))
    return judged.filter(F.col("status") == ACCEPTED).select(*keep, "_f", "_n")


def parse_business(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Accepted business lines as records: id, address, categories and extra.

    ``extra`` is the text after the third ``::`` with trailing separators
    removed, or null when nothing remains.
    """
    df = _accepted(lines, "business", list(keep))
    f, n = F.col("_f"), F.col("_n")
    return df.select(
        *keep,
        field(f, n, 0).alias("business_id"),
        field(f, n, 1).alias("full_address"),
        field(f, n, 2).alias("categories"),
        text_after_field(f, 2).alias("extra"),
    )


def parse_review(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Accepted review lines with the stars text and its parsed value."""
    df = _accepted(lines, "review", list(keep))
    f, n = F.col("_f"), F.col("_n")
    stars = field(f, n, 3)
    return df.select(
        *keep,
        field(f, n, 0).alias("review_id"),
        field(f, n, 1).alias("user_id"),
        field(f, n, 2).alias("business_id"),
        stars.alias("stars_raw"),
        valid_rating(stars).alias("stars"),
    )


def parse_user(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Accepted user lines: id, name and url, null where the line is shorter."""
    df = _accepted(lines, "user", list(keep))
    f, n = F.col("_f"), F.col("_n")
    return df.select(*keep, field(f, n, 0).alias("user_id"), field(f, n, 1).alias("name"), field(f, n, 2).alias("url"))


def rejected(lines: DataFrame) -> DataFrame:
    """Every rejected line with its kind, reason and the line as stored."""
    judged = judge_lines(lines)
    return judged.filter(F.col("status") == REJECTED).select("file", "line_no", "kind", "reason", "line")


def business_rows(lines: DataFrame) -> DataFrame:
    """Every business line as a row of the business table, missing fields null and a missing id empty.

    ``record`` is the line without its carriage return. ``line_no`` holds batch, file and number, so that it
    orders the lines of all deliveries.
    """
    f = F.col("_f")
    n = field_count(f)
    return lines.withColumn("_f", _pieces(F.col("line"))).select(
        F.coalesce(field(f, n, 0), F.lit("")).alias("business_id"),
        field(f, n, 1).alias("full_address"),
        field(f, n, 2).alias("categories"),
        text_after_field(f, 2).alias("extra"),
        strip_cr(F.col("line")).alias("record"),
        F.struct(batch_of(F.col("file")).alias("batch"), "file", "line_no").alias("line_no"),
    )


def review_rows(lines: DataFrame) -> DataFrame:
    """Every review line as a row of the review table, missing fields null."""
    f = F.col("_f")
    n = field_count(f)
    names = ("review_id", "user_id", "business_id", "stars")
    return lines.withColumn("_f", _pieces(F.col("line"))).select(*(field(f, n, i).alias(name) for i, name in enumerate(names)))
