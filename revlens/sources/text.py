"""Delimited text files in and out.

Input files hold one ``::``-separated record per line. Outputs are plain
lines, typically ``key<TAB>value``, written by Spark's text writer: no header,
quoting or escaping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from revlens.operators.ranking import global_positions
from revlens.functions.lines import field, field_count, split_fields, strip_cr

ERROR_IF_EXISTS = "errorifexists"
OVERWRITE = "overwrite"


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line of the files, folders or globs given: ``file`` and ``line``.

    Several paths are passed as a list; a comma-separated string is one path.
    """
    return spark.read.text(_as_list(paths)).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``read_lines`` plus ``line_no``, the 1-based position in file-name then line order.

    Within a split, rows come in line order; splits are ordered by file and
    start offset. The numbering is global and distributed (no single task
    sees all lines) and the numbered lines are checkpointed, so a lost
    executor cannot renumber them.
    """
    df = spark.read.text(_as_list(paths)).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    numbered = global_positions(df, [F.col("file"), F.col("_block"), F.col("_row")], "line_no")
    return numbered.select("file", "line_no", "line")


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Text files KIND/batch-NNN/NAME under ``folder`` as delivered lines: ``file`` from KIND on, ``line_no`` and ``line``."""
    lines = read_numbered_lines(spark, f"{folder.rstrip('/')}/*/batch-*/*")
    return lines.withColumn("file", F.regexp_extract("file", "([^/]+/batch-[^/]+/[^/]+)$", 1))


def _table_fields(lines: DataFrame) -> DataFrame:
    pieces = split_fields(strip_cr(F.col("line")))
    return lines.withColumn("_f", pieces).withColumn("_n", field_count(F.col("_f")))


def read_business_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Business files as the business table: one row per line, missing fields null.

    ``business_id`` is ``""`` for a blank line; ``extra`` is the text after a
    third ``::`` as written; ``line_no`` follows file-name then line order.
    """
    df = _table_fields(read_numbered_lines(spark, paths))
    f, n = F.col("_f"), F.col("_n")
    rest = F.when(F.size(f) > 3, F.array_join(F.slice(f, 4, F.size(f)), "::"))
    return df.select(
        F.coalesce(field(f, n, 0), F.lit("")).alias("business_id"),
        field(f, n, 1).alias("full_address"),
        field(f, n, 2).alias("categories"),
        rest.alias("extra"),
        "line_no",
    )


def read_review_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Review files as the review table: one row per line, stars kept as text, missing fields null."""
    df = _table_fields(read_lines(spark, paths))
    f, n = F.col("_f"), F.col("_n")
    return df.filter(n > 0).select(*[field(f, n, i).alias(c) for i, c in enumerate(["review_id", "user_id", "business_id", "stars"])])


def read_user_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """User files as the reviewers table: one row per non-blank line."""
    df = _table_fields(read_lines(spark, paths))
    f, n = F.col("_f"), F.col("_n")
    return df.filter(n > 0).select(*[field(f, n, i).alias(c) for i, c in enumerate(["user_id", "name", "url"])])


def tab_line(key: Column, value: Column | None = None) -> Column:
    """``key<TAB>value``; without a value the line is the key and a tab."""
    return F.concat(F.coalesce(key, F.lit("")), F.lit("\t"), F.coalesce(value, F.lit("")) if value is not None else F.lit(""))


def write_lines(
    df: DataFrame,
    path: str,
    column: str = "line",
    mode: str = ERROR_IF_EXISTS,
    order_by: Sequence[Column] | None = None,
    single_file: bool = False,
) -> None:
    """Writes one text line per row of ``column`` into the folder ``path``.

    By default an existing folder is refused; ``mode="overwrite"`` replaces
    it. ``order_by`` sorts the lines across the part files in name order;
    ``single_file`` also puts them into one file, which one task writes.
    """
    out = df.repartition(1) if single_file else df
    if order_by:
        out = out.sortWithinPartitions(*order_by) if single_file else out.orderBy(*order_by)
    out.select(F.coalesce(F.col(column), F.lit("")).alias("value")).write.mode(mode).text(path)


def read_ranking(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Reads saved ``business_id<TAB>average`` lines back.

    Returns the parsed rows (``business_id``, ``avg_rating``) and the lines
    that do not parse (``line``, ``reason``): no tab, or no numeric value.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    tab = F.instr("line", "\t")
    value_text = F.when(tab > 0, F.expr("substring(line, instr(line, '\t') + 1)"))
    parsed = lines.select(
        "line",
        F.when(tab > 0, F.expr("substring(line, 1, instr(line, '\t') - 1)")).alias("business_id"),
        value_text.try_cast("double").alias("avg_rating"),
    )
    reason = F.when(tab == 0, "no_tab").when(F.col("avg_rating").isNull(), "no_value")
    parsed = parsed.withColumn("reason", reason)
    good = parsed.filter(F.col("reason").isNull()).select("business_id", "avg_rating")
    bad = parsed.filter(F.col("reason").isNotNull()).select("line", "reason")
    return good, bad
