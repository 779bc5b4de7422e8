"""Reading the stored tables from a folder.

A folder holds one table per name (``business``, ``review``, ``reviewers``,
``feed_lines``), stored as Parquet by default. The declared schema is applied
at the scan, so only the columns a job uses are read and filters reach the
Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The table ``name`` stored under ``root`` in format ``fmt``."""
    reader = spark.read.format(fmt)
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table_path(root, name, fmt))


def business(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "business")


def review(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "review")


def reviewers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviewers")


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines")
