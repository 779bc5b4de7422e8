"""Loading text files into the stored tables that all other jobs read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from revlens.sources import tables
from revlens.sources.text import read_business_text, read_deliveries, read_review_text, read_user_text

Paths = str | Sequence[str]


def load_text(spark: SparkSession, root: str, business: Paths, review: Paths, reviewers: Paths, deliveries: str | None = None) -> None:
    """Stores ``::``-delimited text files as the tables under ``root``.

    ``business``, ``review`` and ``reviewers`` name files, folders or globs. ``deliveries`` is a folder of later
    files KIND/batch-NNN/NAME, whose lines are stored as they are for the jobs that merge them. A table that exists
    is refused.
    """
    found = {"business": read_business_text(spark, business), "review": read_review_text(spark, review), "reviewers": read_user_text(spark, reviewers)}
    if deliveries is not None:
        found["feed_lines"] = read_deliveries(spark, deliveries)
    for name, table in found.items():
        table.write.parquet(tables.table_path(root, name))
