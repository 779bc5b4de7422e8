"""Business records: the current record of each business and distinct records."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

RECORD_FIELDS = ("full_address", "categories", "extra")


def latest_records(business: DataFrame, order: str = "line_no", fields: tuple[str, ...] = RECORD_FIELDS) -> DataFrame:
    """The current record of every non-empty business id: its row with the greatest ``order``.

    A later line replaces earlier ones even when it lacks fields. Only
    ``fields`` are carried, so the scan reads no other column. Planned as a
    partial aggregation, so a business delivered many times is reduced on the
    map side before its rows are moved.
    """
    cols = [c for c in fields if c in business.columns] + [order]
    latest = (
        business.filter(F.col("business_id") != "")
        .groupBy("business_id")
        .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r"))
    )
    return latest.select("business_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def distinct_records(business: DataFrame, with_counts: bool = False) -> DataFrame:
    """One row per distinct (business_id, full_address, categories, extra), line order ignored.

    Identical lines collapse; differing lines for one business stay apart.
    Nulls equal nulls, as in any grouping.
    """
    keys = ["business_id", *RECORD_FIELDS]
    if with_counts:
        return business.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"))
    return business.select(*keys).distinct()
