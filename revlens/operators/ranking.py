"""Ordering, top-k and position numbering.

Ties are always settled by an explicit key order, so results do not depend on
partitioning or on the order rows arrive in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from revlens.session import shared_folder


def best_first(measure: str, key: str) -> list[Column]:
    """Highest ``measure`` first, then ``key`` ascending by bytes."""
    return [F.col(measure).desc(), F.col(key).asc()]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; never more than ``k``, ties cut by the order.

    Planned as ``TakeOrderedAndProject``: each partition keeps only its own
    best ``k`` before anything is moved, so the cost does not grow with the
    number of rows kept per task.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered 1 to ``k`` without ties.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so even a group holding a third of all rows sends at
    most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Numbers all rows 1, 2, 3 ... in ``order``, without one task seeing them all.

    Rows are range-partitioned and sorted within each partition; the sorted
    rows are checkpointed to the shared folder so that every later use sees
    the same partitions. A tiny table of per-partition row counts (one row
    per partition) gives each partition its starting offset.
    """
    shared_folder(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("__gp_pid", F.spark_partition_id()).withColumn("__gp_idx", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("__gp_pid").agg(F.count(F.lit(1)).alias("__gp_cnt"), F.min("__gp_idx").alias("__gp_first"))
    before = Window.orderBy("__gp_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__gp_offset", F.coalesce(F.sum("__gp_cnt").over(before), F.lit(0)))
    joined = tagged.join(F.broadcast(offsets.select("__gp_pid", "__gp_offset", "__gp_first")), "__gp_pid")
    position = F.col("__gp_offset") + (F.col("__gp_idx") - F.col("__gp_first")) + 1
    return joined.withColumn(name, position).drop("__gp_pid", "__gp_idx", "__gp_offset", "__gp_first")
