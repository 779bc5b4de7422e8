"""Best-fit packing of documents into training sequences of a fixed size, under conflicts.

Documents are dealt evenly into shards of bounded size. In a shard, the longest come first, and each goes to
the open bin with the least room that still takes it. Bins are kept in order of their room and carry bitmaps
of the sources and duplicate clusters they hold: where a bin conflicts with the document, the search
goes on to its successor until the tightest compatible bin is found.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from revlens.storage import stored

# Bytes in a bin; a byte-level tokenizer never makes more tokens than bytes.
CAPACITY = 16_384
# Documents of one source that may share a bin.
PER_SOURCE = 4
# Documents in a shard, about.
SHARD_ROWS = 4096


def best_fit(items: list[tuple[int, object, object]], capacity: int = CAPACITY, per_source: int = PER_SOURCE) -> list[tuple[int, int]]:
    """The bin and the offset in it of every item (size, source, cluster).

    Items of one cluster never share a bin, and at most ``per_source`` of one source do. A null source or
    cluster conflicts with nothing. Sizes lie between 1 and ``capacity``.
    """
    places: list[tuple[int, int]] = [(0, 0)] * len(items)
    room: list[tuple[int, int]] = []
    held: list[int] = []
    bits: dict[tuple, int] = {}
    seen: Counter = Counter()
    for i in sorted(range(len(items)), key=lambda i: -items[i][0]):
        size, source, cluster = items[i]
        own = 0
        # A source has one bit for each of its documents that a bin may hold, given out in turn.
        for mark in (source is not None and ("source", source, seen[source] % per_source), cluster is not None and ("cluster", cluster)):
            if mark:
                own |= 1 << bits.setdefault(mark, len(bits))
        seen[source] += 1
        at = bisect_left(room, (size, -1))
        while at < len(room) and held[room[at][1]] & own:
            at += 1
        left, number = room.pop(at) if at < len(room) else (capacity, len(held))
        if number == len(held):
            held.append(0)
        held[number] |= own
        places[i] = (number, capacity - left)
        if left > size:
            insort(room, (left - size, number))
    return places


def pack(documents: DataFrame, id_column: str, size_column: str, source_column: str, cluster_column: str, capacity: int = CAPACITY, per_source: int = PER_SOURCE) -> DataFrame:
    """(id, start, size, bin_id, bin_offset): where each piece of every document lies.

    A document longer than a bin is cut into pieces that fill bins of their own, and a rest that is packed like a
    document. Empty documents, and those of null size, have one row of size 0 without a bin.
    Bins never mix shards. Repeated rows are packed one by one; other columns are ignored.
    """
    whole = documents.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(size_column), F.lit(0)).cast("long").alias("total"),
        F.col(source_column).cast("string").alias("source"), F.col(cluster_column).cast("string").alias("cluster"),
    )
    # Stored, so that a repeated task finds the rows at the same positions and deals them alike.
    whole = stored(whole, "packing-sizes")
    last = F.greatest(F.lit(0).cast("long"), F.ceil(F.col("total") / capacity) - 1)
    pieces = whole.withColumn("start", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: i * capacity)))
    pieces = pieces.withColumn("size", F.least(F.lit(capacity).cast("long"), F.col("total") - F.col("start"))).drop("total")
    shards = max(1, ceil(whole.count() / SHARD_ROWS))
    kind = dict(whole.dtypes)["id"]
    result = f"id {kind}, start long, size long, bin_id long, bin_offset long"

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        known = lambda column: [None if pd.isna(x) else x for x in rows[column]]
        places = best_fit(list(zip(rows["size"], known("source"), known("cluster"))), capacity, per_source)
        bins = [(int(key[0]) << 32) + number for number, _ in places]
        return rows[["id", "start", "size"]].assign(bin_id=bins, bin_offset=[offset for _, offset in places])

    # Rows are dealt by their position, so that no common value fills a shard.
    dealt = pieces.filter("size > 0").withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards)))
    empty = pieces.filter("size <= 0").select("id", "start", F.lit(0).cast("long").alias("size"), F.lit(None).cast("long").alias("bin_id"), F.lit(None).cast("long").alias("bin_offset"))
    return dealt.groupBy("shard").applyInPandas(packed, result).unionByName(empty).withColumnRenamed("id", id_column)
