"""Near-duplicate texts by SimHash fingerprints and a Gray-order hierarchical index.

Distinct fingerprints are sorted by their Gray rank and cut into runs of like size. In that order
neighbours share most of their bits, so a run is described by one pattern: the bits that all of its
fingerprints have in common. These patterns are the upper nodes of the index; inside a run, further
levels factor out what ever smaller groups share. A search adds up the differing bits from the
top down and leaves a group as soon as the sum exceeds the limit, so every fingerprint only travels to
runs that can hold a partner.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType

from revlens.operators.graph import components
from revlens.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Fingerprints in a run, and runs at most: that bounds the patterns that every task gets.
RUN_SIZE = 1024
MAX_RUNS = 4096
# Children of an index node, and fingerprints searched for at once.
FANOUT = 16
SEARCH_ROWS = 4096


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased and words are split at ASCII white space. A text of fewer words is one
    shingle. A bit is set if it is set in over half of the shingles' hashes.
    """
    parts = text.lower().split() if text else []
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) > words else [b" ".join(parts)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column, as a signed long."""

    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, words) for x in texts], dtype="int64")

    return of(text.cast("binary"))


def _gray_rank(code: Column) -> Column:
    """The position of a fingerprint in the reflected binary order, as a signed long in the same order."""
    rank = code
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    return rank.bitwiseXOR(F.lit(-(2**63)))


class GrayIndex:
    """A tree over patterns (shared bits and their values) that lie in Gray order."""

    def __init__(self, bits: np.ndarray, mask: np.ndarray) -> None:
        self.levels = [(bits, mask)]
        while len(bits) > FANOUT:
            groups = np.arange(0, len(bits), FANOUT)
            ones, zeros = np.bitwise_and.reduceat(bits & mask, groups), np.bitwise_and.reduceat(~bits & mask, groups)
            bits, mask = ones, ones | zeros
            self.levels.append((bits, mask))

    def near(self, codes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of codes and leaves that differ in at most ``limit`` of the leaf's shared bits."""
        top = len(self.levels[-1][0])
        code, node = np.repeat(np.arange(len(codes)), top), np.tile(np.arange(top), len(codes))
        above, differing = np.zeros(len(node), np.uint64), np.zeros(len(node), np.uint8)
        for level in range(len(self.levels) - 1, -1, -1):
            bits, mask = self.levels[level]
            # Only the bits that the upper nodes left open are compared here.
            differing = differing + np.bitwise_count((codes[code] ^ bits[node]) & mask[node] & ~above)
            alive = differing <= limit
            code, node, differing = code[alive], node[alive], differing[alive]
            if level:
                above = np.repeat(mask[node], FANOUT)
                code, differing = np.repeat(code, FANOUT), np.repeat(differing, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                there = node < len(self.levels[level - 1][0])
                code, node, above, differing = code[there], node[there], above[there], differing[there]
        return code, node


def _unite(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the sets of each pair (a, b) in a forest where every node points to its set's smallest."""
    while len(a):
        low, high = np.minimum(parents[a], parents[b]), np.maximum(parents[a], parents[b])
        apart = low != high
        if not apart.any():
            break
        a, b = a[apart], b[apart]
        np.minimum.at(parents, high[apart], low[apart])
        while (parents != (up := parents[parents])).any():
            parents = up
    return parents


def _route(runs, limit: int):
    """Sends every fingerprint to each run, from its own onwards, whose pattern is within the limit."""

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, bits, mask = runs.value
        index = GrayIndex(bits, mask)
        for batch in batches:
            all_runs, all_codes = (np.asarray(batch.column(i)) for i in (0, 1))
            for at in range(0, len(all_codes), SEARCH_ROWS):
                own, codes = all_runs[at : at + SEARCH_ROWS], all_codes[at : at + SEARCH_ROWS]
                code, leaf = index.near(codes.view(np.uint64), limit)
                onwards = numbers[leaf] >= own[code]
                code, leaf = code[onwards], leaf[onwards]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers[leaf]), pa.array(numbers[leaf] != own[code]), pa.array(codes[code])], names=["run", "visits", "code"]
                )

    return routed


def _link(limit: int):
    """Searches each run for its own and the visiting fingerprints; returns links that keep all connections."""

    def finish(codes: np.ndarray, parents: np.ndarray) -> pa.RecordBatch:
        moved = np.flatnonzero(parents != np.arange(len(codes)))
        return pa.RecordBatch.from_arrays([pa.array(codes[moved]), pa.array(codes[parents[moved]])], names=["src", "dst"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, parts, index = None, [], None
        codes = parents = np.zeros(0, np.int64)

        def search(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            # All partners of one fingerprint belong together, so a link to the first stands for the rest.
            nonlocal parents
            code, leaf = index.near(wanted.view(np.uint64), limit)
            order = np.lexsort((leaf, code))
            code, leaf = code[order], leaf[order]
            first = np.searchsorted(code, code, side="left")
            parents = _unite(parents, leaf, leaf[first])
            starts = np.unique(first)
            return wanted[code[starts]], codes[leaf[starts]]

        def build() -> None:
            nonlocal codes, parents, index
            codes = np.concatenate(parts)
            parents = np.arange(len(codes))
            index = GrayIndex(codes.view(np.uint64), np.full(len(codes), 2**64 - 1, np.uint64))
            for at in range(0, len(codes), SEARCH_ROWS):
                search(codes[at : at + SEARCH_ROWS])

        for batch in batches:
            runs, visits, arrived = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            borders = np.flatnonzero((np.diff(runs) != 0) | (np.diff(visits.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *borders], [*borders, len(runs)]):
                if start == end:
                    continue
                if runs[start] != run:
                    if parts:
                        if index is None:
                            build()
                        yield finish(codes, parents)
                    run, parts, index = runs[start], [], None
                if not visits[start]:
                    parts.append(arrived[start:end])
                    continue
                if index is None:
                    build()
                for at in range(start, end, SEARCH_ROWS):
                    src, dst = search(arrived[at : min(end, at + SEARCH_ROWS)])
                    yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], names=["src", "dst"])
        if parts:
            if index is None:
                build()
            yield finish(codes, parents)

    return linked


def near_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(src, dst) links among the distinct longs of column ``code``.

    Two codes are connected through links exactly if a chain of codes joins them in which
    neighbours differ in at most ``max_bits`` bits. Each code sends one link to a run at most, so
    a large group of near copies yields no pair for every two of them.
    """
    spark = codes.sparkSession
    codes = codes.select("code").dropna().distinct()
    runs = min(MAX_RUNS, max(1, ceil(codes.count() / RUN_SIZE)))
    cut = codes.withColumn("rank", _gray_rank(F.col("code"))).repartitionByRange(runs, "rank").withColumn("run", F.spark_partition_id())
    cut = stored(cut, "gray-runs")
    # One row per run, and so MAX_RUNS at most (or one for each partition that the range split makes).
    rows = cut.groupBy("run").agg(F.bit_and("code").alias("ones"), F.bit_or("code").alias("some")).orderBy("run").collect()
    ones, some = (np.array([r[c] for r in rows], np.int64).view(np.uint64) for c in ("ones", "some"))
    patterns = spark.sparkContext.broadcast((np.array([r["run"] for r in rows], np.int32), ones, ones | ~some))
    routed = cut.select("run", "code").mapInArrow(_route(patterns, max_bits), "run int, visits boolean, code long")
    # The index of a run is built from its own codes in Gray order, which come first.
    dealt = routed.repartition("run").sortWithinPartitions("run", "visits", F.when(F.col("visits"), F.lit(0)).otherwise(_gray_rank(F.col("code"))))
    return dealt.select("run", "visits", "code").mapInArrow(_link(max_bits), "src long, dst long").filter("src != dst")


def near_duplicates(
    documents: DataFrame, id_column: str, text_column: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, keep: Sequence[str] = ()
) -> DataFrame:
    """(id, fingerprint, component_id) and the columns ``keep`` for every row of ``documents``.

    ``fingerprint`` is a signed long; ``component_id`` is the smallest id among all documents that can be
    reached through fingerprints at most ``max_bits`` bits apart. Null and empty texts have the
    fingerprint 0 and are linked like any other. Repeated rows each get a row; a row with a null id
    gets its group's smallest id, which is null if no member has one. Other columns are ignored.
    """
    kept = [F.col(name).alias(f"kept_{i}") for i, name in enumerate(keep)]
    prints = stored(documents.select(F.col(id_column).alias("id"), fingerprint_column(F.col(text_column), words).alias("code"), *kept), "fingerprints")
    groups = stored(prints.groupBy("code").agg(F.min("id").alias("smallest")), "fingerprint-groups")
    linked = components(stored(near_links(groups, max_bits), "fingerprint-links"))
    rooted = groups.join(linked.withColumnRenamed("node", "code"), "code", "left").withColumn("root", F.coalesce("component", "code"))
    rooted = stored(rooted.select("code", "root", "smallest"), "fingerprint-roots")
    roots = stored(rooted.groupBy("root").agg(F.min("smallest").alias("component_id")), "fingerprint-components")
    named = stored(rooted.join(roots, "root").select("code", "component_id"), "fingerprint-names")
    return prints.join(named, "code").select(F.col("id").alias(id_column), F.col("code").alias("fingerprint"), "component_id", *(F.col(f"kept_{i}").alias(name) for i, name in enumerate(keep)))
