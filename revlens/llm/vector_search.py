"""Exact top-k inner-product search by tiled matrix products.

Queries are held in blocks of bounded size. Each task multiplies a block with one tile of
stored vectors after another, selects the best candidates of every tile, and keeps one short list per
query; the lists of all tasks are then merged over two levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from revlens.storage import stored

# Queries sent to the tasks at once, and stored vectors multiplied at once.
QUERY_BLOCK = 8192
TILE_ROWS = 2048
# Lists per query that the first merging level brings together.
MERGE_WIDTH = 16
# Whole numbers up to this size are exact in double precision.
EXACT = 2.0**53

# ``query`` numbers the queries, as different ones may share an id.
LISTS = "query long, query_id long, id long, score long, task int"


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.coalesce(F.forall(vector, lambda x: number(x.cast("double"))), F.lit(False))


def scaled(vector: Column, factor: int) -> Column:
    """Every component x turned into floor(factor * x), in double precision."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(factor)) * x.cast("double")))


def _best(owners: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best entries of each owner: highest score, then smallest id."""
    order = np.lexsort((ids, -scores, owners))
    owned = owners[order]
    first = np.searchsorted(owned, owned, side="left")
    return order[np.arange(len(order)) - first < k]


def _products(queries: np.ndarray, tile: np.ndarray) -> np.ndarray:
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(tile).max(initial=0)) * queries.shape[1]
    if largest < EXACT:
        return (queries.astype(np.float64) @ tile.astype(np.float64).T).astype(np.int64)
    return queries @ tile.T


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids and component matrix of each vector length in a batch."""
    ids, vectors = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
    lengths = np.diff(vectors.offsets.to_numpy())
    flat, starts = vectors.values.to_numpy(zero_copy_only=False), vectors.offsets.to_numpy()[:-1]
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield ids[rows], flat[starts[rows][:, None] + np.arange(length)]


def _search(blocks, k: int, first: int):
    """A function that returns each task's k best candidates for every broadcast query, numbered from ``first``."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        queries, number = {}, first
        for query_ids, block in blocks.value:
            queries[block.shape[1]] = query_ids, block, number
            number += len(query_ids)
        kept: dict[int, tuple[np.ndarray, ...]] = {}
        for batch in batches:
            for all_ids, matrix in _matrices(batch):
                if (length := matrix.shape[1]) not in queries:
                    continue
                query_ids, block, _ = queries[length]
                for at in range(0, len(all_ids), TILE_ROWS):
                    ids, tile = all_ids[at : at + TILE_ROWS], matrix[at : at + TILE_ROWS]
                    scores = _products(block, tile)
                    own = query_ids[:, None] == ids[None, :]
                    # Rows with the query's id, of which there may be many, must not fill places.
                    scores[own] = np.iinfo(np.int64).min
                    place = max(0, len(ids) - k)
                    least = np.partition(scores, place, axis=1)[:, place]
                    q, c = np.nonzero((scores >= least[:, None]) & ~own)
                    found = (q, ids[c], scores[q, c])
                    if length in kept:
                        found = tuple(np.concatenate(x) for x in zip(kept[length], found))
                    best = _best(*found, k)
                    kept[length] = tuple(x[best] for x in found)
        for length, (q, ids, scores) in kept.items():
            query_ids, _, number = queries[length]
            yield pa.RecordBatch.from_arrays(
                [pa.array(q + number), pa.array(query_ids[q]), pa.array(ids), pa.array(scores), pa.array(np.full(len(q), task, np.int32))],
                names=["query", "query_id", "id", "score", "task"],
            )

    return lists


def _merge(lists: DataFrame, k: int, *keys: Column | str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return lists.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, id, score): the k stored vectors with the highest inner product per query.

    Both inputs have the columns ``id`` (long) and ``vector`` (array of whole numbers). A query is not its own
    candidate; equal scores go to the smaller id. Queries with fewer candidates get all of
    them. Vectors of another length than the query's are no candidates. Rows with a null id or vector take
    no part, an empty input gives an empty result, and rows that repeat an id are candidates one
    by one. A repeated query is answered once; queries that share an id but not the vector each get their own ranks. Queries are handled in blocks of about ``QUERY_BLOCK`` rows, so neither Spark's
    driver nor a task ever holds more of them; each block costs one scan of ``vectors``.
    """
    spark = vectors.sparkSession
    vectors, queries = (df.select(F.col("id").cast("long"), F.col("vector").cast("array<long>")).dropna() for df in (vectors, queries))
    queries = stored(queries.distinct(), "search-queries")
    count = queries.count()
    blocks = max(1, ceil(count / QUERY_BLOCK))
    lists, first = spark.createDataFrame([], LISTS), 0
    for number in range(blocks if count else 0):
        block = queries.filter(F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)) == number).toArrow()
        held = [x for batch in block.combine_chunks().to_batches() for x in _matrices(batch)]
        lists = lists.unionByName(vectors.mapInArrow(_search(spark.sparkContext.broadcast(held), k, first), LISTS))
        first += block.num_rows
    branches = _merge(lists, k, "query", F.floor(F.col("task") / MERGE_WIDTH)).drop("rank")
    return _merge(branches, k, "query").select("query_id", F.col("rank").cast("int"), "id", "score")
