"""Ranked full-text search by dense blocked matrix products.

Every document is scored for every item by the terms that they share: rare terms weigh more, and repeating a
term helps less and less, the longer the document the less. Documents are first cut down to the terms that occur in any
item. Their impacts then form one dense tile after another, which is multiplied with the term weights of a
tile of items over these items' own vocabulary. All factors are whole numbers, so sums in double precision are
exact as long as they stay below 2**53; wider vocabularies are summed in parts. The best documents of each
tile are selected with all their ties, and the short lists of all tasks are merged over two levels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from revlens.operators.ranking import top_k_per_group
from revlens.storage import stored

# Items, and bytes of their texts, that one pass over the documents answers.
ITEM_BLOCK, ITEM_BYTES = 8192, 8_000_000
# Sizes of the tiles: items, documents and terms.
ITEM_TILE, DOCUMENT_TILE, TERM_TILE = 64, 1024, 4096
# Lists per item that the first merging level brings together.
MERGE_WIDTH = 16
# Bytes of text whose terms are listed at once.
PART = 2**20
# Whole numbers up to this size are exact in double precision.
EXACT = 2**53

# Impacts are below IMPACT / 1000; length counts for LENGTH_PERCENT in a hundred of the dampening.
IMPACT, DAMPENING, LENGTH_PERCENT = 10**9, 8, 90
WEIGHT_UNIT = 1000

# A-Z in lower case, a space for every other ASCII character that is no letter or digit.
_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def term_counts(text: bytes | None) -> Counter[bytes]:
    """How often each term occurs in a text; long texts are cut between terms, so that few of them are held at once."""
    plain, counts, at = (text or b"").translate(_PLAIN), Counter(), 0
    while at < len(plain):
        border = plain.find(b" ", at + PART)
        end = border if border >= 0 else len(plain)
        counts.update(plain[at:end].split())
        at = end
    return counts


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def _item_terms(vocabulary):
    """Cuts documents down to (id, length, terms, times) with the numbers of the terms that any item holds."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = vocabulary.value
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in batch.column(1):
                counts = term_counts(text.as_py())
                found = [(numbers[term], count) for term, count in counts.items() if term in numbers]
                pairs = np.array(found, np.int64).reshape(-1, 2)
                lengths.append(counts.total())
                terms.append(pairs[:, 0])
                times.append(pairs[:, 1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), _lists(terms), _lists(times)], names=["id", "length", "terms", "times"])

    return listed


def _tile_scores(rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, count: int, items: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """The scores of ``count`` documents for a tile of items, each given by its terms' numbers."""
    vocabulary, column = np.unique(np.concatenate(items), return_inverse=True)
    owner = np.repeat(np.arange(len(items)), [len(item) for item in items])
    scores = np.zeros((count, len(items)), np.int64)
    if not len(vocabulary):
        return scores
    width = min(TERM_TILE, max(1, EXACT // (IMPACT // 1000 * max(1, int(weights.max(initial=1))))))
    place = np.searchsorted(vocabulary, terms)
    known = np.flatnonzero(vocabulary[np.minimum(place, len(vocabulary) - 1)] == terms)
    for start in range(0, len(vocabulary), width):
        mine, theirs = known[place[known] // width == start // width], column // width == start // width
        documents = np.zeros((count, min(width, len(vocabulary) - start)))
        documents[rows[mine], place[mine] - start] = impacts[mine]
        wanted = np.zeros((documents.shape[1], len(items)))
        wanted[column[theirs] - start, owner[theirs]] = weights[vocabulary[column[theirs]]]
        scores += (documents @ wanted).astype(np.int64)
    return scores


def _best(items: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best entries of each item: highest score, then smallest id."""
    order = np.lexsort((ids, -scores, items))
    sorted_items = items[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_items, sorted_items, side="left") < k]


def _search(block, documents: int, length: int, k: int):
    """Each task's k best documents for every broadcast item, among ``documents`` with ``length`` terms in all."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        item_ids, items, weights = block.value
        kept = [tuple(np.zeros(0, np.int64) for _ in range(3)) for _ in range(0, max(1, len(items)), ITEM_TILE)]
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENT_TILE):
                tile = batch.slice(at, DOCUMENT_TILE)
                ids, lengths = (tile.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                terms, times = (tile.column(i).flatten().to_numpy(zero_copy_only=False) for i in (2, 3))
                rows = np.repeat(np.arange(len(ids)), tile.column(2).value_lengths().to_numpy(zero_copy_only=False))
                dampening = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * documents // length
                impacts = IMPACT * times // (1000 * times + DAMPENING * dampening[rows])
                for number, first in enumerate(range(0, len(items), ITEM_TILE)):
                    scores = _tile_scores(rows, terms, impacts, len(ids), items[first : first + ITEM_TILE], weights)
                    # All ties of the last place stay, and ids settle them below.
                    place = max(0, len(ids) - k)
                    least = np.maximum(np.partition(scores, place, axis=0)[place], 1)
                    document, item = np.nonzero(scores >= least)
                    found = (item + first, ids[document], scores[document, item])
                    found = tuple(np.concatenate(x) for x in zip(kept[number], found))
                    best = _best(*found, k)
                    kept[number] = tuple(x[best] for x in found)
        item, ids, scores = (np.concatenate(x) for x in zip(*kept))
        task = np.full(len(item), TaskContext.get().partitionId(), np.int32)
        columns = [pa.array(item), item_ids.take(pa.array(item)), pa.array(ids), pa.array(scores), pa.array(task)]
        yield pa.RecordBatch.from_arrays(columns, names=["item", "item_id", "id", "score", "task"])

    return searched


def _answer(documents: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """The k best documents of each item in a block, stored."""
    context = documents.sparkSession.sparkContext
    terms = [sorted(term_counts(text)) for text in items.column("text").to_pylist()]
    numbers = {term: number for number, term in enumerate(sorted(set().union(*terms)))}
    vocabulary = context.broadcast(numbers)
    listed = stored(documents.mapInArrow(_item_terms(vocabulary), "id long, length long, terms array<long>, times array<long>"), "item-terms")
    vocabulary.destroy()
    count, length = listed.filter("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    # One row at most for each term of the block.
    holders = np.zeros(len(numbers), np.int64)
    for term, n in listed.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([floor(WEIGHT_UNIT * log((2 * count + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    held = [np.array([numbers[term] for term in item], np.int64) for item in terms]
    block = context.broadcast((items.column("id").combine_chunks(), held, weights))
    lists = listed.filter(F.size("terms") > 0).mapInArrow(_search(block, count, length, k), "item long, item_id long, id long, score long, task int")
    order = [F.desc("score"), F.col("id")]
    branches = top_k_per_group(lists.withColumn("branch", F.floor(F.col("task") / MERGE_WIDTH)), ["item", "branch"], order, k).drop("rank")
    best = stored(top_k_per_group(branches, ["item"], order, k).select("item_id", F.col("rank").cast("int"), "id", "score"), "search-results")
    block.destroy()
    return best


def ranked_search(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(item_id, rank, id, score): the k documents with the highest score above 0 for each item, fewer if there are no more.

    Both inputs have the columns ``id`` (long) and ``text``. Terms are runs of letters and digits, A-Z in lower case, and of
    characters beyond ASCII. Equal scores go to the smaller id. A null or empty text has no terms: as an item it gets
    no rows, as a document it is never found. Rows without an id take no part. Rows that repeat an id are
    documents of their own; a repeated item is answered once, and items that share an id but not the text each get their own
    ranks. Items are handled in blocks of bounded size, each of which costs one pass over the documents.
    """
    documents, items = (df.select(F.col("id").cast("long"), F.col("text").cast("binary")).filter("id IS NOT NULL") for df in (documents, items))
    items = stored(items.filter("text IS NOT NULL").distinct(), "search-items")
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, ceil(count / ITEM_BLOCK), ceil(size / ITEM_BYTES))
    of_block = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    return reduce(DataFrame.unionByName, (_answer(documents, items.filter(of_block == number).toArrow(), k) for number in range(blocks)))
