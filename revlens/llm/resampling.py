"""Drawing the documents that look most like a set of target texts.

Texts are described by how often their words and runs of words fall into each of a fixed number of buckets. A document's
weight is the mean, over its runs, of how much more often their buckets occur in the target than in all
documents; random noise of a fixed distribution (Gumbel) turns the highest sums into a draw without replacement.

A run's bucket comes from its CRC-32. Each text is scanned once, with its words set apart by single spaces, and the CRC
up to the end of every word is kept. CRCs are linear over GF(2): appending n bytes changes an earlier CRC in
a way that depends on n alone, so that two of the kept values give the CRC of any run of words between them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from revlens.operators.ranking import global_positions
from revlens.storage import stored

LONGEST_RUN = 2
BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 25
SEED = 7
# Bytes of text that are handled at once, about; longer texts are cut between words.
PART = 2**20
# Gains and noise are whole thousandths.
UNIT = 1000

# A-Z in lower case, a space for every other ASCII character that is no letter or digit.
_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def _applied(table: np.ndarray, row: np.ndarray | int, crcs: np.ndarray) -> np.ndarray:
    """Each CRC changed by the linear map in the given row of ``table``, which holds the image of each of its four bytes."""
    return table[row, 0, crcs & 255] ^ table[row, 1, crcs >> 8 & 255] ^ table[row, 2, crcs >> 16 & 255] ^ table[row, 3, crcs >> 24]


def _shift_tables(digits: int = 6) -> list[np.ndarray]:
    """For each digit of a length in base 64, the maps that append that many zero bytes to a CRC."""
    values = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    step = np.array([[crc32(b"\0", int(v)) ^ crc32(b"\0") for v in row] for row in values], np.uint32)
    tables = []
    for _ in range(digits):
        maps = [values]
        for _ in range(64):
            maps.append(_applied(step[None], 0, maps[-1]))
        tables.append(np.stack(maps[:64]))
        step = maps[64]
    return tables


_SHIFTS = _shift_tables()


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What each CRC adds, by exclusive or, to the CRC of a text that goes on for ``lengths`` more bytes."""
    crcs, rest, lengths = crcs.copy(), np.arange(len(crcs)), lengths.copy()
    for table in _SHIFTS:
        crcs[rest] = _applied(table, lengths[rest] & 63, crcs[rest])
        lengths >>= 6
        rest = np.flatnonzero(lengths)
        if not len(rest):
            break
    return crcs


def word_runs(words: list[bytes], longest: int) -> Iterator[np.ndarray]:
    """The CRC-32 of every run of 1, 2, ... ``longest`` words joined by spaces, by the run's first word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    # A space goes before each word, the first one too.
    up_to = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
    before = shifted(up_to[:-1], np.ones(len(words), np.int64)) ^ np.uint32(crc32(b" "))
    ends = np.cumsum(lengths + 1)
    for count in range(1, min(longest, len(words)) + 1):
        runs = len(words) - count + 1
        yield up_to[count:] ^ shifted(before[:runs], ends[count - 1 :] - (ends - lengths)[:runs])


def _parts(texts: Iterable[bytes], overlap: int) -> Iterator[tuple[list[bytes], np.ndarray, int]]:
    """(words, owners, seen): all words in parts of bounded size, each with the number of its text.

    The first ``seen`` words of a part are the last ones of the part before it.
    """
    words, owners, size, seen = [], [np.zeros(0, np.int64)], 0, 0
    for number, text in enumerate(texts):
        plain, at = text.translate(_PLAIN), 0
        while at < len(plain):
            border = plain.find(b" ", at + PART)
            end = border if border >= 0 else len(plain)
            found = plain[at:end].split()
            words += found
            owners.append(np.full(len(found), number))
            size, at = size + end - at, end
            if size >= PART:
                owner = np.concatenate(owners)
                yield words, owner, seen
                seen = min(overlap, len(words))
                words, owners, size = words[len(words) - seen :], [owner[len(owner) - seen :]], 0
    yield words, np.concatenate(owners), seen


def _buckets(batch: pa.RecordBatch, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, owners, buckets) of all runs of words in the texts of a batch's last column."""
    texts = (text.as_py() or b"" for text in batch.column(batch.num_columns - 1))
    for words, owners, seen in _parts(texts, longest - 1):
        for count, crcs in enumerate(word_runs(words, longest), 1):
            last = np.arange(count - 1, len(words))
            whole = (owners[: len(crcs)] == owners[last]) & (last >= seen)
            yield count, owners[last[whole]], crcs[whole] % np.uint32(buckets)


def bucket_counts(texts: DataFrame, text_column: str = "text", longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket; a table of that fixed size reaches the driver."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in _buckets(batch, longest, buckets):
                counts += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["bucket", "runs"])

    rows = texts.select(F.col(text_column).cast("binary")).mapInArrow(counted, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs")).collect()
    counts = np.zeros(buckets, np.int64)
    for bucket, runs in rows:
        counts[bucket] = runs
    return counts


def bucket_gains(everywhere: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how much each bucket is more frequent in the target, as a logarithm in thousandths; every bucket counts once more than found."""
    ahead, behind = float(everywhere.sum() + len(everywhere)), float(target.sum() + len(target))
    return np.array([floor(UNIT * log((t + 1) * ahead / ((s + 1) * behind))) for s, t in zip(everywhere.tolist(), target.tolist())], np.int64)


def _noise(identity: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same in every run for the same id and seed."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(identity.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-UNIT * F.log(-F.log(uniform)))


def resample(
    documents: DataFrame,
    target: DataFrame,
    id_column: str,
    text_column: str = "text",
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    longest: int = LONGEST_RUN,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """(id, n_features, weight, score, rank) of every row of ``documents``; the drawn ones have a rank.

    ``target`` holds the wanted texts in a column named like that of the documents. Of the documents with at least
    ``min_words`` words, ``percent`` in a hundred are drawn, highest score first and equal scores by smaller id. Words
    are runs of letters and digits, A-Z in lower case, and of characters beyond ASCII. Null and empty texts have no
    features and the weight 0. Rows that repeat an id are scored one by one; a missing id sorts first.
    Without target texts every document is weighed against an even spread.
    """
    everywhere, wanted = (bucket_counts(texts, text_column, longest, buckets) for texts in (documents, target))
    gains = bucket_gains(everywhere, wanted).astype(np.float64)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, runs, total = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for count, owners, found in _buckets(batch, longest, buckets):
                of_each = np.bincount(owners, minlength=batch.num_rows)
                runs += of_each
                words += of_each if count == 1 else 0
                total += np.bincount(owners, gains[found], batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, runs, total // np.maximum(runs, 1)))], names=["id", "words", "n_features", "weight"])

    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    weights = rows.mapInArrow(weighed, f"id {kind}, words long, n_features long, weight long")
    scored = stored(weights.withColumn("score", F.col("weight") + _noise(F.col("id"), seed)).withColumn("enough", F.col("words") >= min_words), "resampling-scores")
    drawn = scored.filter("enough").count() * percent // 100
    placed = global_positions(scored, [F.desc("enough"), F.desc("score"), F.col("id")], "place")
    return placed.select(F.col("id").alias(id_column), "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).cast("long").alias("rank"))
