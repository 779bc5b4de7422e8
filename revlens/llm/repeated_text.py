"""Removal of long byte strings that occur more than once in a set of texts.

Every string of ``LENGTH`` bytes has an anchor: the place of the smallest hash among its short
substrings. Equal strings have equal anchors, so only texts around anchors that occur twice need a closer look, and
where the whole surroundings of two anchors agree, none at all. What is left, the edges of
repeated passages, is gathered by anchor and sorted: a suffix array is built over one bucket of
anchors at a time. A difference cover picks sample positions whose suffixes are ranked first;
suffixes that agree in their first bytes are told apart by the rank of the next sample, so that sorting
never looks further into the text. Neighbours in the array that share ``LENGTH`` bytes are repeats.

Passages can also be measured in words, since many words may take few bytes. Runs of words have anchors too, and go
the same way; around an anchor that is left, they are compared by hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from revlens.storage import stored, stored_briefly

LENGTH = 400
# Bytes of the substrings whose hashes choose the anchors.
ANCHOR = 100
# Distances between members of the cover give every remainder of the period.
PERIOD, COVER = 7, (0, 1, 3)
# Bytes of text that one suffix array is built over, or whose words are compared at once, about.
BUCKET_BYTES = 400_000
# Anchors with more different surroundings are compared by the hashes of their strings, wherever those lie.
CROWD = 1000

# A fixed odd multiplier, its inverse modulo 2**64, and a random value for each byte.
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, np.uint64)
_POSITION_BITS = 28
# Columns with places in a text.
_PLACES = {"first", "start", "end", "at"}
# A range of bytes is packed into one number, with its end in the low bits.
_END_BITS = 32

_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Bytes of letters and digits; all others may surround a word without belonging to it.
_INNER = (np.arange(256) >= 128) | np.array([chr(c).isalnum() for c in range(256)])


def _powers(factor: int, count: int, kept: dict[int, np.ndarray] = {}) -> np.ndarray:
    """The powers 0 to count - 1 of a factor modulo 2**64, kept for later calls."""
    if factor not in kept or len(kept[factor]) < count:
        values = np.full(max(count, 65536), factor, np.uint64)
        values[0] = 1
        kept[factor] = np.multiply.accumulate(values)
    return kept[factor][:count]


class Hashes:
    """Hashes of any part of a text or of a row of random values, from running sums."""

    def __init__(self, text: bytes | np.ndarray) -> None:
        values = text if isinstance(text, np.ndarray) else _BYTES[np.frombuffer(text, np.uint8)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_FACTOR, len(text)), dtype=np.uint64)])
        self.back = _powers(_INVERSE, len(text) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self.sums[ends] - self.sums[starts]) * self.back[starts]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(29))


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from minima running to and from fixed borders."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    onwards = np.minimum.accumulate(blocks, axis=1).ravel()
    backwards = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backwards[:count], onwards[width - 1 : width - 1 + count])


def _shared_minima(values: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """(first, last, at): the ``width`` neighbours from each place between ``first`` and ``last`` are smallest at ``at``."""
    # The place in the low bits makes the first of equal values the smallest.
    low = np.uint64(2**_POSITION_BITS - 1)
    chosen = (_window_minima((values & ~low) | np.arange(len(values), dtype=np.uint64), width) & low).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(chosen)) + 1])
    last = np.concatenate([first[1:] - 1, [len(chosen) - 1]])
    return first, last, chosen[first]


def _words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends, without the punctuation around it."""
    codes = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[codes], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    is_inner = _INNER[codes]
    wrapped = np.flatnonzero(~(is_inner[starts] & is_inner[ends - 1]))
    if len(wrapped):
        inner = np.flatnonzero(is_inner)
        low, high = np.searchsorted(inner, starts[wrapped]), np.searchsorted(inner, ends[wrapped])
        some = low < high
        starts[wrapped[some]], ends[wrapped[some]] = inner[low[some]], inner[high[some] - 1] + 1
    return starts, ends


def anchors(text: bytes, words: int | None = None, strings: bool = True, long: bool = False) -> list[tuple[np.ndarray, ...]]:
    """(start, end, at, anchor, around): all strings between the bytes ``start`` and ``end`` share the anchor at ``at``.

    ``anchor`` is the hash of the anchor's substring, ``around`` that of all bytes of these strings.
    With ``words``, the same follows for runs of that many words, where ``at`` is -1; without ``strings``, for these alone.
    ``long`` anchors are nearly as long as the strings, so that fewer strings share one.
    """
    found, hashes = [], Hashes(text)
    if strings and len(text) >= LENGTH:
        size = LENGTH - LENGTH // 12 if long else ANCHOR
        places = np.arange(len(text) - size + 1)
        values = hashes.of(places, places + size)
        first, last, at = _shared_minima(values, LENGTH - size + 1)
        around = hashes.of(first, last + LENGTH) + (at - first).astype(np.uint64) * np.uint64(_FACTOR)
        found.append((first, last + LENGTH, at, values[at].view(np.int64), around.view(np.int64)))
    if words:
        starts, ends = _words(text)
        if len(starts) >= words:
            hashes, size = Hashes(hashes.of(starts, ends)), words - words // 12 if long else -(-words // 4)
            places = np.arange(len(starts) - size + 1)
            values = hashes.of(places, places + size)
            first, last, at = _shared_minima(values, words - size + 1)
            around = hashes.of(first, last + words)
            found.append((starts[first], ends[last + words - 1], np.full(len(at), -1), values[at].view(np.int64), around.view(np.int64)))
    return found


def _anchor_lister(words: int | None, strings: bool, long: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, *found) for key, text in zip(batch.column(0).to_pylist(), batch.column(1)) for found in anchors(text.as_py(), words, strings, long)]
            if rows:
                keys, *columns = zip(*rows)
                yield _batch_of(text_key=np.repeat(np.array(keys, np.int64), [len(c) for c in columns[0]]), **dict(zip(("start", "end", "at", "anchor", "around"), map(np.concatenate, columns))))

    return list_anchors


def _batch_of(**columns: np.ndarray) -> pa.RecordBatch:
    """A batch whose places in texts are integers and whose hashes are long integers."""
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int32 if name in _PLACES else np.int64)) for name, c in columns.items()], names=list(columns))


def _cover_ranks(text: np.ndarray, size: int) -> np.ndarray:
    """The rank of each cover position's suffix, by ``LENGTH`` bytes at least; 0 elsewhere and past the end."""
    ranks = np.zeros(len(text) + PERIOD * 128, np.int64)
    sample = np.flatnonzero(np.isin(np.arange(size) % PERIOD, COVER))
    keys, known = _first_bytes(text, sample), PERIOD
    while True:
        ranks[sample] = np.unique(keys, return_inverse=True)[1] + 1
        if known >= LENGTH:
            return ranks
        keys = (ranks[sample] << 32) | ranks[sample + known]
        known *= 2


def _first_bytes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    key = np.zeros(len(starts), np.int64)
    for i in range(PERIOD):
        key = (key << 8) | text[starts + i]
    return key


def repeated_strings(bucket: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Where the repeated strings of each member of a bucket start and end, with an end of -1 if it has none.

    A member is (group, distance from its text's start to the anchor, text). Only members of a group can share
    strings. Texts are laid out so that anchors fall on multiples of the period: equal strings of
    a group then lie equally far before the next cover position, whose rank settles their order.
    """
    starts, size = [], 0
    for _, at, part in bucket:
        size += -(size + at) % PERIOD
        starts.append(size)
        size += len(part)
    text = np.zeros(size + PERIOD, np.uint8)
    for start, (_, _, part) in zip(starts, bucket):
        text[start : start + len(part)] = np.frombuffer(part, np.uint8)
    ranks = _cover_ranks(text, size)
    counts = np.array([len(part) - LENGTH + 1 for _, _, part in bucket])
    member = np.repeat(np.arange(len(bucket)), counts)
    offset = np.arange(len(member)) - np.repeat(np.cumsum(counts) - counts, counts)
    suffix = np.array(starts)[member] + offset
    group = np.array([g for g, _, _ in bucket])[member]
    from_anchor = np.array([at for _, at, _ in bucket])[member] - offset
    # Inside a group, strings at unlike distances from the anchor differ; that and the first bytes make the buckets to sort.
    ahead = np.array([min((c - r) % PERIOD for c in COVER) for r in range(PERIOD)])[suffix % PERIOD]
    order = np.lexsort((ranks[suffix + ahead], _first_bytes(text, suffix), from_anchor, group))
    a, b = order[:-1], order[1:]
    near = np.flatnonzero((group[a] == group[b]) & (from_anchor[a] == from_anchor[b]))
    views = np.lib.stride_tricks.sliding_window_view(text, LENGTH)
    repeated = np.zeros(len(suffix), bool)
    for at in range(0, len(near), 8192):
        pair = near[at : at + 8192]
        same = (views[suffix[a[pair]]] == views[suffix[b[pair]]]).all(axis=1)
        repeated[a[pair[same]]] = repeated[b[pair[same]]] = True
    first, last = np.full(len(bucket), 2**31 - 1), np.full(len(bucket), -1)
    np.minimum.at(first, member[repeated], offset[repeated])
    np.maximum.at(last, member[repeated], offset[repeated])
    return first, np.where(last < 0, -1, last + LENGTH)


def _runs_of_parts(parts: list[bytes], words: int) -> tuple[np.ndarray, ...]:
    """(member, start, end, run): every run of ``words`` words of each part, with its place there and its hash."""
    text, sizes = b" ".join(parts), np.array([len(part) + 1 for part in parts])
    begins = np.cumsum(sizes) - sizes
    starts, ends = _words(text)
    member = np.searchsorted(begins, starts, "right") - 1
    places = np.arange(max(0, len(starts) - words + 1))
    places = places[member[places] == member[places + words - 1]]
    runs = Hashes(Hashes(text).of(starts, ends)).of(places, places + words)
    member = member[places]
    return member, starts[places] - begins[member], ends[places + words - 1] - begins[member], runs.view(np.int64)


def repeated_runs(bucket: list[tuple[int, int, bytes]], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The same as ``repeated_strings`` for runs of words; equal ones have equal anchors, so groups do not matter."""
    member, start, end, run = _runs_of_parts([part for _, _, part in bucket], words)
    _, kind, times = np.unique(run, return_inverse=True, return_counts=True)
    again = times[kind] > 1
    first, last = np.full(len(bucket), 2**31 - 1), np.full(len(bucket), -1)
    np.minimum.at(first, member[again], start[again])
    np.maximum.at(last, member[again], end[again])
    return first, last


def _bucket_sorter(words: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares one bucket after another of rows (anchor, text_key, start, at, part) in order of anchor."""

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, rows, size, group, anchor = [], [], 0, 0, None

        def finished() -> pa.RecordBatch:
            first, last = repeated_runs(bucket, words) if words else repeated_strings(bucket)
            found = np.flatnonzero(last >= 0)
            keys, begins = np.array([k for k, _ in rows], np.int64)[found], np.array([b for _, b in rows])[found]
            return _batch_of(text_key=keys, start=begins + first[found], end=begins + last[found])

        for batch in batches:
            for next_anchor, key, start, at, part in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if next_anchor != anchor:
                    if size > BUCKET_BYTES:
                        yield finished()
                        bucket, rows, size = [], [], 0
                    anchor, group = next_anchor, group + 1
                bucket.append((group, at - start, part))
                rows.append((key, start))
                size += len(part)
        if bucket:
            yield finished()

    return sort_buckets


def _string_lister(words: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lists the strings, or runs of words, of rows (text_key, start, part) with their hashes."""

    def list_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, first, part in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if words:
                    _, start, end, string = _runs_of_parts([part], words)
                else:
                    start = np.arange(len(part) - LENGTH + 1)
                    end = start + LENGTH
                    string = Hashes(part).of(start, end).view(np.int64)
                yield _batch_of(text_key=np.full(len(start), key), first=np.full(len(start), first), start=first + start, end=first + end, string=string)

    return list_strings


def repeated_ranges(texts: DataFrame, crowd: int = CROWD, words: int | None = None, strings: bool = True, long: bool = False) -> DataFrame:
    """(text_key, strings, all): the byte ranges of each text that repeated strings cover, and those that repeated runs of ``words`` words cover as well.

    ``texts`` has a 64-bit hash ``text_key`` of each text and the text as ``data`` (binary). Ranges are packed,
    in order and apart. Texts without any are left out. White space and punctuation between words make no difference.
    ``strings`` and ``long`` are those of ``anchors``.
    """
    with ExitStack() as copies:
        # Each copy is needed only until the ranges are written.
        brief = lambda df, purpose: copies.enter_context(stored_briefly(df, purpose))
        found = brief(texts.mapInArrow(_anchor_lister(words, strings, long), "text_key long, start int, end int, at int, anchor long, around long"), "anchors")
        # One row for each different surroundings of an anchor, with one text that holds it.
        one = F.min(F.struct("text_key", "start", "end", "at")).alias("one")
        with stored_briefly(found.groupBy("anchor", "around").agg(F.count("*").alias("copies"), one), "anchor-kinds") as kinds:
            often = kinds.groupBy("anchor").agg(F.sum("copies").alias("times"), F.count("*").alias("kinds"), F.min("copies").alias("fewest")).filter("times > 1")
            often = brief(often, "anchors-repeated")
            kinds = brief(kinds.join(often, "anchor").select("anchor", "around", "copies", "kinds", "fewest", "one.*"), "anchor-kinds-repeated")
        whole = found.join(kinds.filter("copies > 1").select("anchor", "around"), ["anchor", "around"], "left_semi")
        ranges = [whole.select("text_key", "start", "end", (F.col("at") < 0).alias("in_words"))]

        # Surroundings that occur once may still share some strings with others of their anchor.
        open_kinds = kinds.filter("kinds > 1 AND fewest = 1")
        wanted = open_kinds.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "start", "end", "at", "kinds")).alias("places"))
        holders = texts.join(brief(wanted, "anchor-places"), "text_key").select("text_key", "data", F.explode("places").alias("p"))
        parts = holders.select("text_key", "p.*", F.expr("substring(data, p.start + 1, p.end - p.start)").alias("part"))
        # Copies of a text give the same parts, of which one is enough.
        parts = brief(parts.select("anchor", "text_key", "start", "at", "part", "kinds").distinct(), "anchor-parts")
        for count in [None] * strings + [words] * bool(words):
            own = parts.filter(F.col("at") < 0 if count else F.col("at") >= 0)
            dealt = own.filter(F.col("kinds") <= crowd).select("anchor", "text_key", "start", "at", "part").repartition("anchor").sortWithinPartitions("anchor")
            ranges.append(dealt.mapInArrow(_bucket_sorter(count), "text_key long, start int, end int").withColumn("in_words", F.lit(bool(count))))

            # An anchor amid very many different surroundings would fill one task. Longer anchors divide them.
            crowded = own.filter(F.col("kinds") > crowd).select("text_key", F.col("start").alias("first"), "part")
            if crowded.isEmpty():
                continue
            if not long:
                crowded = brief(crowded.withColumn("part_key", F.xxhash64("text_key", "first")), "crowded-parts")
                inner = repeated_ranges(crowded.select(F.col("part_key").alias("text_key"), F.col("part").alias("data")), crowd, count, not count, True)
                inner = inner.select(F.col("text_key").alias("part_key"), F.explode("all").alias("range")).join(crowded, "part_key")
                start, end = F.shiftright("range", _END_BITS), F.col("range").bitwiseAND(2**_END_BITS - 1)
                ranges.append(inner.select("text_key", (F.col("first") + start).cast("int").alias("start"), (F.col("first") + end).cast("int").alias("end"), F.lit(bool(count)).alias("in_words")))
                continue
            # What is still crowded is counted string by string, wherever the strings are.
            listed = crowded.mapInArrow(_string_lister(count), "text_key long, first int, start int, end int, string long")
            repeated = brief(listed.groupBy("string").count().filter("count > 1").select("string"), "crowded-strings")
            found_again = listed.join(repeated, "string", "left_semi").groupBy("text_key", "first").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            ranges.append(found_again.select("text_key", "start", "end", F.lit(bool(count)).alias("in_words")))

        packed = F.shiftleft(F.col("start").cast("long"), _END_BITS) + F.col("end")
        sets = (F.collect_set(F.when(F.col("in_words") == in_words, packed)).alias(name) for name, in_words in (("strings", False), ("passages", True)))
        found = reduce(DataFrame.unionByName, ranges).groupBy("text_key").agg(*sets)
        return stored(found.select("text_key", _united("strings").alias("strings"), _united(F.concat("strings", "passages")).alias("all")), "repeated-ranges")


@F.pandas_udf(ArrayType(LongType()))
def _united(ranges: pd.Series) -> pd.Series:
    """Packed ranges in order, with one in place of those that overlap or touch."""

    def of(packed: np.ndarray) -> np.ndarray:
        packed = np.sort(packed)
        start, end = packed >> _END_BITS, np.maximum.accumulate(packed & (2**_END_BITS - 1))
        breaks = np.flatnonzero(start[1:] > end[:-1])
        first, last = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(packed) - 1]])
        return (start[first] << _END_BITS) | end[last]

    return ranges.map(lambda packed: of(packed) if len(packed) else packed)


def _without(data: Column, ranges: Column, with_text: bool) -> Column:
    """What is left of each text without the given ranges, which are packed, in order and apart."""
    result = StructType().add("n_bytes", LongType()).add("n_removed", LongType()).add("n_spans", LongType()).add("kept_sha256", StringType())
    if with_text:
        result = result.add("kept", StringType())

    @F.pandas_udf(result)
    def cut(data: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, covered in zip(data, ranges):
            text, covered = text or b"", () if covered is None else covered.tolist()
            kept, end, removed = [], 0, 0
            for packed in covered:
                start, stop = packed >> _END_BITS, packed & (2**_END_BITS - 1)
                kept.append(text[end:start])
                removed += stop - start
                end = stop
            rest = b"".join([*kept, text[end:]])
            rows.append((len(text), removed, len(covered), hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "ignore"))[: len(result)])
        return pd.DataFrame(rows, columns=result.names)

    # Most texts lose nothing, and need not be sent to Python.
    text = data.cast("string")
    whole = (F.coalesce(F.size(ranges), F.lit(0)) <= 0) & F.is_valid_utf8(text)
    none = F.lit(0).cast("long")
    values = [F.octet_length(data).cast("long"), none, none, F.sha2(data, 256), text]
    untouched = F.struct(*(value.alias(name) for value, name in zip(values, result.names)))
    return F.when(whole, untouched).otherwise(cut(F.when(~whole, data), ranges))


def remove_repeats(documents: DataFrame, text_column: str = "text", with_text: bool = True, crowd: int = CROWD, words: int | None = None, strings: str | None = None) -> DataFrame:
    """``documents`` with a column ``repeats``: (n_bytes, n_removed, n_spans, kept_sha256, kept).

    Each byte covered by a string of ``LENGTH`` bytes that also starts anywhere else, in the same text or another, is
    removed; ``n_spans`` counts the unbroken removed runs, ``kept`` is the remaining text,
    without characters that lost some of their bytes (left out if ``with_text`` is false).
    Strings never cross texts. A null text counts as empty; a repeated row is another text, so
    both lose what they share. All other columns are returned as they are. Anchors with more than ``crowd`` different
    surroundings are handled string by string, with the same result.

    With ``words``, every passage of that many words that occurs again is removed as well, however few bytes it has.
    ``strings`` names a further column, which tells the same as ``repeats`` (without ``kept``) for the repeated strings alone.
    """
    data = F.coalesce(F.col(text_column).cast("binary"), F.lit("").cast("binary"))
    texts = documents.select(F.xxhash64(data).alias("text_key"), data.alias("data"))
    ranges = repeated_ranges(texts, crowd, words)
    joined = documents.select(F.struct("*").alias("row"), F.xxhash64(data).alias("text_key")).join(ranges, "text_key", "left")
    kept = (F.col("row")[name].alias(name) for name in documents.columns if name not in ("repeats", strings))
    data = F.coalesce(F.col(f"row.{text_column}").cast("binary"), F.lit("").cast("binary"))
    alone = [_without(data, F.col("strings"), False).alias(strings)] if strings else []
    return joined.select(*kept, _without(data, F.col("all"), with_text).alias("repeats"), *alone)
