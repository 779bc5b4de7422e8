"""SentencePiece encoding and decoding with a byte-pair model, by suffix-array matching.

The distinct words of a batch are laid end to end and indexed by a suffix array. Each piece of the vocabulary is looked up
by binary search, which gives all of its occurrences at once. Sorted by where they end, these edges are relaxed from left
to right: at every position exactly one piece can end the encoding of the text so far, the one that merging
would leave beside the piece before it. So the result is what repeated merging gives, without any merging.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# How the vocabulary writes a space.
SPACE = "▁"
NORMAL, BYTE = 1, 6
# Words whose pieces a worker remembers, at most, and documents it encodes at once.
REMEMBERED = 500_000
SLICE = 1000
# Words up to this many characters are relaxed side by side, longer ones on their own, in runs of so many edges.
SIDE_BY_SIDE = 64
EDGES = 2**16
# Times before the first and after the last merge; pairs of pieces are packed into one number.
NEVER, ALWAYS = np.inf, -1.0
PAIR_BITS = 20
# Bits for a character of the vocabulary: four of them make one number to sort by.
CODE_BITS = 15
UNICODE = 0x110000

_UNITS = re.compile(" +[^ ]*")


@dataclass
class Vocabulary:
    """What encoding needs to know of a model.

    ``right`` and ``left`` list, for every piece, the pieces at its right or left end from the whole piece inwards, each
    with the time when it appears and the time when it is merged into the next larger one.
    """

    text: list[bytes]
    codes: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    right: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    left: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _merge(piece: str, ranks: dict[str, float]) -> list[tuple[str, str, float, float]]:
    """The merges that build a piece from its characters: (left part, right part, time, rank)."""
    parts, done, time = list(piece), [], ALWAYS
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == NEVER:
            return []
        # A merge that only became possible through a later one happens right after it.
        time = max(time, rank)
        done.append((parts[at], parts[at + 1], time, rank))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return done


def _edge(piece: str, merges: list[tuple[str, str, float, float]], side: int) -> list[tuple[str, float, float, float]]:
    """The pieces at one end of a piece: (text, appears, merged at, rank of that merge)."""
    chain, end_time, end_rank = [], NEVER, NEVER
    for left, right, time, rank in reversed(merges):
        if left + right == piece:
            chain.append((piece, time, end_time, end_rank))
            piece, end_time, end_rank = (left, right)[side], time, rank
    return [*chain, (piece, ALWAYS, end_time, end_rank)]


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a SentencePiece byte-pair model with byte fallback and unchanged text."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    ranks = {p.piece: -p.score for p in model.pieces if p.type == NORMAL}
    number = {p.piece: i for i, p in enumerate(model.pieces)}
    merges = {piece: _merge(piece, ranks) for piece in ranks}
    usable = [piece for piece in ranks if len(piece) == 1 or merges[piece]]
    codes = {c: i + 1 for i, c in enumerate(sorted({c for piece in ranks for c in piece}))}
    table = np.zeros(UNICODE, np.int16)
    table[[ord(c) for c in codes]] = list(codes.values())
    longest = max(map(len, usable))
    spelled = np.zeros((len(usable), longest), np.int64)
    for row, piece in zip(spelled, usable):
        row[: len(piece)] = [codes[c] for c in piece]

    known = {number[p[:i]] << PAIR_BITS | number[p[i:]]: ranks[p] for p in ranks for i in range(1, len(p)) if p[:i] in ranks and p[i:] in ranks}
    pairs = np.array(sorted(known), np.int64)

    def ends(side: int) -> tuple[np.ndarray, ...]:
        chains = {number[p]: _edge(p, merges[p], side) for p in usable}
        deepest = max(map(len, chains.values()))
        table = [np.full((len(model.pieces) + 1, deepest), fill) for fill in (-1, ALWAYS, NEVER, NEVER)]
        for i, chain in chains.items():
            for j, (text, *times) in enumerate(chain):
                for column, value in zip(table, (number[text], *times)):
                    column[i, j] = value
        return tuple(table)

    def plain(p) -> bytes:
        return bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b""

    return Vocabulary(
        [plain(p) for p in model.pieces], table, spelled, np.array([len(p) for p in usable]), np.array([number[p] for p in usable]),
        np.array([number[f"<0x{b:02X}>"] for b in range(256)]), pairs, np.array([known[p] for p in pairs.tolist()]), ends(1), ends(0),
    )


def _stay_apart(first: np.ndarray, second: np.ndarray, words: Vocabulary) -> np.ndarray:
    """Whether merging leaves two neighbouring pieces as they are."""
    apart = np.ones(len(first), bool)
    a_ids, a_from, a_until, a_rank = words.right
    b_ids, b_from, b_until, b_rank = words.left
    for i in range(a_ids.shape[1]):
        some = np.flatnonzero(a_ids[first, i] >= 0)
        for j in range(b_ids.shape[1]) if len(some) else ():
            rows = some[(b_ids[second[some], j] >= 0) & apart[some]]
            f, s = first[rows], second[rows]
            pair = a_ids[f, i].astype(np.int64) << PAIR_BITS | b_ids[s, j].astype(np.int64)
            at = np.minimum(np.searchsorted(words.pairs, pair), len(words.pairs) - 1)
            hit = words.pairs[at] == pair
            rows, f, s, rank = rows[hit], f[hit], s[hit], words.pair_ranks[at[hit]]
            time = np.maximum(rank, np.maximum(a_from[f, i], b_from[s, j]))
            # Of equal merges the left one comes first.
            before_left = (time < a_until[f, i]) | ((time == a_until[f, i]) & (rank < a_rank[f, i]))
            before_right = (time < b_until[s, j]) | ((time == b_until[s, j]) & (rank <= b_rank[s, j]))
            apart[rows[before_left & before_right]] = False
    return apart


def _suffixes(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the ``depth`` characters from each of them on."""
    later = lambda ranks, step: np.concatenate([ranks[step:], np.zeros(min(step, len(ranks)), np.int64)])
    keys, known = sum(later(codes, i) << (CODE_BITS * (3 - i)) for i in range(4)), 4
    while known < depth:
        ranks = np.unique(keys, return_inverse=True)[1]
        keys, known = ranks << 32 | later(ranks, known), 2 * known
    return np.argsort(keys)


def _occurrences(codes: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """(start, row of the piece) of every occurrence of every piece."""
    depth = words.pieces.shape[1]
    order = _suffixes(codes, depth)
    views = np.lib.stride_tricks.sliding_window_view(np.concatenate([codes, np.zeros(depth, np.int64)]), depth)
    inside = np.arange(depth) < words.lengths[:, None]

    def bound(after: bool) -> np.ndarray:
        low, high = np.zeros(len(words.pieces), np.int64), np.full(len(words.pieces), len(order))
        while (open_ := low < high).any():
            middle = np.minimum((low + high) // 2, len(order) - 1)
            seen = views[order[middle]]
            differs = (seen != words.pieces) & inside
            at = differs.argmax(axis=1)
            row = np.arange(len(at))
            right = np.where(differs[row, at], seen[row, at] < words.pieces[row, at], after)
            low, high = np.where(open_ & right, middle + 1, low), np.where(open_ & ~right, middle, high)
        return low

    first = bound(False)
    counts = bound(True) - first
    piece = np.repeat(np.arange(len(counts)), counts)
    return order[np.arange(len(piece)) + np.repeat(first - np.cumsum(counts) + counts, counts)], piece


def _lasting_pairs(start: np.ndarray, end: np.ndarray, number: np.ndarray, words: Vocabulary) -> set[int]:
    """The packed pairs of neighbouring pieces that merging leaves apart, among edges sorted by their ends."""
    by_start = np.argsort(start, kind="stable")
    starts, found = start[by_start], []
    for at in range(0, len(end), EDGES):
        first, beyond = (np.searchsorted(starts, end[at : at + EDGES], side) for side in ("left", "right"))
        counts = beyond - first
        follower = by_start[np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)]
        found.append(np.unique(np.repeat(number[at : at + EDGES], counts) << PAIR_BITS | number[follower]))
    pairs = np.unique(np.concatenate(found))
    return set(pairs[_stay_apart(pairs >> PAIR_BITS, pairs & ((1 << PAIR_BITS) - 1), words)].tolist())


def _relax_long(edges: tuple[np.ndarray, ...], opens: set[int], last: np.ndarray, back: np.ndarray, words: Vocabulary) -> None:
    """Fill ``last`` and ``back`` at the ends of edges (start, size, number) that belong to long words starting at ``opens``."""
    start, size, number = edges
    order = np.argsort(start + size, kind="stable")
    start, number, end = start[order], number[order], (start + size)[order]
    unknown_id = len(words.text)
    known = number != unknown_id
    lasting = _lasting_pairs(start[known], end[known], number[known], words)
    # Views give and take plain numbers, which is much faster than indexing arrays one by one.
    piece_at, from_at = memoryview(last), memoryview(back)
    for at in range(0, len(end), EDGES):
        for s, e, n in zip(*(column[at : at + EDGES].tolist() for column in (start, end, number))):
            before = piece_at[s]
            if s in opens or before == unknown_id or (before >= 0 and (n == unknown_id or before << PAIR_BITS | n in lasting)):
                piece_at[e], from_at[e] = n, s


def encode_units(units: list[str], words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of all units in a row, and how many each has. A unit is a word after its spaces."""
    lengths = np.array([len(u) for u in units])
    starts = np.cumsum(lengths + 1) - lengths - 1
    points = np.frombuffer("\0".join([*units, ""]).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
    codes = words.codes[points].astype(np.int64)
    breaks = starts + lengths
    codes[breaks] = 0
    unit = np.repeat(np.arange(len(units)), lengths + 1)

    start, piece = _occurrences(codes, words)
    size, number = words.lengths[piece], words.ids[piece]
    # Characters outside the vocabulary stand alone and merge with nothing.
    unknown_id = len(words.text)
    unknown = np.setdiff1d(np.flatnonzero(codes == 0), breaks)
    start, size = np.concatenate([start, unknown]), np.concatenate([size, np.ones(len(unknown), np.int64)])
    number = np.concatenate([number, np.full(len(unknown), unknown_id)])
    last, back = np.full(len(points) + 1, -1), np.zeros(len(points) + 1, np.int64)
    is_long = lengths > SIDE_BY_SIDE
    alone = is_long[unit[start]]
    if alone.any():
        _relax_long((start[alone], size[alone], number[alone]), set(starts[is_long].tolist()), last, back, words)
        start, size, number = start[~alone], size[~alone], number[~alone]

    # Short numbers are sorted by counting.
    reached = (start + size - starts[unit[start]]).astype(np.uint16)
    order = np.argsort(reached, kind="stable")
    start, size, number, reached = start[order], size[order], number[order], reached[order]
    borders = np.searchsorted(reached, np.arange(1, SIDE_BY_SIDE + 2))
    opening = start == starts[unit[start]]
    for low, high in zip(borders, borders[1:]):
        before = last[start[low:high]]
        fits = opening[low:high] | (before == unknown_id) | ((before >= 0) & (number[low:high] == unknown_id))
        open_ = np.flatnonzero(~fits & (before >= 0))
        pairs, place = np.unique(before[open_] << PAIR_BITS | number[low:high][open_], return_inverse=True)
        fits[open_] = _stay_apart(pairs >> PAIR_BITS, pairs & ((1 << PAIR_BITS) - 1), words)[place]
        chosen = low + np.flatnonzero(fits)
        last[start[chosen] + size[chosen]], back[start[chosen] + size[chosen]] = number[chosen], start[chosen]

    on_path, at = np.zeros(len(points) + 1, bool), breaks[(lengths > 0) & ~is_long]
    from_at, passed = memoryview(back), memoryview(on_path)
    for begin, end in zip(starts[is_long].tolist(), breaks[is_long].tolist()):
        while end > begin:
            passed[end] = True
            end = from_at[end]
    while len(at):
        on_path[at] = True
        at = back[at]
        at = at[at > starts[unit[at]]]
    ends = np.flatnonzero(on_path)
    found, owner = last[ends], unit[ends]
    # A character without a piece becomes the pieces of its bytes.
    lone = np.flatnonzero(found == unknown_id)
    spelled = {p: words.byte_ids[list(chr(p).encode())] for p in np.unique(points[ends[lone] - 1]).tolist()}
    parts = [spelled[p] for p in points[ends[lone] - 1].tolist()]
    times = np.ones(len(found), np.int64)
    times[lone] = [len(p) for p in parts]
    pieces = np.repeat(found, times)
    if parts:
        pieces[pieces == unknown_id] = np.concatenate(parts)
    return pieces.astype(np.int32), np.bincount(owner, times, len(units)).astype(np.int64)


class Encoder:
    """Encodes texts and remembers the words that it has met."""

    def __init__(self, words: Vocabulary) -> None:
        self.words = words
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pieces, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The piece numbers of each text."""
        split = [_UNITS.findall(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self.forget()
        fresh = list(dict.fromkeys(u for units in split for u in units if u not in self.known))
        if fresh:
            pieces, counts = encode_units(fresh, self.words)
            self.known.update(zip(fresh, range(len(self.counts), len(self.counts) + len(fresh))))
            self.pieces, self.counts = np.concatenate([self.pieces, pieces]), np.concatenate([self.counts, counts])
        begins = np.cumsum(self.counts) - self.counts
        result = []
        for units in split:
            rows = np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))
            counts = self.counts[rows]
            result.append(self.pieces[np.arange(counts.sum()) + np.repeat(begins[rows] - np.cumsum(counts) + counts, counts)])
        return result


def decode(pieces: np.ndarray, words: Vocabulary) -> str:
    """The text of piece numbers, without the space that encoding puts in front."""
    return b"".join(map(words.text.__getitem__, pieces.tolist()))[1:].decode("utf-8", "replace")


def encode_documents(documents: DataFrame, model_path: str, id_column: str, text_column: str = "text") -> DataFrame:
    """(id, pieces, restored) for every row of ``documents``.

    ``restored`` tells whether decoding gives the text back; it does unless the text holds the character that stands for a
    space in the vocabulary. Null and empty texts have no pieces. Repeated rows are encoded alike; other columns are ignored.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = dict(texts.dtypes)["id"]
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_vocabulary(model_path))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                plain = part.column(1).to_pylist()
                found = encoder.encode(plain)
                offsets = np.concatenate([[0], np.cumsum([len(p) for p in found])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
                restored = pa.array([decode(p, encoder.words) == text for p, text in zip(found, plain)], pa.bool_())
                yield pa.RecordBatch.from_arrays([part.column(0), lists, restored], names=["id", "pieces", "restored"])

    return texts.mapInArrow(encoded, f"id {kind}, pieces array<int>, restored boolean").withColumnRenamed("id", id_column)
