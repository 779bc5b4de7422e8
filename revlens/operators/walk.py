"""How often a random walk on the links between users and businesses passes each user.

The scores solve a linear system, and settling it takes many rounds over all links. Users are dealt into parts, each with
all links of its users, and parts stay where they are: a round sends them one number for each of their businesses, and
they answer with one. Every part also looks after a share of the businesses, sums up the answers for these, and
improves their values. The next values follow from the last two (Chebyshev's semi-iteration), so no round waits for a total.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

# Links that one part holds, about; small tables have the least number of parts.
PART_LINKS = 5_000_000
MIN_PARTS = 12
# The squared error left, as a share of that at the start; far users have tiny scores, which must be right too.
TOLERANCE = 1e-26
MAX_ROUNDS = 200


def _packed(table: DataFrame, key: str, parts: int) -> RDD:
    """The rows of a table of whole numbers as (part, bytes), with the part that ``key`` belongs to."""
    at = table.columns.index(key)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([column.to_numpy() for column in batch.columns], axis=1)
            owner = rows[:, at] % parts
            found = np.unique(owner)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([rows[owner == part].tobytes() for part in found], pa.binary())], names=["part", "rows"])

    return table.mapInArrow(pack, "part long, rows binary").rdd.map(lambda row: (row["part"], ("rows", 0, bytes(row["rows"]))))


def _by_kind(items: Iterable[tuple]) -> dict[str, list[tuple]]:
    """The contents of (part, (kind, sender, contents...)) for each kind, in order of the senders, so that sums are always the same."""
    found = defaultdict(list)
    for _, (kind, *content) in items:
        found[kind].append(content)
    return defaultdict(list, {kind: [content[1:] for content in sorted(all_, key=lambda c: c[0])] for kind, all_ in found.items()})


def _numbers(rows: list[tuple], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(data for data, in rows), np.int64).reshape(-1, width)


def walk_scores(links: DataFrame, starts: DataFrame, stay: float, links_expected: int) -> DataFrame:
    """(user, reviews, score) for every user of ``links`` (user, business, w), whose ids and weights are whole numbers.

    The walk follows links in proportion to their weights; with probability ``1 - stay`` at each step it starts again at one
    of ``starts`` (business), which differ and all have links. ``reviews`` is the sum of a user's weights.
    Each pair of a user and a business has one row. The result is computed anew whenever it is read.
    """
    parts = max(MIN_PARTS, -(-links_expected // PART_LINKS))
    # The system's eigenvalues lie between 1 - stay ** 2 and 1.
    middle, reach = 1 - stay**2 / 2, stay**2 / 2
    root = (1 - stay**2) ** 0.5
    shrink, rounds = (1 - root) / (1 + root), 0
    while 4 * shrink ** (2 * rounds) > TOLERANCE:
        rounds += 1
        if rounds > MAX_ROUNDS:
            raise ValueError(f"scores do not settle in {MAX_ROUNDS} rounds if the walk goes on with probability {stay}")

    def hold(part: int, items: Iterator[tuple]) -> Iterator[tuple]:
        """A part's users with their reviews, its businesses in order of who looks after them, and its links between both."""
        user, business, w = _numbers(_by_kind(items)["rows"], 3).T
        order = np.lexsort((business, user))
        users, at_user = np.unique(user[order], return_inverse=True)
        businesses, at_business = np.unique(business[order], return_inverse=True)
        by_owner = np.argsort(businesses % parts, kind="stable")
        place = np.empty_like(by_owner)
        place[by_owner] = np.arange(len(by_owner))
        businesses = businesses[by_owner]
        ends = np.searchsorted(businesses % parts, np.arange(1, parts))
        yield part, ("links", part, users, businesses, ends, at_user.astype(np.int32), place[at_business].astype(np.int32), w[order].astype(np.int32))

    def ask(item: tuple) -> Iterator[tuple]:
        part, (_, _, _, businesses, ends, _, at_business, w) = item
        totals = np.bincount(at_business, w, len(businesses))
        for owner, (keys, total) in enumerate(zip(np.split(businesses, ends), np.split(totals, ends))):
            yield owner, ("asked", part, keys, total)

    def look_after(part: int, items: Iterator[tuple]) -> Iterator[tuple]:
        """The businesses that a part looks after: total weight, share of the walk's starts, and which of them each part asks for."""
        found = _by_kind(items)
        keys = np.unique(np.concatenate([keys for keys, _ in found["asked"]]))
        places = [np.searchsorted(keys, asked).astype(np.int32) for asked, _ in found["asked"]]
        total = np.zeros(len(keys))
        for place, (_, weights) in zip(places, found["asked"]):
            total[place] += weights
        total = np.maximum(total, 1)
        yield part, ("businesses", part, total, np.isin(keys, _numbers(found["rows"], 1)) * (1 - stay) / total, places)

    def send(part: int, places: list[np.ndarray], value: np.ndarray, before: np.ndarray) -> Iterator[tuple]:
        yield part, ("state", part, value, before)
        for asker, place in enumerate(places):
            yield asker, ("values", part, value[place])

    def begin(item: tuple) -> Iterator[tuple]:
        part, (_, _, _, start, places) = item
        return send(part, places, start / middle, np.zeros(len(start)))

    def passed(items: Iterator[tuple]) -> tuple:
        """A part's links and what its users get from their businesses."""
        found = _by_kind(items)
        users, _, ends, at_user, at_business, w = found["links"][0]
        value = np.concatenate([values for values, in found["values"]])
        return users, ends, at_user, at_business, w, np.bincount(at_user, w * value[at_business], len(users)), len(value)

    def answer(part: int, items: Iterator[tuple]) -> Iterator[tuple]:
        users, ends, at_user, at_business, w, got, count = passed(items)
        each = got / np.maximum(np.bincount(at_user, w, len(users)), 1)
        for owner, back in enumerate(np.split(np.bincount(at_business, w * each[at_user], count), ends)):
            yield owner, ("answers", part, back)

    def improve(last: float, following: float):
        def step(part: int, items: Iterator[tuple]) -> Iterator[tuple]:
            found = _by_kind(items)
            (total, start, places), (value, before) = found["businesses"][0], found["state"][0]
            back = np.zeros(len(total))
            for place, (answers,) in zip(places, found["answers"]):
                back[place] += answers
            missing = start - value + stay**2 * back / total
            return send(part, places, value + following * last * (value - before) + 2 / (2 * middle - last * reach) * missing, value)

        return step

    def finish(items: Iterator[tuple]) -> Iterator[tuple]:
        users, _, at_user, _, w, got, _ = passed(items)
        yield users.tobytes(), np.bincount(at_user, w, len(users)).astype(np.int64).tobytes(), (stay * got / start_count).tobytes()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(data.as_py(), kind)) for data, kind in zip(row, (np.int64, np.int64, np.float64))], names=["user", "reviews", "score"])

    def dealt(items: RDD) -> RDD:
        return items.partitionBy(parts, int)

    start_count = starts.count()
    # Dealt out like all that is sent, these can be put beside it without being moved or rewritten.
    held = dealt(dealt(_packed(links, "user", parts)).mapPartitionsWithIndex(hold)).persist()
    asked = dealt(held.flatMap(ask).union(_packed(starts, "business", parts)))
    owned = dealt(asked.mapPartitionsWithIndex(look_after)).persist()
    sent, last = dealt(owned.flatMap(begin)), reach / middle
    for _ in range(rounds):
        answers = dealt(held.union(sent).mapPartitionsWithIndex(answer))
        following = reach / (2 * middle - last * reach)
        sent = dealt(owned.union(answers).union(sent).mapPartitionsWithIndex(improve(last, following)))
        last = following
    scores = held.union(sent).mapPartitions(finish)
    return links.sparkSession.createDataFrame(scores, "user binary, reviews binary, score binary").mapInArrow(unpack, "user long, reviews long, score double")
