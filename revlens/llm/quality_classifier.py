"""A text quality classifier that needs no labels.

Simple labellers vote for or against each document, or abstain. How reliable each of them is follows from how they
agree, by expectation-maximisation over the counts of all vote patterns. The most likely labels
then train a linear scorer on hashed character trigrams and on the votes themselves, which judges every
document by its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

# Votes of a labeller.
AGAINST, ABSTAIN, FOR = 0, 1, 2
LABELLERS = ("symbols", "marks", "capitals", "variety", "lines", "word_length", "echoes")
EM_ROUNDS = 100
# Hashed features, and documents that train the scorer at most: both bound what the driver holds.
FEATURE_BITS = 12
TRAINING_ROWS = 4000
# Value of a vote's feature, beside trigram features of length 1 in all.
VOTE_WEIGHT = 0.3
TRAINING_STEPS = 300
RIDGE = 1e-4
KEEP_FROM = 0.5

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>{}[]\\^~_=+@"))
_LOWER = (np.arange(256) >= 97) & (np.arange(256) <= 122)
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)


def _vote(bad: bool, good: bool) -> int:
    return AGAINST if bad else FOR if good else ABSTAIN


def votes(text: bytes) -> str:
    """One digit for each of ``LABELLERS``."""
    words, codes = text.split(), np.frombuffer(text, np.uint8)
    if not words:
        return str(AGAINST) * len(LABELLERS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    symbols, upper, lower = _SYMBOLS[codes].mean(), int(_UPPER[codes].sum()), int(_LOWER[codes].sum())
    capitals, variety = upper / max(1, upper + lower), len(set(words)) / len(words)
    all_letters, characters = upper + lower + int((codes >= 128).sum()), sum(map(len, words))
    repeated, letters, marks = 1 - len(set(lines)) / len(lines), all_letters / len(words), 1 - (all_letters + int(_DIGIT[codes].sum())) / characters
    echoes = sum(map(bytes.__eq__, words, words[1:])) / len(words)
    # Long texts repeat common words, so variety counts against a text only when it is very low.
    cast = (
        _vote(symbols > 0.03, symbols < 0.005), _vote(marks > 0.1 and characters > 50, marks < 0.06),
        _vote(capitals > 0.3, capitals < 0.1), _vote(variety < 0.15, variety > 0.3),
        _vote(repeated > 0.3, repeated == 0 and len(lines) > 1), _vote(not 2 <= letters <= 14, 3 <= letters <= 10),
        _vote(echoes > 0.1, echoes < 0.03),
    )
    return "".join(map(str, cast))


def label_chances(patterns: dict[str, int], rounds: int = EM_ROUNDS) -> dict[str, float]:
    """The probability that a document of each vote pattern is good.

    Labellers are taken to err independently, each with its own rates on good and bad documents; an
    abstention says nothing. The rounds start from the share of favourable votes.
    """
    if not patterns:
        return {}
    cast = np.array([[int(v) for v in p] for p in patterns])
    weight = np.array(list(patterns.values()), float)
    chosen = cast[:, :, None] == np.array([AGAINST, FOR])
    good = np.clip(((cast == FOR).sum(1) + 0.5) / ((cast != ABSTAIN).sum(1) + 1.0), 0.01, 0.99)
    # An odd labeller out already makes a document doubtful at the start.
    good = np.where((cast == AGAINST).any(axis=1), np.minimum(good, 0.3), good)
    for _ in range(rounds):
        odds = np.zeros(len(weight))
        for sign, part in ((1, good), (-1, 1 - good)):
            mass = weight * part
            counts = np.einsum("p,plv->lv", mass, chosen) + 1.0
            rates = counts / counts.sum(axis=1, keepdims=True)
            odds += sign * (np.log((mass.sum() + 1.0) / (weight.sum() + 2.0)) + (np.log(rates)[None] * chosen).sum((1, 2)))
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(patterns, good.tolist()))


def features(text: bytes, cast: str) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams, followed by a mark for each vote."""
    marks = VOTE_WEIGHT * (np.frombuffer(cast.encode(), np.uint8)[:, None] - ord("0") == np.arange(3)).ravel()
    codes = np.frombuffer(text, np.uint8).astype(np.uint32)
    hashed = ((codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)
    shares = np.bincount(hashed, minlength=1 << FEATURE_BITS) / max(1, len(hashed))
    return np.concatenate([np.sqrt(shares), marks]).astype(np.float32)


def train(rows: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic scorer for soft labels; both classes count alike."""
    weights, offset = np.zeros(rows.shape[1], np.float32), 0.0
    if not len(rows):
        return weights, offset
    share = float(np.clip(good.mean(), 0.01, 0.99))
    importance = (good / share + (1 - good) / (1 - share)) / (2 * len(rows))
    speed, pull = np.zeros_like(weights), 0.0
    for _ in range(TRAINING_STEPS):
        wrong = (1 / (1 + np.exp(-(rows @ weights + offset))) - good) * importance
        speed = 0.9 * speed - 4.0 * (wrong.astype(np.float32) @ rows + RIDGE * weights)
        pull = 0.9 * pull - 1.0 * float(wrong.sum())
        weights, offset = weights + speed, offset + pull
    return weights, offset


def classify_quality(documents: DataFrame, id_column: str, text_column: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """(id, votes, score, kept) for every row of ``documents``.

    ``votes`` has a digit for each labeller, ``score`` is the probability of a good text, and texts from
    ``keep_from`` on are kept. Votes are counted over all rows; at most ``TRAINING_ROWS`` of them, picked by a hash of their
    text, train the scorer. Null texts count as empty, and empty texts score 0. Repeated rows are judged alike; other
    columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("data"))
    kind = dict(texts.dtypes)["id"]

    def cast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"votes": batch["data"].map(votes)})

    counted = texts.select("data").mapInPandas(cast, "votes string").groupBy("votes").count()
    chances = label_chances({r["votes"]: r["count"] for r in counted.orderBy("votes").collect()})

    # The rows with the smallest hashes; only hashes are sorted, and texts stay where they are.
    pick = F.xxhash64("id", "data")
    edge = texts.select(pick.alias("pick")).orderBy("pick").limit(TRAINING_ROWS).agg(F.max("pick")).first()[0]
    picked = texts.filter(pick <= F.lit(edge)) if chances else texts.limit(0)

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            all_votes = [votes(x) for x in batch["data"]]
            yield pd.DataFrame({"votes": all_votes, "row": [features(x, v).tobytes() for x, v in zip(batch["data"], all_votes)]})

    sample = picked.select("data").mapInPandas(described, "votes string, row binary").limit(TRAINING_ROWS).toPandas()
    rows = np.frombuffer(b"".join(sample["row"]), np.float32).reshape(len(sample), -1 if len(sample) else 0)
    model = spark.sparkContext.broadcast(train(rows, np.array([chances[v] for v in sample["votes"]])))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, offset = model.value
        for batch in batches:
            all_votes = [votes(x) for x in batch["data"]]
            scores = [1 / (1 + float(np.exp(-(features(x, v) @ weights + offset)))) if x.split() else 0.0 for x, v in zip(batch["data"], all_votes)]
            yield pd.DataFrame({"id": batch["id"], "votes": all_votes, "score": scores})

    judged = texts.mapInPandas(scored, f"id {kind}, votes string, score double")
    return judged.select(F.col("id").alias(id_column), "votes", "score", (F.col("score") >= keep_from).alias("kept"))
