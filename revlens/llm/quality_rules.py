"""Quality rules for documents: repetition and length checks, and perplexity bands per language.

Character n-grams are counted with Spark over every document that reads like running text, or over all documents
of a language that is mostly written otherwise, and a modified Kneser-Ney model is estimated from the counts by joins and groupings. It gives a probability to every n-gram
of the corpus and grows with it. For scoring it is cut by hash into parts of a fixed size, held as sorted arrays: each
part reaches every task in turn and adds its share to the documents' log perplexities. Documents far above or
below the usual perplexity of their language are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from revlens.storage import stored

ORDER = 4
# Bits that a character takes in a packed n-gram; rarer characters share codes.
CODE_BITS = 12
CODE_MASK = (1 << CODE_BITS) - 1
# The order of an n-gram is kept above its characters.
ORDER_SHIFT = 56
# N-grams in a part of the model, about; a task holds one part at a time, at 12 bytes for each.
PART_SIZE = 2**23
# Documents that a task decodes at once.
SLICE = 256
# Distinct n-grams that a counting task gathers before it passes them on.
GATHERED = 300_000
# Texts that the model learns from consist of lower-case letters, letters beyond ASCII and white space to this share.
MIN_PLAIN = 0.9
# It learns from all texts of a language in which fewer than this share of them are so plain.
PLAIN_LANGUAGE = 0.5
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
# How far below and above the middle half of its language's log perplexities a document may lie, in widths of that half.
WIDTHS_BELOW, WIDTHS_ABOVE = 5.0, 6.0
# The band is at least this far from the quartiles, for languages whose documents hardly differ.
LEAST_BAND = 0.1

_SYMBOL = np.isin(np.arange(256), list(b"[#*$%&|<>]"[1:-1]))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PLAIN = _SPACE | (np.arange(256) >= 128) | np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz"))

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """How many words lie in a run of ``window`` words that occurs twice or more in the list."""
    if len(words) <= window:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(len(words) - window + 1, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(runs)]
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.flatnonzero(np.isin(runs, again))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def measures(text: bytes | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated runs of a text."""
    if not text:
        return 0, 0, 0, 0, 0
    words, codes = text.split(), np.frombuffer(text, np.uint8)
    characters = int(((codes & 0xC0) != 0x80).sum() - _SPACE[codes].sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(words), characters, int(_SYMBOL[codes].sum()), len(lines) - len(set(lines)), repeated_words(words)


def _grams(text: str) -> np.ndarray:
    """The packed n-gram that ends at each character, as if the text followed ``ORDER - 1`` empty ones."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.concatenate([np.zeros(ORDER - 1, np.int64), np.where(points > CODE_MASK, points ^ (points >> 7), points) & CODE_MASK])
    packed = np.full(len(points), ORDER << ORDER_SHIFT, np.int64)
    for i in range(ORDER):
        packed |= codes[i : i + len(points)] << (CODE_BITS * (ORDER - 1 - i))
    return packed


def reads_plainly(text: str) -> bool:
    """Whether a text is mostly letters, as running text is, rather than symbols, digits or capitals."""
    codes = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    return len(codes) > 0 and _PLAIN[codes].mean() >= MIN_PLAIN


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            yield batch.slice(at, SLICE)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, gram, n, plain): how often an n-gram occurs, in all texts and in plain ones; n-gram 0 counts the texts."""
    gathered: dict[str, list[tuple[np.ndarray, ...]]] = {}
    size = 0

    def merged() -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
        for lang, parts in gathered.items():
            keys, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            yield lang, keys, *(np.bincount(place, np.concatenate([p[i] for p in parts]), len(keys)).astype(np.int64) for i in (1, 2))

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, *columns in merged():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(columns[0]), pa.string()), *map(pa.array, columns)], names=["lang", "gram", "n", "plain"])

    for batch in _sliced(batches):
        texts: dict[tuple[str, bool], list[np.ndarray]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts.setdefault((lang, reads_plainly(text)), []).append(_grams(text))
        for (lang, plain), parts in texts.items():
            filled = np.zeros(sum(len(part) > 0 for part in parts), np.int64)
            keys, counts = np.unique(np.concatenate([filled, *parts]), return_counts=True)
            gathered.setdefault(lang, []).append((keys, counts, counts * plain))
            size += len(keys)
        if size > GATHERED:
            gathered = {lang: [tuple(columns)] for lang, *columns in merged()}
            size = sum(len(parts[0][0]) for parts in gathered.values())
            if size > GATHERED // 2:
                yield from rows()
                gathered, size = {}, 0
    yield from rows()


def _with_order(gram: Column, order: Column | int, length: Column | int) -> Column:
    """The last ``length`` characters of a packed n-gram, marked as an n-gram of ``order``."""
    kept = F.shiftright(F.lit(-1).cast("long").bitwiseXOR(F.lit(-(2**63))), 63 - CODE_BITS * length)
    return gram.bitwiseAND(kept).bitwiseOR(F.lit(order << ORDER_SHIFT))


def language_model(texts: DataFrame) -> DataFrame:
    """(hash, log_chance): a modified Kneser-Ney model of the columns ``lang`` and ``text``.

    There is one row for every n-gram of ``ORDER`` characters in the texts of a language: the interpolated log
    probability of its last character after the others. Where most texts of a language read plainly, the n-grams of its
    other texts are listed but not counted, so that common junk stays improbable. In languages mostly written in
    capitals, digits or symbols every text is counted. Null languages and texts count as empty.
    """
    clean = texts.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    full = clean.mapInArrow(_count, "lang string, gram long, n long, plain long").groupBy("lang", "gram").agg(F.sum("n").alias("n"), F.sum("plain").alias("plain"))
    full = stored(full, "grams")
    usual = stored(full.filter("gram = 0").select("lang", (F.col("plain") >= PLAIN_LANGUAGE * F.col("n")).alias("mostly_plain")), "plain-languages")
    parts = [full.filter("gram != 0").join(usual, "lang").select("lang", "gram", F.when(F.col("mostly_plain"), F.col("plain")).otherwise(F.col("n")).alias("n"))]
    for length in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts once for each character that it follows in the counted texts.
        parts.append(parts[-1].groupBy("lang", _with_order(F.col("gram"), length, length).alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n")))
    grams = parts[0].withColumn("length", F.lit(ORDER))
    for length, part in zip(range(ORDER - 1, 0, -1), parts[1:]):
        grams = grams.unionByName(part.withColumn("length", F.lit(length)))
    grams = stored(grams, "gram-orders")

    share = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))
    amounts = grams.groupBy("lang", "length").agg(*(F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5)))
    amounts = amounts.withColumn("y", F.when(F.col("n1") > 0, F.col("n1") / (F.col("n1") + 2 * F.col("n2"))).otherwise(F.lit(0.5)))
    cut = lambda i: F.greatest(F.lit(0.1), F.lit(float(i)) - (i + 1) * F.col("y") * share(f"n{i + 1}", f"n{i}")).alias(f"d{i}")
    # Stored, because a few rows then reach every task and a common language is not gathered in one.
    discounts = stored(amounts.select("lang", "length", cut(1), cut(2), cut(3)), "gram-discounts")
    cut_down = F.least(F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3")), F.col("n") * 0.9)
    counted = grams.join(discounts, ["lang", "length"]).select("lang", "gram", "length", "n", cut_down.alias("cut"))
    # The n-gram without its last character, marked with the order that it has itself.
    before = F.shiftright(F.col("gram").bitwiseAND((1 << ORDER_SHIFT) - 1), CODE_BITS).bitwiseOR(F.shiftleft((F.col("length") - 1).cast("long"), ORDER_SHIFT))
    counted = counted.withColumn("before", before)
    # Characters that no counted text goes on with leave all weight to shorter n-grams.
    back = F.coalesce(F.try_divide(F.sum("cut"), F.sum("n")), F.lit(1.0)).alias("back")
    contexts = counted.groupBy("lang", "before").agg(F.sum("n").alias("total"), back)
    share_of_total = F.coalesce(F.try_divide(F.col("n") - F.col("cut"), F.col("total")), F.lit(0.0)).alias("own")
    own = stored(counted.join(contexts, ["lang", "before"]).select("lang", "gram", "length", share_of_total, "back"), "gram-shares")

    lower = own.filter("length = 1").select("lang", "gram", (F.col("own") + F.col("back") / CODE_MASK).alias("chance"))
    for length in range(2, ORDER + 1):
        shorter = lower.select("lang", F.col("gram").alias("suffix"), F.col("chance").alias("rest"))
        longer = own.filter(F.col("length") == length).withColumn("suffix", _with_order(F.col("gram"), length - 1, length - 1))
        lower = longer.join(shorter, ["lang", "suffix"]).select("lang", "gram", (F.col("own") + F.col("back") * F.col("rest")).alias("chance"))
    return lower.select(F.xxhash64("lang", "gram").alias("hash"), F.log("chance").cast("float").alias("log_chance"))


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _hashes(lang: str, grams: np.ndarray) -> np.ndarray:
    """XXH64 over the language, then the packed n-gram."""
    a, b, c, d, e = (np.uint64(p) for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))
    start = np.uint64((xxhash.xxh64_intdigest(lang.encode(), 42) + int(e) + 8) % 2**64)
    h = start ^ (_rotated(grams.view(np.uint64) * b, 31) * a)
    h = _rotated(h, 27) * a + d
    h = (h ^ (h >> np.uint64(33))) * b
    h = (h ^ (h >> np.uint64(29))) * c
    return (h ^ (h >> np.uint64(32))).view(np.int64)


def sorted_arrays(entries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes in order, and the log probability of each."""
    hashes, chances = (entries.column(i).to_numpy() for i in range(2))
    order = np.argsort(hashes)
    return hashes[order], chances[order]


def log_perplexity(lang: str, text: str, part: tuple[np.ndarray, np.ndarray]) -> float:
    """What the n-grams in a part of the model add to the mean negative log probability of a text's characters."""
    hashes, chances = part
    if not text or not len(hashes):
        return 0.0
    wanted = _hashes(lang, _grams(text))
    at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
    return -float(chances[at[hashes[at] == wanted]].sum(dtype=np.float64)) / len(wanted)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the measures to rows (id, lang, key, text), without the text."""
    for batch in _sliced(batches):
        if batch.num_rows:
            found = zip(*(measures(text.encode("utf-8", "surrogatepass")) for text in batch.column(3).to_pylist()))
            columns = [*batch.columns[:3], *(pa.array(c, pa.int64()) for c in found)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "lang", "key", *MEASURES.replace(" long", "").split(", ")])


def _score(part):
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches):
            found = [log_perplexity(lang, text, part.value) for lang, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], names=["key", "share"])

    return scored


def log_perplexities(texts: DataFrame, part_size: int = PART_SIZE) -> DataFrame:
    """(key, log_perplexity) for every different ``key`` of ``texts``, a hash of the columns ``lang`` and ``text``.

    The texts are read once for each part of the model, so its size never has to fit a task.
    """
    context = texts.sparkSession.sparkContext
    model = stored(language_model(texts), "language-model")
    parts = max(1, ceil(model.count() / part_size))
    shares = []
    for number in range(parts):
        part = context.broadcast(sorted_arrays(model.filter(F.pmod("hash", F.lit(parts)) == number).toArrow()))
        found = texts.select("key", "lang", "text").mapInArrow(_score(part), "key long, share double")
        shares.append(stored(found.groupBy("key").agg(F.max("share").alias("share")), "perplexity-shares"))
        part.unpersist()
    together = shares[0]
    for more in shares[1:]:
        together = together.unionByName(more)
    return together.groupBy("key").agg(F.sum("share").alias("log_perplexity"))


def judge_quality(documents: DataFrame, id_column: str, text_column: str = "text", lang_column: str = "lang", part_size: int = PART_SIZE) -> DataFrame:
    """(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, log_perplexity).

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words and those with over ``MAX_REPEATED_PERCENT``
    percent of their words in repeated runs. Of the others, ``kept`` are those whose log perplexity lies in their
    language's band: from the lower quartile to the upper one, and ``WIDTHS_BELOW`` and ``WIDTHS_ABOVE`` times
    their distance to either side. Quartiles are taken over the texts that pass the base rules.

    Null texts count as empty and fail; a null language is a language of its own. Repeated rows are judged alike, an
    empty table gives an empty result, and other columns are ignored.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(lang_column), F.lit("")).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("lang", "text"))
    kind = dict(texts.dtypes)["id"]
    measured = stored(texts.select("id", "lang", "key", "text").mapInArrow(_measure, f"id {kind}, lang string, key long, {MEASURES}"), "quality-measures")
    scores = stored(measured.join(stored(log_perplexities(texts, part_size), "perplexities"), "key").drop("key"), "quality-scores")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    quartiles = scores.filter(~failed).groupBy("lang").agg(F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000).alias("q"))
    reach = lambda widths: F.greatest(F.lit(LEAST_BAND), widths * (F.col("q")[1] - F.col("q")[0]))
    bands = stored(quartiles.select("lang", (F.col("q")[0] - reach(WIDTHS_BELOW)).alias("least"), (F.col("q")[1] + reach(WIDTHS_ABOVE)).alias("most")), "quality-bands")
    usual = F.coalesce(F.col("log_perplexity").between(F.col("least"), F.col("most")), F.lit(False))
    return scores.join(bands, "lang", "left").select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & usual).alias("kept"), "log_perplexity",
    )
