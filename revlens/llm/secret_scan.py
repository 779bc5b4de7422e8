r"""Secrets in texts: fixed patterns, and tokens that look random rather than written by people.

Three patterns find assigned credentials, access key ids and long hexadecimal runs. Beyond
them, every long unbroken token is judged by two character Markov models, one of random strings and
one of ordinary identifiers: the logarithm of the ratio of both likelihoods is summed over the
token's character pairs, and a token far on the random side is reported as well. Only DataFrame
functions are used. Positions count code points from 0, ends are exclusive.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, functions as F

from revlens.storage import stored

# Kinds of spans, in the order that settles equal starts.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_MIN = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Tokens that the Markov models judge, and the characters they may hold.
TOKEN_MIN = 20
TOKEN = rf"[A-Za-z0-9+/_=-]{{{TOKEN_MIN},}}"
TOKEN_CHARACTERS = 66
# Ordinary identifiers for training are words of this form.
WORD = r"[A-Za-z0-9_-]{8,}"
# A token is random if its log-likelihood ratio is at least this, about the odds against a secret.
MIN_LOG_RATIO = 14.0
# Character codes below this index the table of pair weights.
CODES = 128

SPANS = "array<struct<start:int,kind:int,end:int>>"
FOUND = "array<struct<start:int,match:string>>"
MASK = "[SECRET]"
# Matches of a text that are listed together.
GROUP = 256
# Long texts are read in blocks of 2 ** BLOCK_BITS characters, since finding a position takes a walk from the start.
BLOCK_BITS = 10
BLOCK = 2**BLOCK_BITS


def _located(pieces: Column, start: Column) -> Column:
    """(start, match) of each of neighbouring (gap, match) pieces of a text, from where they start."""

    def step(state: Column, x: Column) -> Column:
        at = state["at"] + F.length(x["gap"])
        end = at + F.coalesce(F.length(x["match"]), F.lit(0))
        found = F.when(x["match"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(F.struct(at.alias("start"), x["match"].alias("match")))))
        return F.struct(end.alias("at"), found.alias("found"))

    return F.aggregate(pieces, F.struct(start.alias("at"), F.array().cast(FOUND).alias("found")), step, lambda state: state["found"])


def _pieces(text: Column, pattern: str) -> Column:
    """A text cut at every match of ``pattern``: what lies before the match and the match itself, null for the last piece."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))


def _found(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` with its start: the lengths of what lies between matches add up to it.

    Lists grow by copying, so the matches of a text are listed in groups of ``GROUP``, whose starts are added up first.
    """

    def listed(pieces: Column) -> Column:
        group = lambda i: F.slice(pieces, i * GROUP + 1, GROUP)
        size = lambda i: F.aggregate(group(i), F.lit(0), lambda total, x: total + F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0)))
        starts = F.aggregate(
            F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / GROUP).cast("int")), F.array(F.lit(0)), lambda starts, i: F.concat(starts, F.array(F.element_at(starts, -1) + size(i)))
        )
        return F.flatten(F.transform(starts, lambda start, i: _located(group(i), start)))

    located = F.get(F.transform(F.array(_pieces(text, pattern)), listed), 0)
    return F.when(text.rlike(pattern), located).otherwise(F.array().cast(FOUND))


def _spans(found: Column, kind: str) -> Column:
    return F.transform(
        found,
        lambda x: F.struct(x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (x["start"] + F.length(x["match"])).alias("end")),
    )


def _outside(text: Column, spans: Column) -> Column:
    """(start, match) of what lies before, between and after the spans of a text.

    With starts and ends sorted apart, a stretch that no span covers lies between the k-th end and the next start.
    """
    begins = F.concat(F.array(F.lit(0)), F.array_sort(spans["end"]))
    ends = F.concat(F.array_sort(spans["start"]), F.array(F.length(text)))
    gaps = F.filter(F.arrays_zip(begins.alias("begin"), ends.alias("end")), lambda gap: gap["begin"] <= gap["end"])
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))

    def cut(x: Column) -> Column:
        def read(gap: Column) -> Column:
            first = F.shiftright(gap["begin"], BLOCK_BITS)
            near = F.array_join(F.slice(x["blocks"], first + 1, F.shiftright(gap["end"] - 1, BLOCK_BITS) - first + 1), "")
            return F.struct(gap["begin"].alias("start"), F.substring(near, gap["begin"] - first * BLOCK + 1, gap["end"] - gap["begin"]).alias("match"))

        return F.transform(x["gaps"], read)

    return F.get(F.transform(F.array(F.struct(gaps.alias("gaps"), blocks.alias("blocks"))), cut), 0)


def _tokens(text: Column, base: Column) -> Column:
    """The long tokens, or parts of tokens, outside of the ``base`` spans."""
    moved = lambda part: F.transform(_found(part["match"], TOKEN), lambda x: F.struct((part["start"] + x["start"]).alias("start"), x["match"].alias("match")))
    return F.when(F.size(base) == 0, _found(text, TOKEN)).otherwise(F.flatten(F.transform(_outside(text, base), moved)))


def _pairs(token: Column) -> Column:
    pairs = lambda part: F.transform(F.sequence(F.lit(1), F.length(part) - 1), lambda i: F.substring(part, i, 2))
    # Each block also holds the first character of the next one.
    blocks = F.transform(F.sequence(F.lit(0), F.shiftright(F.length(token) - 2, BLOCK_BITS)), lambda i: F.substring(token, i * BLOCK + 1, F.lit(BLOCK + 1)))
    return F.when(F.length(token) <= BLOCK, pairs(token)).otherwise(F.flatten(F.transform(blocks, pairs)))


def markov_weights(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs, at 128 * first code + second code.

    ``samples`` has the columns ``token`` and ``random`` (boolean). Transition counts of either
    label are smoothed by one, so with no sample of a label its model is uniform. Null tokens, tokens
    of one character and characters outside ASCII add nothing. The counts brought to the driver are
    bounded by the number of character pairs.
    """
    pairs = samples.filter(F.length("token") > 1).select("random", F.explode(_pairs(F.col("token"))).alias("pair"))
    rows = pairs.filter(F.col("pair").rlike("^[!-~]{2}$")).groupBy("random", "pair").count().collect()
    counts = {True: [0] * CODES**2, False: [0] * CODES**2}
    for row in rows:
        if row["random"] is not None:
            counts[row["random"]][CODES * ord(row["pair"][0]) + ord(row["pair"][1])] = row["count"]
    sums = {label: [sum(c[i : i + CODES]) for i in range(0, CODES**2, CODES)] for label, c in counts.items()}
    chance = lambda label, i: (counts[label][i] + 1) / (sums[label][i // CODES] + TOKEN_CHARACTERS)
    return [log(chance(True, i) / chance(False, i)) for i in range(CODES**2)]


def log_ratio(token: Column, weights: list[float]) -> Column:
    """The summed log-likelihood ratio of a token's character pairs."""
    table = F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<double>")
    code = lambda pair, i: F.ascii(F.substring(pair, i, 1))
    return F.aggregate(_pairs(token), F.lit(0.0), lambda total, pair: total + F.element_at(table, CODES * code(pair, 1) + code(pair, 2) + 1))


def find_secrets(documents: DataFrame, id_column: str, text_column: str = "text", min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
    """(id, base, added): the spans of every text, as arrays of (start, kind, end) in that order.

    ``base`` holds what the three patterns find, ``added`` the random-looking tokens, or parts of
    tokens, outside of these. The model of random strings is trained on the secrets that the patterns find in all texts, that
    of ordinary identifiers on the repeated words of all texts without any.
    A null text counts as empty and has no spans; repeated rows each get theirs; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    matched = documents.select(
        F.col(id_column).alias("id"),
        text.alias("text"),
        F.filter(_found(text, ASSIGN), lambda x: F.length(F.regexp_extract(x["match"], ASSIGN, 1)) >= ASSIGN_MIN).alias("assign"),
        _found(text, ACCESS).alias("access"),
        _found(text, HEX).alias("hex"),
    )
    based = matched.withColumn("base", F.array_sort(F.concat(*(_spans(F.col(kind), kind) for kind in KINDS[:3]))))
    scanned = stored(based.withColumn("token", _tokens(F.col("text"), F.col("base"))).drop("text"), "secret-spans")

    secrets = scanned.select(
        F.explode(F.concat(F.transform("assign", lambda x: F.regexp_extract(x["match"], ASSIGN, 1)), F.col("access")["match"], F.col("hex")["match"])).alias("token")
    )
    ordinary = documents.filter(~text.rlike(f"{ASSIGN}|{ACCESS}|{HEX}")).select(text.alias("text"))
    # People write their identifiers again and again; what occurs once may be a secret that no pattern knows.
    words = ordinary.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("token"))
    words = words.groupBy("token").count().filter("count > 1").select("token")
    weights = markov_weights(secrets.withColumn("random", F.lit(True)).unionByName(words.withColumn("random", F.lit(False))))

    odd = F.filter("token", lambda x: log_ratio(x["match"], weights) >= min_log_ratio)
    return scanned.select(F.col("id").alias(id_column), F.col("base").cast(SPANS), _spans(odd, "random").cast(SPANS).alias("added"))


def span_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas in order of start, then kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")


def mask_spans(text: Column, spans: Column, mask: str = MASK) -> Column:
    """``text`` with every span replaced by ``mask``; spans that overlap share one mask."""
    return F.when(F.size(spans) > 0, F.array_join(_outside(text, spans)["match"], mask)).otherwise(text)
