"""Finding pairs of sets that share most of their members, without comparing all pairs.

Members are put in order of how few sets hold them. Two sets that are similar enough must then share a member early in
that order: within the first part of the larger set and a shorter first part of the smaller one. Only pairs
with such a member, and of like enough size, are looked at. Members that very many sets hold come last, where few
sets are still joined on them. No set is ever gathered in one place, whatever its size.

Most of those pairs still share too little. Two bounds drop them before any members are counted: how many members can
follow the last one found in common, and how far short bit sketches of the two sets differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from revlens.operators.joins import join_stored
from revlens.operators.ranking import global_positions
from revlens.storage import stored

# Members for each 64-bit word of a sketch, and the fewest and most words.
WORD_MEMBERS = 16
FEWEST_WORDS = 2
MOST_WORDS = 4096


def equal_sets(members: DataFrame) -> DataFrame:
    """(set, size, first): the number of members of each set and the smallest set with the same ones.

    ``members`` has the columns ``set`` and ``member``, each pair once. Sets are told apart by their size and 128 bits of hashes.
    """
    marks = [F.bit_xor(F.xxhash64(F.lit(seed), "member")).alias(f"mark_{seed}") for seed in (1, 2)]
    sizes = stored(members.groupBy("set").agg(F.count("*").alias("size"), *marks), "set-marks")
    keys = ["size", "mark_1", "mark_2"]
    return join_stored(sizes, sizes.groupBy(*keys).agg(F.min("set").alias("first")), keys).select("set", "size", "first")


def _leading(size: Column, share: float) -> Column:
    """How many of a set's members can come before the first shared one, plus one, if it shares ``share`` of them."""
    return size - F.ceil(size * share - 1e-9) + 1


def _sketches(members: DataFrame) -> DataFrame:
    """(set, sketch): words in which every member of the set flips one bit. ``members`` has ``set``, ``member`` and ``size``.

    Sets that differ in d members have sketches that differ in d bits at most. The number of words is a power of two, so a longer
    sketch folds to the length of a shorter one.
    """
    words = F.least(F.lit(MOST_WORDS), F.greatest(F.lit(FEWEST_WORDS), F.pow(2, F.ceil(F.log2(F.col("size") / WORD_MEMBERS))))).cast("int")
    flipped = members.select("set", words.alias("words"), F.xxhash64("member").alias("mark"))
    flipped = flipped.select("set", F.expr("int(pmod(shiftrightunsigned(mark, 6), words))").alias("word"), F.expr("shiftleft(1L, int(mark & 63))").alias("bits"))
    empty = members.select("set", words.alias("words")).distinct().select("set", F.explode(F.sequence(F.lit(0), F.col("words") - 1)).alias("word"), F.lit(0).cast("long").alias("bits"))
    filled = flipped.unionByName(empty).groupBy("set", "word").agg(F.bit_xor("bits").alias("bits"))
    return filled.groupBy("set").agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"]).alias("sketch"))


def _differing_bits(short: str, long: str) -> Column:
    """In how many bits two sketches differ once the longer one is folded."""
    none = F.lit(0).cast("long")
    folded = lambda at: F.aggregate(F.sequence(at, F.size(long) - 1, F.size(short)), none, lambda word, i: word.bitwiseXOR(F.get(long, i)))
    return F.aggregate(F.transform(short, lambda word, at: F.bit_count(word.bitwiseXOR(folded(at)))), F.lit(0), lambda total, bits: total + bits)


def similar_sets(members: DataFrame, similarity: float) -> DataFrame:
    """(a, b, shared, similarity) for all pairs of different sets whose shared members are at least that share of all theirs; a < b."""
    sizes = stored(members.groupBy("set").agg(F.count("*").alias("size")), "set-sizes")
    spread = members.groupBy("member").agg(F.count("*").alias("sets"))
    placed = global_positions(join_stored(join_stored(members, sizes, "set"), spread, "member"), [F.col(c) for c in ("set", "sets", "member")], "position")
    placed = stored(placed.drop("sets"), "set-members")
    placed = join_stored(placed, placed.groupBy("set").agg(F.min("position").alias("start")), "set").withColumn("place", F.col("position") - F.col("start"))

    side = lambda share, name: placed.filter(F.col("place") < _leading(F.col("size"), share)).select(
        "member", F.col("set").alias(name), F.col("size").alias(f"{name}_size"), (F.col("size") - F.col("place") - 1).alias(f"{name}_rest")
    )
    small, large = stored(side(2 * similarity / (1 + similarity), "small"), "set-starts"), stored(side(similarity, "large"), "set-starts")
    like = (F.struct("small_size", "small") < F.struct("large_size", "large")) & (F.col("small_size") >= F.col("large_size") * similarity - 1e-9)
    pair = ["small", "large", "small_size", "large_size"]
    met = small.join(large, "member").filter(like).groupBy(*pair).agg(F.count("*").alias("met"), F.min("small_rest").alias("small_rest"), F.min("large_rest").alias("large_rest"))
    both = F.col("small_size") + F.col("large_size")
    needed = F.ceil(both * (similarity / (1 + similarity)) - 1e-9)
    pairs = stored(met.filter(F.col("met") + F.least("small_rest", "large_rest") >= needed).select(*pair), "set-pairs")

    sketches = stored(_sketches(placed), "set-sketches")
    sketched = pairs.join(sketches.toDF("small", "small_sketch"), "small").join(sketches.toDF("large", "large_sketch"), "large")
    pairs = stored(sketched.filter(_differing_bits("small_sketch", "large_sketch") <= both - 2 * needed).select(*pair), "set-pairs")

    theirs = pairs.join(members.withColumnRenamed("set", "small"), "small").join(members.withColumnRenamed("set", "large"), ["large", "member"])
    counted = theirs.groupBy(*pair).agg(F.count("*").alias("shared"))
    share = F.col("shared") / (both - F.col("shared"))
    found = counted.select(F.least("small", "large").alias("a"), F.greatest("small", "large").alias("b"), "shared", share.alias("similarity"))
    return found.filter(F.col("similarity") >= similarity - 1e-9)
