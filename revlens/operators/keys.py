"""Numbers in place of long ids, for jobs that move every pair of ids several times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from revlens.storage import stored

MAX_SEEDS = 20


def short_keys(df: DataFrame, column: str) -> tuple[Column, DataFrame]:
    """A number for each id in ``column``, and the table (``column``, ``key``) that leads back.

    The number is a 64-bit hash, so a table gets it without a join. Should two of the ids ever share one,
    another hash is taken: different ids always have different numbers. Null ids are left out of the table.
    """
    ids = stored(df.select(column).dropna().distinct(), "different-ids")
    for seed in range(MAX_SEEDS):
        key = _hashed(column, seed)
        every, different = ids.agg(F.count("*"), F.count_distinct(key)).first()
        if every == different:
            return key, ids.select(column, key.alias("key"))
    raise RuntimeError(f"no hash tells all values of {column} apart")


def _hashed(column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), column)
