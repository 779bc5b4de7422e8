"""Joins of a large table with one that is derived from other tables.

The derived side is written to the shared folder first. It is computed once, Spark knows its size and
broadcasts it only if it is small, and where both sides are shuffled adaptive execution can split a hot key:
it could not if the side were grouped by that key in the same plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from revlens.storage import stored


def join_stored(large: DataFrame, derived: DataFrame, on: Sequence[str] | str, how: str = "inner") -> DataFrame:
    """Joins ``large`` to a stored copy of ``derived``."""
    return large.join(stored(derived, "join-side"), on, how)
