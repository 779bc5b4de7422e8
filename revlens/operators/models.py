"""Rating models fitted with distributed linear algebra on DataFrames.

The baseline model is a ridge regression of each rating on a user offset and
a business offset around the global mean. Its normal equations form a sparse
symmetric positive definite system, one unknown per user and per business,
whose off-diagonal entries are the review counts of user-business pairs. Users
are eliminated from it, and the rest is solved by conjugate gradients with a
diagonal (Jacobi) preconditioner: every matrix-vector product is two joins of
the pair table with the current values and two groupings, and every vector is a
DataFrame keyed by numbers that stand for the ids. Nothing of size users or
businesses passes through the driver; only a few scalars per round do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from revlens.operators.joins import join_stored
from revlens.operators.keys import short_keys
from revlens.storage import stored

USER = "user"
BUSINESS = "business"
DEFAULT_LAMBDA = 10.0
DEFAULT_TOLERANCE = 1e-10
MAX_ITERATIONS = 500


def _dot(df: DataFrame, a: str, b: str) -> float:
    return float(df.agg(F.sum(F.col(a) * F.col(b)).alias("d")).first()["d"] or 0.0)


def _passed(pairs: DataFrame, values: DataFrame, source: str, target: str) -> DataFrame:
    """(target, off): the off-diagonal part of the system times ``value``, which ``values`` has for every ``source``."""
    return join_stored(pairs.select("user", "business", "c"), values, source).groupBy(target).agg(F.sum(F.col("c") * F.col("value")).alias("off"))


def fit_baseline(
    ratings: DataFrame,
    reg: float = DEFAULT_LAMBDA,
    tolerance: float = DEFAULT_TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> tuple[float, DataFrame]:
    """Fits mu + b_user + b_business to ``ratings`` (user_id, business_id, rating).

    Minimises sum((r - mu - b_u - b_i)^2) + reg * (sum b_u^2 + sum b_i^2),
    with mu the mean rating. Returns mu and a DataFrame (kind, id, train_rows,
    offset). Iterates until the preconditioned residual falls below
    ``tolerance`` relative to the right-hand side.
    """
    mu = float(ratings.agg(F.avg("rating").alias("m")).first()["m"])
    (user, user_names), (business, business_names) = short_keys(ratings, "user_id"), short_keys(ratings, "business_id")
    keyed = ratings.select(user.alias("user"), business.alias("business"), "rating")
    pairs = stored(keyed.groupBy("user", "business").agg(F.count(F.lit(1)).cast("double").alias("c"), F.sum(F.col("rating") - F.lit(mu)).alias("s")), "rated-pairs")
    users, items = (
        stored(pairs.groupBy(key).agg(F.sum("c").alias("n"), F.sum("s").alias("rhs")).withColumn("diag", F.col("n") + F.lit(reg)), "rated-nodes")
        for key in ("user", "business")
    )
    scale = max(_dot(users, "rhs", "rhs") + _dot(items, "rhs", "rhs"), 1e-300) ** 0.5

    from_users = _passed(pairs, users.select("user", (F.col("rhs") / F.col("diag")).alias("value")), "user", "business")
    state = items.join(from_users, "business").select("business", "n", "diag", F.lit(0.0).alias("x"), (F.col("rhs") - F.col("off")).alias("r"))
    state = stored(state.withColumn("z", F.col("r") / F.col("diag")).withColumn("p", F.col("z")), "baseline-step")
    rz = _dot(state, "r", "z")
    for _ in range(max_iterations):
        if rz <= 0 or (rz ** 0.5) <= tolerance * scale:
            break
        to_users = _passed(pairs, state.select("business", F.col("p").alias("value")), "business", "user")
        to_users = to_users.join(users, "user").select("user", (F.col("off") / F.col("diag")).alias("value"))
        off = _passed(pairs, to_users, "user", "business")
        state = stored(state.join(off, "business").withColumn("q", F.col("diag") * F.col("p") - F.col("off")).drop("off"), "baseline-step")
        alpha = rz / _dot(state, "p", "q")
        state = state.withColumns({"x": F.col("x") + F.lit(alpha) * F.col("p"), "r": F.col("r") - F.lit(alpha) * F.col("q")}).drop("q")
        state = state.withColumn("z", F.col("r") / F.col("diag"))
        rz_new = _dot(state, "r", "z")
        state = state.withColumn("p", F.col("z") + F.lit(rz_new / rz) * F.col("p"))
        rz = rz_new
    else:
        raise RuntimeError(f"baseline fit did not converge in {max_iterations} iterations")
    rest = users.join(_passed(pairs, state.select("business", F.col("x").alias("value")), "business", "user"), "user")
    fitted = rest.select(F.lit(USER).alias("kind"), F.col("user").alias("key"), "n", ((F.col("rhs") - F.col("off")) / F.col("diag")).alias("offset"))
    fitted = fitted.join(user_names.toDF("id", "key"), "key").unionByName(
        state.select(F.lit(BUSINESS).alias("kind"), F.col("business").alias("key"), "n", F.col("x").alias("offset")).join(business_names.toDF("id", "key"), "key")
    )
    return mu, fitted.select("kind", "id", F.col("n").cast("bigint").alias("train_rows"), "offset")
