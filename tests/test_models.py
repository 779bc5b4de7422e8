"""Graph components, the baseline model, sketches and factorization against brute force or bounds."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators.models import fit_baseline
from revlens.plans import models, sketches
from revlens.functions.ratings import valid_rating
from revlens.sources import tables


def _brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, b in edges:
        ru, rb = find(("u", u)), find(("b", b))
        if ru != rb:
            parent[ru] = rb
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    label = {}
    for members in groups.values():
        smallest = min(m[1] for m in members if m[0] == "b")
        for m in members:
            label[m] = smallest
    return label


def test_components_match_union_find(spark):
    rng = random.Random(3)
    rows = [(f"r{i}", f"u{rng.randrange(40)}", f"b{rng.randrange(60)}", "4.0") for i in range(70)]
    # A long chain u0-b0-u1-b1-... and rows lacking one side.
    rows += [(f"c{i}", f"chain-u{i}", f"chain-b{i + j}", "5") for i in range(30) for j in (0, 1)]
    rows += [("x1", None, "b5", "3"), ("x2", "u-alone", None, "3")]
    review = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars string")
    got = {(r.kind[0], r.id): r.component for r in models.graph_components(review).collect()}
    expect = _brute_components([(u, b) for _, u, b, _ in rows if u is not None and b is not None])
    assert got == expect


def test_baseline_reaches_the_ridge_minimum(spark):
    rng = np.random.default_rng(5)
    users, items, reg = 25, 15, 10.0
    rows = [(f"u{rng.integers(users)}", f"b{rng.integers(items)}", float(rng.integers(1, 6))) for _ in range(300)]
    rows += rows[:20]
    ratings = spark.createDataFrame(rows, "user_id string, business_id string, rating double")
    mu, offsets = fit_baseline(ratings, reg)
    got = {(r.kind, r.id): r.offset for r in offsets.collect()}
    u_ids = sorted({u for u, _, _ in rows})
    b_ids = sorted({b for _, b, _ in rows})
    index = {("user", u): i for i, u in enumerate(u_ids)} | {("business", b): len(u_ids) + i for i, b in enumerate(b_ids)}
    x = np.zeros((len(rows), len(index)))
    y = np.array([r for _, _, r in rows]) - np.mean([r for _, _, r in rows])
    for k, (u, b, _) in enumerate(rows):
        x[k, index[("user", u)]] = 1
        x[k, index[("business", b)]] = 1
    exact = np.linalg.solve(x.T @ x + reg * np.eye(len(index)), x.T @ y)
    assert mu == pytest.approx(np.mean([r for _, _, r in rows]))
    for key, i in index.items():
        assert got[key] == pytest.approx(exact[i], abs=1e-7)


def test_sketches_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    review = tables.review(spark, root)
    exact = {r.business_id: r.n for r in review.filter(F.col("business_id").isNotNull()).groupBy("business_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {r.business_id: r.reviewers for r in sketches.approx_reviewers_per_business(spark, root).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[b] - n) <= 0.05 * n for b, n in exact.items())
    users = review.filter(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    assert abs(sketches.approx_distinct_users(spark, root).first().users - users) <= 0.02 * users

    rated = review.withColumn("r", valid_rating(F.col("stars"))).filter(F.col("r").isNotNull() & F.col("business_id").isNotNull())
    values = sorted(r.r for r in rated.select("r").collect())
    n = len(values)
    for row in sketches.approx_rating_quantiles(spark, root).collect():
        lo = sum(v < row.value for v in values)
        hi = sum(v <= row.value for v in values)
        assert lo + 1 <= (row.q + 0.01) * n + 1 and hi >= (row.q - 0.01) * n

    counts = {r.business_id: r.c for r in review.filter(F.col("business_id").isNotNull()).groupBy("business_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    total = sum(counts.values())
    heavy = {r.business_id: r.reviews for r in sketches.heavy_hitter_businesses(spark, root).collect()}
    assert {b for b, c in counts.items() if c >= 0.01 * total} <= set(heavy)
    assert all(counts[b] >= 0.009 * total and abs(heavy[b] - counts[b]) <= 0.001 * total for b in heavy)


def test_medians_are_ratings_near_the_middle(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    review = tables.review(spark, root)
    rated = review.withColumn("r", valid_rating(F.col("stars"))).filter(F.col("r").isNotNull() & F.col("business_id").isNotNull())
    per = {}
    for row in rated.select("business_id", "r").collect():
        per.setdefault(row.business_id, []).append(row.r)
    for row in sketches.approx_median_rating(spark, root).collect():
        vals = per[row.business_id]
        assert row.n == len(vals) and row.median_rating in vals
        lo = sum(v < row.median_rating for v in vals)
        hi = sum(v <= row.median_rating for v in vals)
        assert lo + 1 <= 0.51 * len(vals) + 1 and hi >= 0.49 * len(vals)


def test_factorization_predicts_every_held_out_pair(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = models.rating_factorization_model(spark, root)
    rows = got.collect()
    assert rows and all(r.prediction == r.prediction for r in rows)
    ratings = np.array([r.rating for r in rows])
    error = np.sqrt(np.mean((np.array([r.prediction for r in rows]) - ratings) ** 2))
    assert error < 1.02 * np.std(ratings)


def test_factorization_finds_planted_tastes(spark):
    rng = np.random.default_rng(3)
    taste, kind = rng.choice([-1, 1], 80), rng.choice([-1, 1], 40)
    rows = [(f"r{u}-{b}", f"u{u}", f"b{b}", str(3.0 + 1.5 * taste[u] * kind[b])) for u in range(80) for b in range(40) if rng.random() < 0.6]
    got = models.factorization(spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars string")).collect()
    error = np.sqrt(np.mean([(r.prediction - r.rating) ** 2 for r in got]))
    # Always answering the mean would be wrong by 1.5.
    assert error < 0.8


def test_components_follow_few_links_where_users_share_a_business(spark, monkeypatch):
    # Made-up reviews: every user rated one business that all know and five of thirty others.
    rows = [(f"r{u}-{b}", f"u{u}", f"b{b}", "4") for u in range(60) for b in [99, *(((u + i) % 30) for i in range(5))]]
    links, find = [], models.components
    monkeypatch.setattr(models, "components", lambda edges: links.append(edges.count()) or find(edges))
    found = models.graph_components(spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars string")).collect()
    assert len(found) == 91 and {r.component for r in found} == {"b0"}
    assert links == [31]


def test_baseline_takes_no_more_rounds_than_there_are_businesses(spark):
    rng = random.Random(8)
    rows = [(f"u{u}", b, float(rng.randint(1, 5))) for u in range(60) for b in ("x", "y", "z") if rng.random() < 0.7]
    _, offsets = fit_baseline(spark.createDataFrame(rows, "user_id string, business_id string, rating double"), max_iterations=5)
    assert offsets.count() == len({u for u, _, _ in rows}) + 3


def test_factorization_fits_numbers_without_ids(spark, monkeypatch):
    # Made-up reviews; pairs of text ids would be moved in every round of joins.
    rows = [(f"r{u}-{b}", f"u{u}", f"b{b}", str(1.0 + (u + b) % 5)) for u in range(30) for b in range(12)]
    seen, fit = [], models.fit_factors
    monkeypatch.setattr(models, "fit_factors", lambda rests, *rest: seen.append(rests) or fit(rests, *rest))
    got = models.factorization(spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars string")).collect()
    assert dict(seen[0].dtypes) == {"u": "int", "i": "int", "rest": "double"}
    assert seen[0].count() + len(got) == len(rows) and {(r.user_id, r.business_id, str(r.rating)) for r in got} <= {r[1:] for r in rows}
