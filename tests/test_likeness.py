"""Businesses alike by their reviewers or their address, against comparing all pairs. All rows are made up."""

import random
from itertools import combinations

from revlens.operators import similar_sets as search
from revlens.operators.similar_sets import similar_sets
from revlens.plans import likeness


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_sets_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    sets = {f"s{i:02}": frozenset(rng.sample("abcdefghijklmnop", rng.randint(1, 9))) for i in range(40)}
    sets |= {f"t{i}": frozenset(["hot", "warm", f"own{i}"]) for i in range(30)}  # many sets around two common members
    sets |= {f"u{i}": sets[f"s{i:02}"] ^ {rng.choice("abcxyz")} or frozenset("a") for i in range(20)}
    different = {members: name for name, members in sorted(sets.items(), reverse=True)}
    table = spark.createDataFrame([(name, m) for members, name in different.items() for m in members], "set string, member string")
    for least in (0.5, 0.6, 0.8):
        expected = set()
        for (x, a), (y, b) in combinations(different.items(), 2):
            if len(x & y) >= least * len(x | y) - 1e-9:
                expected.add((min(a, b), max(a, b), len(x & y), round(len(x & y) / len(x | y), 9)))
        found = similar_sets(table, least).collect()
        assert expected and {(r.a, r.b, r.shared, round(r.similarity, 9)) for r in found} == expected and len(found) == len(expected)


def test_businesses_with_the_same_reviewers_are_paired_with_one_of_them(spark):
    users = {"b1": "pqr", "b2": "pqr", "b3": "pqr", "b4": "pqrs", "b5": "xyz", "b6": "pq", "b7": "pq"}
    rows = [("r", u, b, "5") for b, names in users.items() for u in names * 2] + [("r", None, "b1", "5"), ("r", "p", None, "5")]
    found = likeness.reviewed_by_the_same(spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars string")).collect()
    pairs = {(r.business_id, r.similar_id): (r.shared_users, r.similarity) for r in found}
    one_way = {("b1", "b2"): (3, 1.0), ("b1", "b3"): (3, 1.0), ("b1", "b4"): (3, 0.75)}
    assert pairs == one_way | {(b, a): v for (a, b), v in one_way.items()} and len(found) == 6


def test_spelling_variants_of_an_address_are_found(spark):
    rng = random.Random(5)
    streets = ["12 Alder LnPalo Alto, CA 94301", "7 Río Grande Ave, Ste 4Stanford, CA 94305", "The YardAustin", "1 A", "22 B StX"]
    rows = []
    for i in range(260):
        text = list(rng.choice(streets))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text))
            text[at : at + rng.randrange(2)] = rng.choice(["", "x", " ", "E", "é"])
        rows.append((f"b{i:03}", "".join(text), rng.choice(["List(Food)", "List(Food, Bars)", "List(Gyms, Bars)", None, "List()"]), None, i))
    rows += [("b000", "Elsewhere 9", "List(Food)", None, 999), ("", streets[0], "List(Food)", None, 1000), ("c1", None, "List(Food)", None, 1001), ("c2", "-- ,", "List(Food)", None, 1002)]
    table = spark.createDataFrame(rows, "business_id string, full_address string, categories string, extra string, line_no long")
    found = sorted(map(tuple, likeness.listed_twice(table).collect()))

    import re

    records = {r[0]: r for r in rows if r[0]}
    plain = {b: ("".join(c for c in (r[1] or "").lower() if c.isalnum()), re.findall("[0-9]+", r[1] or ""), set((r[2] or "List()")[5:-1].split(", ")) - {""}) for b, r in records.items()}
    expected = []
    for a, b in combinations(sorted(records), 2):
        (x, m, p), (y, n, q) = plain[a], plain[b]
        if x and y and m == n and p & q and abs(len(x) - len(y)) <= 2 and edits(x, y) <= 2:
            expected.append((a, b, edits(x, y), len(p & q)))
    assert len(expected) > 500 and found == expected


def test_sketches_never_differ_in_more_bits_than_sets_in_members(spark):
    rng = random.Random(6)
    sets = {i: set(rng.sample(range(3000), rng.choice([3, 20, 40, 70, 300, 600]))) for i in range(30)}
    sets |= {i + 30: sets[i] ^ set(rng.sample(range(3000), len(sets[i]) // 4)) for i in range(30)}
    table = spark.createDataFrame([(i, m, len(members)) for i, members in sets.items() for m in members], "set long, member long, size long")
    sketches = search._sketches(table)
    both = sketches.toDF("a", "short").crossJoin(sketches.toDF("b", "long")).filter("size(short) <= size(long)")
    found = {(r.a, r.b): r.bits for r in both.select("a", "b", search._differing_bits("short", "long").alias("bits")).collect()}
    assert len(found) >= 60 * 61 / 2 and all(bits <= len(sets[a] ^ sets[b]) for (a, b), bits in found.items())
    # Sets of like size without much in common are told apart, so their members need no counting.
    size = lambda i: len(sets[i])
    unlike = [bits > (size(a) + size(b)) / 3 for (a, b), bits in found.items() if max(size(a), size(b)) <= 2 * min(size(a), size(b)) and len(sets[a] & sets[b]) < 0.3 * size(a)]
    assert len(unlike) > 300 and sum(unlike) > 0.9 * len(unlike)


def test_pieces_of_addresses_are_not_sent_to_every_task(spark, monkeypatch):
    plans, write = {}, likeness.stored

    def watched(df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, purpose)

    monkeypatch.setattr(likeness, "stored", watched)
    rows = [(f"b{i}", f"{i % 3} Alder Ln{'x' * (i % 2)}", "List(Food)", None, i) for i in range(9)] + [("c", "77 Elm", "List(Food)", None, 9)]
    found = likeness.listed_twice(spark.createDataFrame(rows, "business_id string, full_address string, categories string, extra string, line_no long"))
    assert sorted(map(tuple, found.collect())) == [(f"b{i}", f"b{j}", (j - i) // 3 % 2, 1) for i in range(9) for j in range(i + 3, 9, 3)]
    assert "SortMergeJoin" in plans["near-addresses"] and "Broadcast" not in plans["near-addresses"]


def test_only_records_with_shared_digits_are_compared(spark, monkeypatch):
    kept, write = {}, likeness.stored
    monkeypatch.setattr(likeness, "stored", lambda df, purpose: kept.setdefault(purpose, write(df, purpose)))
    food = "List(Food)"
    rows = [("a1", "5 Elm St", food, None, 1), ("a1", "5 Elm St", food, None, 1), ("a2", "5 ELM st.", food, None, 2), ("a3", "5 Elm St", "List(Food, Bars)", None, 3)]
    rows += [("b1", "6 Elm St", food, None, 4), ("b2", "7 Elm St", food, None, 5), ("b2", "6 Elm St", None, None, 6)]  # the last record of b2 has no categories
    rows += [("c1", "Pier", food, None, 7), ("c2", "Piers", food, None, 8), ("c3", "Depot", food, None, 9), ("", "Pier", food, None, 10), (None, "Pier", food, None, 11), ("d", None, food, None, 12), ("e", " - ", food, None, 13)]
    found = likeness.listed_twice(spark.createDataFrame(rows, "business_id string, full_address string, categories string, extra string, line_no long"))
    assert sorted(map(tuple, found.collect())) == [("a1", "a2", 0, 1), ("a1", "a3", 0, 1), ("a2", "a3", 0, 1), ("c1", "c2", 1, 1)]
    assert {r.business_id for r in kept["compared-addresses"].collect()} == {"a1", "a2", "a3", "c1", "c2", "c3"}
    assert sorted((r.short, r.long, r.edits) for r in kept["near-addresses"].collect()) == [("5elmst", "5elmst", 0), ("pier", "piers", 1)]


def test_addresses_are_cut_at_few_places_and_still_share_a_part():
    rng = random.Random(7)
    assert [sum(len(moves) for less in range(most + 1) for moves in likeness._shifts(less, most)) for most in (1, 2, 3)] == [4, 12, 26]
    pairs = 0
    for most in (1, 2, 3) * 2000:
        short = "".join(rng.choices("abc", k=rng.randint(1, 12)))
        long = list(short)
        for _ in range(most):
            at = rng.randrange(len(long) + 1)
            long[at : at + rng.randrange(2)] = rng.choice(["", "a", "d"])
        short, long = sorted((short, "".join(long)), key=len)
        if short and edits(short, long) <= most:
            pairs += 1
            cuts = [len(short) * n // (most + 1) for n in range(most + 2)]
            parts = zip(cuts, cuts[1:], likeness._shifts(len(long) - len(short), most))
            assert any(start + by >= 0 and long[start + by : end + by] == short[start:end] for start, end, moves in parts for by in moves)
    assert pairs > 5000


def test_few_and_many_records_with_the_same_digits_give_the_same_pairs(spark, monkeypatch):
    names = ["Alder Ln", "Alder Lne", "Aldr Ln", "alder ln", "Elder Lane", "A", "", "Ab", "Birch Rd", "Brich Rd", "Birch Road"]
    texts = [f"{number} {name}" for number in ("", "7", "12") for name in names]
    table = spark.createDataFrame([(f"b{i:02}", text, "List(Food)", None, i) for i, text in enumerate(texts)], "business_id string, full_address string, categories string, extra string, line_no long")
    plain = [text.replace(" ", "").lower() for text in texts]
    expected = [(f"b{i:02}", f"b{j:02}", edits(plain[i], plain[j]), 1) for i in range(33) for j in range(i + 1, 33) if i // 11 == j // 11 and plain[i] and plain[j] and edits(plain[i], plain[j]) <= 2]
    for few in (1, 11):
        monkeypatch.setattr(likeness, "FEW_RECORDS", few)
        assert expected and sorted(map(tuple, likeness.listed_twice(table).collect())) == expected
