"""SimHash fingerprints and the links between them, against plain comparisons of all pairs."""

import random

import numpy as np
import xxhash

from revlens.llm import simhash


def _groups(codes, limit):
    """The smallest position that each code reaches, by comparing all pairs."""
    group = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= limit and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def _plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_counts_every_shingle():
    for text in ("", "  ", "One", "one two", "a b c", "a b c d", "Ä b Ä b Ä b Ä b", "x " * 500):
        assert simhash.fingerprint(text.encode()) % 2**64 == _plain_fingerprint(text)
    assert simhash.fingerprint(None) == 0


def test_index_finds_exactly_the_codes_in_reach():
    rng = np.random.default_rng(1)
    codes = np.sort(rng.integers(0, 2**12, 700, np.uint64) * np.uint64(2**50 + 1))
    index = simhash.GrayIndex(codes, np.full(len(codes), 2**64 - 1, np.uint64))
    found = set(zip(*(x.tolist() for x in index.near(codes[:50], 2))))
    assert found == {(i, j) for i in range(50) for j in range(len(codes)) if int(codes[i] ^ codes[j]).bit_count() <= 2}


def test_links_connect_chains_and_crowds(spark, monkeypatch):
    monkeypatch.setattr(simhash, "RUN_SIZE", 40)
    rng = random.Random(3)
    codes = [rng.getrandbits(64) for _ in range(150)]
    for start in codes[:3]:  # chains whose ends lie far apart, and a crowd around one code
        for _ in range(40):
            start ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            codes.append(start)
    codes += [codes[5] ^ 1 << b for b in range(64)]
    codes = list(dict.fromkeys(codes))
    signed = [c - 2**64 if c >= 2**63 else c for c in codes]
    links = simhash.near_links(spark.createDataFrame([(c,) for c in signed], "code long")).collect()
    assert len(links) < 8 * len(codes)
    position, group = {c: i for i, c in enumerate(signed)}, list(range(len(codes)))
    for link in links:
        low, high = sorted((group[position[link.src]], group[position[link.dst]]))
        group = [low if g == high else g for g in group]
    assert group == _groups(codes, 2)


def test_documents_of_a_group_share_the_smallest_id(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(5, long, "x"), (2, long.upper(), "y"), (9, None, None), (7, "", ""), (4, "alone here", "z"), (4, "alone here", "z")]
    table = spark.createDataFrame(rows, "doc_id long, text string, code string")
    found = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(table, "doc_id").collect())
    assert found == [(2, 2), (4, 4), (4, 4), (5, 2), (7, 7), (9, 7)]
    assert simhash.near_duplicates(table.limit(0), "doc_id").count() == 0


def test_kept_columns_stay_with_their_rows_when_ids_repeat(spark):
    rows = [(1, "one two three four", 10), (1, "one two three four", 10), (1, "five six seven eight", 20), (None, None, 30)]
    table = spark.createDataFrame(rows, "doc_id long, text string, code int")
    found = simhash.near_duplicates(table, "doc_id", keep=["code"])
    assert found.columns == ["doc_id", "fingerprint", "component_id", "code"]
    assert sorted((r.code, r.doc_id) for r in found.collect()) == [(10, 1), (10, 1), (20, 1), (30, None)]
