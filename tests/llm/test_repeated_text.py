"""Removed bytes against a count of every string, for passages, periods, copies and odd rows."""

import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from revlens.llm import queries, repeated_text
from revlens.session import shared_folder

LENGTH = repeated_text.LENGTH


def _plain(texts):
    """(bytes, removed, runs, digest) of each text, by looking at every string."""
    data = [(t or "").encode() for t in texts]
    times = Counter(t[i : i + LENGTH] for t in data for i in range(len(t) - LENGTH + 1))
    result = []
    for t in data:
        gone = [False] * len(t)
        for i in range(len(t) - LENGTH + 1):
            if times[t[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = [True] * LENGTH
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        result.append((len(t), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    return result


def test_cover_reaches_every_remainder():
    assert {(a - b) % repeated_text.PERIOD for a in repeated_text.COVER for b in repeated_text.COVER} == set(range(repeated_text.PERIOD))


@pytest.mark.parametrize("crowd", [repeated_text.CROWD, 2])
def test_same_bytes_go_as_by_plain_counting(spark, crowd):
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choices("abcdé ", k=n))
    passage, short = noise(600), noise(LENGTH // 2)
    texts = [noise(rng.randrange(900)) + passage[rng.randrange(50) : 600 - rng.randrange(50)] + noise(rng.randrange(500)) for _ in range(12)]
    texts += [noise(50) + short, short, "ab" * 700, "x" * (LENGTH + 1), "y" * LENGTH, texts[0], texts[1][:700], None, "", noise(30_000)]
    table = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, anchor int")
    found = repeated_text.remove_repeats(table, crowd=crowd).orderBy("doc_id").select("repeats.*").collect()
    assert [tuple(r)[:4] for r in found] == _plain(texts)
    assert found[-1].kept == texts[-1]


def test_empty_table(spark):
    assert repeated_text.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passages_are_also_measured_in_words(spark):
    rng = random.Random(8)
    noise = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    short = lambda n: " ".join("".join(rng.choices("abcdé", k=3)) for _ in range(n))
    passage, almost, twice = short(51), short(50), short(60)
    assert len(passage.encode()) < LENGTH
    texts = [
        f"{noise(30)} ({passage}). {noise(9)}", f"{noise(5)}\n" + passage.replace(" ", "\n"), f"{noise(9)} {almost} {noise(9)}", f"{almost} {noise(70)}",
        f"{twice} {noise(80)} {twice}", "é" * LENGTH, "é" * LENGTH, None, "", " . ",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = [r.kept for r in repeated_text.remove_repeats(table, words=51).orderBy("doc_id").select("repeats.kept").collect()]
    assert kept[0] == texts[0].replace(passage, "") and kept[1] == texts[1].split("\n")[0] + "\n"
    assert kept[2:4] == texts[2:4] and kept[4] == texts[4].replace(twice, "")
    assert kept[5:] == ["", "", "", "", " . "]


def test_pipeline_removes_shared_passages_of_over_fifty_words(spark):
    rng = random.Random(9)
    noise = lambda n: " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))
    passage = noise(59)
    table = spark.createDataFrame([(i, f"{noise(20)} {passage} {noise(20)}") for i in range(2)], "doc_id long, text string")
    assert len(passage) < LENGTH
    assert not any(passage in r.text for r in corpus_pipeline.cut_repeated_passages(spark, table, "").collect())


def test_query_also_finds_short_passages_of_over_fifty_words(spark, tmp_path):
    rng = random.Random(10)
    noise = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    passage, long = " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(60)), noise(90)
    texts = [f"{noise(20)} {passage} {noise(20)}", f"{noise(9)} {passage}", f"{long} {noise(9)}", f"{noise(9)} {long} {passage}", noise(80), None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.documents_without_repeats(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert len(passage) < LENGTH < len(long)
    assert [tuple(r)[1:5] for r in found] == _plain(texts)
    assert [r.n_repeated > r.n_removed for r in found] == [True, True, False, True, False, False]
    assert not any(passage in r.text or long in r.text for r in found) and found[4].text == texts[4]


@pytest.mark.parametrize("crowd", [repeated_text.CROWD, 2])
def test_same_words_go_as_by_plain_counting(spark, crowd):
    rng, count = random.Random(11), 9
    noise = lambda n: rng.choices("abcdefghijklmnopqrstuvwxyz", k=n)
    passage = noise(40)
    texts = [" ".join(noise(rng.randrange(20)) + passage[rng.randrange(30) :][: rng.randrange(5, 25)] + noise(rng.randrange(20))) for _ in range(40)]
    texts += ["a b c " * 9, " ".join(passage), " ".join(passage), "x", ""]
    words = [t.split() for t in texts]
    times = Counter(tuple(w[i : i + count]) for w in words for i in range(len(w) - count + 1))
    expected = []
    for w in words:
        runs = [i for i in range(len(w) - count + 1) if times[tuple(w[i : i + count])] > 1]
        places = {i + j for i in runs for j in range(count)}
        # Words of one letter, with the space after each but the last of an unbroken run.
        expected.append(sum(2 if any(i <= p < i + count - 1 for i in runs) else 1 for p in places))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeated_text.remove_repeats(table, crowd=crowd, words=count).orderBy("doc_id").select("repeats.n_removed").collect()
    assert [r.n_removed for r in found] == expected


def test_little_is_kept_on_disk_for_a_long_passage(spark):
    rng = random.Random(12)
    noise = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    passage = noise(3000)
    table = spark.createDataFrame([(i, f"{noise(20)} {passage} {noise(20)}") for i in range(2)], "doc_id long, text string")
    folder = Path(f"{shared_folder(spark)}/revlens")
    before = set(folder.glob("*"))
    assert all(r.n_spans == 1 for r in repeated_text.remove_repeats(table, words=51).select("repeats.n_spans").collect())
    left = set(folder.glob("*")) - before
    assert [path.name.rpartition("-")[0] for path in left] == ["repeated-ranges"]
    assert [len(r["all"]) for r in spark.read.parquet(str(left.pop())).collect()] == [1, 1]
