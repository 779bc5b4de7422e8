"""Quality measures by plain counting, the language model's probabilities, and what rules and classifier keep."""

import random

import numpy as np

from revlens.llm import quality_classifier, quality_rules


def _prose(rng, words=120):
    parts = ["an", "the", "re", "ing", "ed", "ly", "tion", "or"]
    return " ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(words))


def _junk(rng):
    return " ".join(w.upper() + rng.choice(["!!", "&&&", "$$$"]) for w in _prose(rng).split())


def test_repeated_words_by_plain_counting():
    rng = random.Random(2)
    for _ in range(60):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randrange(60))]
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 8)}
        assert quality_rules.repeated_words(words) == len(covered)


def test_measures():
    assert quality_rules.measures("é #a\n\nx\nx\n x".encode()) == (5, 6, 1, 1, 0)
    assert quality_rules.measures(None) == quality_rules.measures(b"") == (0, 0, 0, 0, 0)


def test_model_chances_of_the_next_character_add_up(spark):
    rng = random.Random(1)
    starts = ("ing", "the", "qqq")
    # Too many digits to be counted, but every next character after each start gets a probability.
    probes = [("en", "".join(start + chr(c) for c in range(1, 4096)) + "0" * 20_000) for start in starts]
    table = spark.createDataFrame([("en", _prose(rng)) for _ in range(20)] + probes + [(None, None)], "lang string, text string")
    model = quality_rules.sorted_arrays(quality_rules.language_model(table).toArrow())
    # After seen and unseen characters alike, all next characters share a probability of about one.
    for before in starts:
        prefix = quality_rules.log_perplexity("en", before, model) * len(before)
        chances = [np.exp(prefix - quality_rules.log_perplexity("en", before + chr(c), model) * (len(before) + 1)) for c in range(1, 4096)]
        assert abs(sum(chances) - 1) < 0.05


def test_parts_of_the_model_add_up(spark):
    texts = spark.createDataFrame([(i // 2, "en", _prose(random.Random(i // 2))) for i in range(40)] + [(99, "de", "")], "key long, lang string, text string")
    whole = {r.key: r.log_perplexity for r in quality_rules.log_perplexities(texts).collect()}
    parts = {r.key: r.log_perplexity for r in quality_rules.log_perplexities(texts, part_size=200).collect()}
    assert len(whole) == 21 and whole[99] == 0 and all(whole[i] > 0 for i in range(20))
    assert whole.keys() == parts.keys() and all(abs(whole[i] - parts[i]) < 1e-9 for i in whole)


def test_rules_keep_prose_and_reject_junk(spark):
    rng = random.Random(4)
    rows = [(i, _prose(rng), "en", 1) for i in range(200)] + [(200 + i, _junk(rng), "en", 1) for i in range(10)]
    rows += [(300, None, "en", 1), (301, "too short", None, 1), (302, "same old words again and again here now " * 9, "en", 1)]
    judged = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, kept int"), "doc_id").collect()}
    assert len(judged) == len(rows) and all(judged[i].kept for i in range(200))
    assert not any(judged[i].kept for i in judged if i >= 200)
    assert [judged[i].base_failed for i in (200, 300, 301, 302)] == [False, True, True, True]


def test_languages_without_plain_texts_have_a_working_band(spark):
    rng = random.Random(7)
    # The corrupted texts are made up for the test.
    junk = lambda: " ".join("".join(rng.choices("#$%&*+=<>?@^~QXZ0123456789", k=6)) for _ in range(60))
    rows = [(i, _prose(rng).upper(), "caps") for i in range(200)] + [(200 + i, junk(), "caps") for i in range(3)]
    judged = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "doc_id").collect()}
    assert all(judged[i].kept for i in range(200)) and not any(judged[i].kept or judged[i].base_failed for i in range(200, 203))


def test_band_rejects_texts_that_are_too_predictable(spark):
    rng = random.Random(3)
    few = lambda: " ".join("".join(rng.choices(["tion", "the"], k=rng.randrange(1, 4))) for _ in range(120))
    rows = [(i, _prose(rng), "en") for i in range(200)] + [(200 + i, few(), "en") for i in range(3)]
    judged = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "doc_id").collect()}
    assert all(judged[i].kept for i in range(200)) and not any(judged[i].kept or judged[i].base_failed for i in range(200, 203))


def test_classifier_learns_from_its_labellers(spark):
    rng = random.Random(6)
    rows = [(i, _prose(rng), "x") for i in range(300)] + [(300 + i, _junk(rng), "x") for i in range(40)] + [(400, None, "x"), (401, "", "x")]
    judged = {r.doc_id: r.kept for r in quality_classifier.classify_quality(spark.createDataFrame(rows, "doc_id long, text string, score string"), "doc_id").collect()}
    assert sum(judged[i] for i in range(300)) >= 297 and not any(judged[i] for i in judged if i >= 300)
    assert quality_classifier.classify_quality(spark.createDataFrame([], "doc_id long, text string"), "doc_id").count() == 0


def test_em_trusts_labellers_that_agree():
    chances = quality_classifier.label_chances({"2222222": 800, "0002222": 100, "0022222": 50, "2222202": 50})
    assert chances["0002222"] < 0.1 < 0.9 < chances["2222222"]
