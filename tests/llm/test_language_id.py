"""Language identification on texts made up for the tests."""

import random

import pytest

from shiptally.llm import language_id

SYLLABLES = {"aa": ["ka", "lo", "mi", "ten"], "bb": ["sch", "ung", "ei", "der"], "cc": ["çã", "éo", "lh", "os"]}


def _texts(rng, lang, n):
    def word():
        return "".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 5)))

    return [" ".join(word() for _ in range(rng.randrange(3, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(t, lang) for lang in SYLLABLES for t in _texts(rng, lang, 150)]
    # A text that makes up a third of the rows, and rows that teach nothing.
    rows += [(rows[0][0], "aa")] * 200 + [(None, "aa"), ("", "bb"), ("123", "cc"), ("ka lo", None)]
    return language_id.train(spark.createDataFrame(rows, "text string, lang string"))


def test_new_texts_are_recognised(spark, model):
    rng = random.Random(2)
    rows = [(lang, t) for lang in SYLLABLES for t in _texts(rng, lang, 100)]
    table = spark.createDataFrame(rows, "want string, text string")
    got = language_id.identify(table, model).collect()
    assert len(got) == 300 and sum(r.want == r.lang_pred for r in got) >= 297
    assert all(0 < r.score <= 1 for r in got) and sum(r.accepted for r in got) >= 270


def test_odd_texts(spark, model):
    long = "kalomi " * 200_000
    rows = [(None, 1), ("", 1), (" 12 .", 1), ("中文", 1), (long, 1), (long, 1), ("ka", None)]
    table = spark.createDataFrame(rows, "text string, score int")
    got = language_id.identify(table, model).collect()
    assert [r.lang_pred for r in got][:3] == ["und"] * 3 and [r.score for r in got][:3] == [0.0] * 3
    assert got[3].lang_pred in SYLLABLES and got[4] == got[5] and got[4].lang_pred == got[6].lang_pred == "aa"
    assert not any(r.accepted for r in got[:3])


def test_a_model_without_examples(spark):
    nothing = language_id.train(spark.createDataFrame([("ka", None)], "text string, lang string"))
    got = language_id.identify(spark.createDataFrame([("ka",)], "text string"), nothing).first()
    assert (got.lang_pred, got.score, got.accepted) == ("und", 0.0, False)


def test_same_rows_give_the_same_model(spark):
    rng = random.Random(5)
    rows = [(t, lang) for lang in SYLLABLES for t in _texts(rng, lang, 40)]
    a, b = (language_id.train(spark.createDataFrame(r, "text string, lang string").repartition(n))
            for r, n in ((rows, 1), (rows[::-1], 5)))
    assert a.least_score == b.least_score and (a.logits == b.logits).all()
