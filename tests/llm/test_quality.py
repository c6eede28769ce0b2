import random

import numpy as np
import pytest

from tessera.llm import quality
from tessera.llm.quality import keep_good, score_grades, train


def rated_texts(n, seed):
    """Texts made up for the test: symbol junk (0), prose with a bad word (1) and prose (2)."""
    rng = random.Random(seed)
    words = [f"word{chr(97 + k)}" for k in range(26)]
    for k in range(n):
        grade = k % 3
        text = [rng.choice(words) for _ in range(rng.randint(30, 80))]
        if grade == 0:
            text = [w.upper() + "!!" for w in text]
        if grade == 1:
            text[rng.randrange(len(text))] = "badword"
        yield k, " ".join(text), grade


@pytest.fixture(scope="module")
def model(spark):
    rows = list(rated_texts(450, 1))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    grades = spark.createDataFrame([(i, g) for i, _, g in rows] + [(0, None), (None, 1)], "doc_id long, grade int")
    return train(docs, grades)


def test_held_out_grades(spark, model):
    rows = list(rated_texts(300, 2))
    docs = spark.createDataFrame([(i, t, 7) for i, t, _ in rows], "doc_id long, text string, kept int")
    got = {r.doc_id: r for r in score_grades(docs, model).collect()}
    assert np.mean([got[i].kept == (g == 2) for i, _, g in rows]) > 0.95
    means = [np.mean([got[i].expected_grade for i, _, g in rows if g == k]) for k in range(3)]
    assert means[0] < means[1] < means[2]
    kept = {r.doc_id for r in keep_good(docs, model).select("doc_id", "kept").collect()}
    assert kept == {i for i in got if got[i].kept}


def test_odd_texts_and_missing_labels(spark, model):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "\n"), (4, "word " * 300_000)], "doc_id long, text string")
    got = score_grades(docs, model).collect()
    assert len(got) == 4 and all(0 <= r.top_chance <= 1 for r in got)
    empty = train(docs, spark.createDataFrame([], "doc_id long, grade int"))
    assert [r.top_chance for r in score_grades(docs, empty).collect()] == [0.5] * 4
    assert keep_good(docs.limit(0), empty).count() == 0


def test_fit_follows_the_gradient():
    rng = np.random.default_rng(3)
    number = rng.integers(0, 20, 4000)
    offsets = np.arange(0, 4001, 10)
    grade = np.digitize(np.add.reduceat((number < 5).astype(float), offsets[:-1]), [2, 4])
    model = quality.fit_grades(number, np.ones(4000), offsets, grade, 3)
    assert model.thresholds[0] < model.thresholds[1]
    assert model.weights[:5].min() > model.weights[5:20].max()
