import numpy as np
import pytest

from codetrawl.llm import grades, jobs
from codetrawl.llm.tables import read_table


def test_scale_equals_the_weighted_features():
    rng = np.random.default_rng(1)
    weights = rng.standard_normal(grades.BUCKETS)
    known = grades._Remembered(weights.tolist())
    for text in ("One two two. TWO!! %x% 3,4 \n two", "", " ", "a " * 50, "| |"):
        buckets, values = grades.features(text)
        assert grades.place_on_scale(text, known) == pytest.approx(float((weights[buckets] * values).sum()), abs=1e-4)


def test_held_out_documents_are_graded_well(spark, sf01):
    docs, labels = read_table(spark, sf01, "documents"), read_table(spark, sf01, "labels")
    model = jobs.grade_model(docs, labels.where("doc_id % 4 <> 0"))
    assert (np.diff(model.thresholds) >= 0).all()
    rows = (grades.grade_documents(docs, model, jobs.CLEAN).join(labels, "doc_id").where("doc_id % 4 = 0")
            .select("lang", "quality", "toxic", "tail_probability").toPandas())
    kept = rows["tail_probability"] >= 0.5
    assert kept[(rows["quality"] == 1) & (rows["toxic"] == 0)].mean() >= 0.99
    assert kept[rows["quality"] == 0].mean() <= 0.15
    toxic = (rows["quality"] == 1) & (rows["toxic"] == 1)
    found = (~kept[toxic]).groupby(rows["lang"][toxic]).mean()
    assert len(found) == 4 and found.min() >= 0.8, found


def test_odd_rows_and_tables(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (None, "fine words", 5), (2, "fine words", 5)],
                                 "doc_id long, text string, expected_grade int")
    ratings = spark.createDataFrame([(2, 1), (2, 0), (None, 1), (3, None)], "doc_id long, grade int")
    for rated in (ratings, ratings.limit(0)):
        model = grades.fit(grades.rated_features(docs, rated))
        got = grades.grade_documents(docs, model, 1)
        assert got.columns == ["doc_id", "text", "expected_grade", "tail_probability"]
        assert grades.keep_documents(docs, model, 1).columns == docs.columns
        assert {r.expected_grade for r in grades.keep_documents(docs, model, 1).collect()} <= {5}
        assert {r.tail_probability for r in got.where("doc_id = 1").collect()} == {0.0}
        assert got.count() == 4 and grades.grade_documents(docs.limit(0), model, 1).count() == 0


def test_fit_equals_a_plain_optimiser(monkeypatch):
    monkeypatch.setattr(grades, "STEPS", 4000)
    rng = np.random.default_rng(3)
    n, words = 60, 12
    held = rng.random((n, words)) < 0.4
    value = np.where(held, rng.integers(1, 4, (n, words)), 0).astype(np.float32)
    rating = np.clip(np.round(value[:, :3].sum(1) / 3 + rng.normal(0, 0.6, n)), 0, 2).astype(int)
    rated = grades.RatedFeatures(held.sum(1), np.nonzero(held)[1].astype(np.int32) * 7, value[held], rating)
    model = grades.fit(rated)
    above = rating[:, None] > np.arange(2)

    def loss(weights, thresholds):
        chance = 1 / (1 + np.exp(thresholds - (value @ weights)[:, None]))
        return -np.log(np.where(above, chance, 1 - chance)).sum(1).mean() + grades.SPARSITY * np.abs(weights).sum()

    weights, thresholds, rate = np.zeros(words), np.zeros(2), 0.02
    for _ in range(60_000):  # plain steps on the whole table, with shrinking for the pull to zero
        error = 1 / (1 + np.exp(thresholds - (value @ weights)[:, None])) - above
        weights = weights - rate * value.T @ error.sum(1) / n
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * grades.SPARSITY, 0)
        thresholds = thresholds + rate * error.mean(0)
    fitted = model.weights[np.arange(words) * 7]
    assert loss(fitted, model.thresholds) <= loss(weights, thresholds) + 1e-4
    assert np.abs(fitted - weights).max() < 0.05
