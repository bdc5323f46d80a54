"""Fitting, scoring, gate, and stored models on a small six-class task built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from motionml.operators import classifier as clf
from motionml.session import fresh_dir
from motionml.sources.models import MissingModelError, ModelStore

NAMES = [f"x{i}" for i in range(6)]


@pytest.fixture(scope="module")
def rows(spark):
    """Six features; class k (1..6) lifts feature k-1 well above the noise."""
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 6, size=600)
    x = rng.normal(0, 0.3, size=(600, 6))
    x[np.arange(600), labels] += 2.0
    data = [(f"id{i}", "made-up.csv", i, int(labels[i]) + 1, [float(a) for a in v]) for i, v in enumerate(x)]
    data.append(("idnull", "made-up.csv", 600, 1, [0.1, None, 0.2, 0.3, 0.4, 0.5]))
    data.append(("idunlabelled", "made-up.csv", 601, None, [0.1, 0.9, 0.2, 0.3, 0.4, 0.5]))
    return spark.createDataFrame(data, "_id string, file string, row bigint, activity int, features array<double>")


@pytest.fixture(scope="module")
def model(rows):
    return clf.fit(rows, base=clf.QUICK_SETTINGS, overrides=[clf.KEPT_SETTINGS])


def test_last_override_wins(model):
    assert model.getOrDefault("maxIter") == 30
    assert model.getOrDefault("regParam") == 0.1
    assert model.numClasses == 7


def test_scores_match_softmax_of_coefficients(model, rows):
    scored = clf.score(model, clf.usable(rows, None), ["_id", "features"]).collect()
    w = model.coefficientMatrix.toArray()
    b = model.interceptVector.toArray()
    for r in scored[:50]:
        margins = w @ np.array(r["features"]) + b
        probs = np.exp(margins - margins.max())
        probs /= probs.sum()
        assert np.allclose(r["probability"], probs, atol=1e-9)
        assert r["prediction"] == float(np.argmax(r["probability"]))
        assert abs(sum(r["probability"]) - 1) < 1e-9
    assert len(scored) == 601
    assert "idnull" not in {r["_id"] for r in scored}
    assert "idunlabelled" in {r["_id"] for r in scored}


def test_holdout_accuracy_and_counts(rows):
    result = clf.fit_with_holdout(rows, settings=clf.QUICK_SETTINGS)
    assert result.n_train + result.n_test == 600
    assert result.accuracy > 0.9


def test_store_round_trip_and_missing_name(spark, model, rows):
    store = ModelStore(spark, fresh_dir(spark, "models"))
    with pytest.raises(MissingModelError, match="lrm"):
        store.load("lrm")
    store.save("lrm", model, NAMES, ["float"] * 6)
    loaded = store.load("lrm")
    assert loaded.features == NAMES
    before = clf.score(model, clf.usable(rows, None), ["_id"]).orderBy("_id").collect()
    after = clf.score(loaded.model, clf.usable(rows, None), ["_id"]).orderBy("_id").collect()
    assert [r["probability"] for r in before] == [r["probability"] for r in after]


def test_rejected_model_leaves_the_stored_one(spark, rows):
    from motionml.plans.training import train_and_gate
    store = ModelStore(spark, fresh_dir(spark, "models"))
    train_and_gate(rows, NAMES, store, raise_on_reject=True)
    first = store._latest_record("lrm")["path"]
    noise = rows.withColumn("activity", (F.abs(F.hash("_id")) % 6 + 1).cast("int"))
    with pytest.raises(clf.GateRejected, match="not above 0.9"):
        train_and_gate(noise, NAMES, store, raise_on_reject=True)
    assert store._latest_record("lrm")["path"] == first


def test_align_features_by_name(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0],)], "features array<double>")
    out = clf.align_features(df, ["a", "b", "c"], ["c", "a"]).first()["features"]
    assert out == [3.0, 1.0]


def test_absent_classes_keep_their_place(rows):
    model = clf.fit(rows.where("activity < 5"), base=clf.QUICK_SETTINGS)
    assert model.numClasses == 7
    scored = clf.score(model, clf.usable(rows, None), ["_id"])
    assert {len(r["probability"]) for r in scored.collect()} == {7}


def test_another_learner_is_gated_saved_and_loaded(spark, rows):
    from pyspark.ml.classification import RandomForestClassifier
    from motionml.plans.training import score_rows, train_and_gate
    store = ModelStore(spark, fresh_dir(spark, "models"))
    result, passed = train_and_gate(rows, NAMES, store, True, RandomForestClassifier(numTrees=10, seed=1))
    assert passed and type(store.load("lrm").model) is type(result.model)
    scored = score_rows(store.load("lrm"), rows, NAMES).where("activity IS NOT NULL")
    assert scored.where("prediction = activity").count() > 0.9 * scored.count()
