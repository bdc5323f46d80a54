"""Choosing, tuning and auditing on a small, cleanly separated table made up for the tests."""

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from motionml.operators import classifier as clf
from motionml.plans.learners import CHOSEN_MODEL, TUNED_MODEL, audit_labels, choose_learner, tune
from motionml.sources.models import ModelStore

NAMES = ["a", "b"]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(240).selectExpr(
        "concat('rec', id div 12, '_', id % 12) AS _id", "'f.csv' AS file", "id AS row",
        "cast(id % 3 + 1 AS int) AS activity",
        "array(cast(id % 3 AS double) + id / 10000D, cast(id % 3 = 1 AS double)) AS features")


def learners():
    return {"tree": DecisionTreeClassifier(seed=1), "again": DecisionTreeClassifier(seed=1),
            "logistic": clf.logistic_regression(base=clf.KEPT_SETTINGS)}


def test_the_first_of_equally_good_learners_is_stored(spark, rows, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    found = {r.learner: r for r in choose_learner(rows, NAMES, learners(), store).collect()}
    assert [name for name, r in found.items() if r.chosen] == ["tree"]
    assert found["tree"].accuracy == found["again"].accuracy == 1.0
    # Labels without any relation to the features: no learner passes, and the stored model stays.
    mixed = rows.withColumn("activity", (F.abs(F.xxhash64("_id")) % 6 + 1).cast("int"))
    assert not any(r.chosen or r.passed for r in choose_learner(mixed, NAMES, learners(), store).collect())
    stored = store.load(CHOSEN_MODEL)
    assert clf.score(stored.model, rows, ["activity"]).where("prediction != activity").count() == 0


def test_tuning_marks_one_setting_and_stores_its_model(spark, rows, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    settings = [{"regParam": 0.01, "maxIter": 5}, {"regParam": 0.01, "maxIter": 20}, {"regParam": 5.0, "maxIter": 5}]
    found = tune(rows, NAMES, settings, store).collect()
    best = [r for r in found if r.best]
    assert len(best) == 1 and best[0].cv_accuracy == max(r.cv_accuracy for r in found)
    assert [r.holdout_accuracy is not None for r in found] == [r.best for r in found]
    assert store.load(TUNED_MODEL).features == NAMES
    with pytest.raises(clf.NoTrainingRows):
        tune(rows.where("false"), NAMES, settings, store)


def test_a_wrong_label_is_suspect(rows):
    wrong = "rec4_6"
    changed = rows.withColumn("activity", F.when(F.col("_id") == wrong, F.col("activity") % 3 + 1)
                              .otherwise(F.col("activity")).cast("int"))
    found = audit_labels(changed.union(changed.limit(5))).collect()
    assert len(found) == 240
    assert [r._id for r in found if r.prediction != r.activity] == [wrong]
    assert all(r.p_label <= r.p_prediction and r.recording == r._id.split("_")[0] for r in found)


def test_labels_of_a_single_recording_stay_without_scores(rows):
    found = audit_labels(rows.where("_id LIKE 'rec0%'")).collect()
    assert len(found) == 12 and not any(r.suspect or r.prediction is not None for r in found)
