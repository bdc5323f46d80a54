"""Jobs that fit several models: choose a learner, tune settings, audit labels."""

from __future__ import annotations

import logging
from collections.abc import Callable
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionml.functions.splits import hash_bucket
from motionml.operators import classifier as clf
from motionml.plans.training import FEATURE_TYPE, model_store, packed_readings
from motionml.session import ensure_checkpoint_dir
from motionml.sources.models import ModelStore

log = logging.getLogger(__name__)

CHOSEN_MODEL, TUNED_MODEL = "best_learner", "tuned"
#: Models fitted at the same time; each fit has short steps that leave executors idle.
PARALLEL_FITS = 4
LABEL_FOLDS, TUNING_FOLDS = 5, 3
#: A disagreement with the label counts when its prediction is more probable than this.
SUSPECT_ABOVE = 0.55


def _at_once(spark: SparkSession, work: Callable, items: list) -> list:
    with ThreadPool(PARALLEL_FITS) as pool:
        return pool.map(inheritable_thread_target(spark)(work), items)


def _save(store: ModelStore, name: str, result: clf.HoldoutResult, names: list[str]) -> None:
    store.save(name, result.model, names, [FEATURE_TYPE] * len(names),
               {"accuracy": result.accuracy, "n_train": result.n_train, "n_test": result.n_test})


def choose_learner(rows: DataFrame, names: list[str], learners: dict[str, Estimator], store: ModelStore) -> DataFrame:
    """Fit every classifier on the same training rows and compare them on the same test rows.

    The most accurate one that passes the gate (on a tie, the first) is stored; if none
    does, an earlier stored model stays.
    """
    spark = rows.sparkSession
    vectors = clf.store_vectors(rows)
    results = {name: clf.fit_and_test(vectors, learner=learner) for name, learner in learners.items()}
    passed = [name for name, result in results.items() if clf.gate_passes(result.accuracy)]
    chosen = max(passed, key=lambda name: results[name].accuracy, default=None)
    if chosen:
        _save(store, CHOSEN_MODEL, results[chosen], names)
    else:
        log.warning("no learner passed the gate; the stored model is unchanged")
    return spark.createDataFrame(
        [(name, r.n_test, r.accuracy, name in passed, name == chosen) for name, r in results.items()],
        "learner string, n_test bigint, accuracy double, passed boolean, chosen boolean")


def cross_validate(train: DataFrame, settings: list[dict]) -> tuple[int, list[int]]:
    """Training vectors with a ``fold``: how many there are, and how many of them each setting
    predicts right when fitted on the other folds."""
    sizes = dict(train.groupBy("fold").count().collect())
    if not sizes:
        raise clf.NoTrainingRows("no training row has a label and no null feature; nothing to fit")

    def right(task: tuple[int, int]) -> int:
        setting, held = settings[task[0]], task[1]
        if len(sizes) == 1:  # no other fold to fit on
            return 0
        model = clf.logistic_regression(base=setting).fit(train.where(F.col("fold") != held).drop("fold"))
        tested = model.transform(train.where(F.col("fold") == held))
        return tested.agg(F.count_if(F.col("prediction") == F.col(clf.LABEL))).first()[0]

    tasks = list(product(range(len(settings)), sizes))
    counts = _at_once(train.sparkSession, right, tasks)
    return sum(sizes.values()), [sum(n for (i, _), n in zip(tasks, counts) if i == s) for s in range(len(settings))]


def tune(rows: DataFrame, names: list[str], settings: list[dict], store: ModelStore) -> DataFrame:
    """Choose ``regParam`` and ``maxIter`` by cross-validation on the training rows, refit on
    all of them and test once; the model is stored when it passes the gate."""
    vectors = clf.store_vectors(rows, fold=hash_bucket("_id", "fold", TUNING_FOLDS))
    n_train, right = cross_validate(vectors.where(F.col("split") == "train").drop("split"), settings)
    best = max(range(len(settings)), key=lambda i: (right[i], settings[i]["regParam"], -settings[i]["maxIter"]))
    result = clf.fit_and_test(vectors, settings=settings[best])
    if clf.gate_passes(result.accuracy):
        _save(store, TUNED_MODEL, result, names)
    return rows.sparkSession.createDataFrame(
        [(s["regParam"], s["maxIter"], n_train, right[i] / n_train, i == best, result.accuracy if i == best else None)
         for i, s in enumerate(settings)],
        "reg_param double, max_iter int, n_train bigint, cv_accuracy double, best boolean, holdout_accuracy double")


def audit_labels(rows: DataFrame) -> DataFrame:
    """Score every labelled row with a model fitted on other recordings only, and mark
    confident disagreements with its label as ``suspect``.

    A recording is the ``_id`` up to its last underscore. Rows with equal ``_id`` and
    ``file`` count once. If all rows fall into one fold, they stay without scores.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = (clf.usable(rows).dropDuplicates(["_id", "file"])
            .withColumn("recording", F.regexp_replace("_id", r"_[^_]*\z", ""))
            .withColumn("fold", hash_bucket("recording", buckets=LABEL_FOLDS).cast("int")).checkpoint())
    keys = ["_id", "file", "row", clf.LABEL, "recording", "fold"]
    found = [r.fold for r in rows.select("fold").distinct().collect()]

    def scored(fold: int) -> DataFrame:
        model = clf.fit(rows.where(F.col("fold") != fold), base=clf.KEPT_SETTINGS)
        return clf.score(model, rows.where(F.col("fold") == fold), keys)

    if len(found) > 1:
        parts = _at_once(rows.sparkSession, scored, found)
    else:
        parts = [rows.select(*keys, F.lit(None).cast("array<double>").alias("probability"),
                             F.lit(None).cast("double").alias("prediction"))]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    result = result.withColumns({"p_label": F.get("probability", F.col(clf.LABEL)),
                                 "p_prediction": F.get("probability", F.col("prediction").cast("int"))})
    suspect = (F.col("prediction") != F.col(clf.LABEL)) & (F.col("p_prediction") > SUSPECT_ABOVE)
    return result.select(*keys, "prediction", "p_label", "p_prediction",
                         F.coalesce(suspect, F.lit(False)).alias("suspect"))


# ---------------------------------------------------------------- jobs

def choose_learner_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compare logistic regression, a decision tree and a random forest; store the best that passes the gate."""
    rows, names = packed_readings(spark, folder)
    learners = {"logistic": clf.logistic_regression(base=clf.KEPT_SETTINGS),
                "tree": DecisionTreeClassifier(seed=1), "forest": RandomForestClassifier(seed=1)}
    return choose_learner(rows, names, learners, model_store(spark, folder))


def tune_job(spark: SparkSession, folder: str) -> DataFrame:
    """Choose penalty weight and iteration limit by cross-validation, refit, and test once."""
    rows, names = packed_readings(spark, folder)
    settings = [{"regParam": reg, "maxIter": steps} for reg, steps in product((0.01, 0.1), (10, 30))]
    return tune(rows, names, settings, model_store(spark, folder))


def label_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of readings that are probably wrong, by models that never saw the row's recording."""
    rows, _ = packed_readings(spark, folder)
    return audit_labels(rows)
