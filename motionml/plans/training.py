"""Jobs that fit, gate, store, load and apply the activity classifier.

Models live in a model store below the shared folder, one per source folder.
Loading never trains: a missing model is an error. The ready jobs that need a
stored model run the training job first, so that it fits the data of that run.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionml.functions.columns import double_array
from motionml.functions.columns import feature_columns as list_features
from motionml.functions.metrics import accuracy_tally
from motionml.functions.splits import split_side
from motionml.operators import classifier as clf
from motionml.operators.correlation import CorrelationPruner
from motionml.session import shared_dir
from motionml.sources.folder import read_table
from motionml.sources.models import ModelStore

log = logging.getLogger(__name__)

MODEL_NAME = "lrm"
KEYS = ["_id", "file", "row"]
FEATURE_TYPE = "float"


def model_store(spark: SparkSession, folder: str) -> ModelStore:
    """The model store for models fitted on the tables of ``folder``."""
    key = hashlib.md5(folder.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return ModelStore(spark, f"{shared_dir(spark)}/models/{key}")


def packed_readings(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """``readings`` in the prepared shape and its feature names in table order."""
    readings = read_table(spark, folder, "readings")
    names = list_features(readings.columns)
    return clf.pack(readings, names, KEYS + [clf.LABEL]), names


def train_and_gate(rows: DataFrame, names: list[str], store: ModelStore,
                   raise_on_reject: bool, learner: Estimator | None = None) -> tuple[clf.HoldoutResult, bool]:
    """Fit with a holdout and store the model (with its feature names and
    types) only when the gate passes; a rejection leaves the stored model as
    it was and, with ``raise_on_reject``, fails stating the accuracy. ``learner``
    may be any classifier; the default is the kept logistic regression."""
    result = clf.fit_with_holdout(rows, learner=learner)
    passed = clf.gate_passes(result.accuracy)
    if passed:
        store.save(MODEL_NAME, result.model, names, [FEATURE_TYPE] * len(names),
                   {"accuracy": result.accuracy, "n_train": result.n_train, "n_test": result.n_test})
    else:
        message = (f"model rejected: holdout accuracy {result.accuracy} is not above "
                   f"{clf.GATE_THRESHOLD}; the stored model is unchanged")
        log.warning(message)
        if raise_on_reject:
            raise clf.GateRejected(message)
    return result, passed


def train_rows(spark: SparkSession, rows: DataFrame, names: list[str], store: ModelStore) -> DataFrame:
    """Split, fit, test and gate; the model is stored only when it passes, else
    the job fails stating the accuracy."""
    result, passed = train_and_gate(rows, names, store, raise_on_reject=True)
    return spark.createDataFrame(
        [(result.n_train, result.n_test, result.accuracy, clf.GATE_THRESHOLD, passed)],
        "n_train bigint, n_test bigint, accuracy double, threshold double, passed boolean")


def stored_model(spark: SparkSession, folder: str):
    """The stored model for ``folder``; an error when there is none."""
    return model_store(spark, folder).load(MODEL_NAME)


def score_rows(stored, rows: DataFrame, names: list[str]) -> DataFrame:
    """Score rows without a null feature with a stored model, binding features by name."""
    aligned = clf.align_features(clf.usable(rows, None), names, stored.features)
    return clf.score(stored.model, aligned, KEYS + [clf.LABEL])


# ---------------------------------------------------------------- jobs

def train_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the train side of the hash split, gate on holdout accuracy, store if passed."""
    rows, names = packed_readings(spark, folder)
    return train_rows(spark, rows, names, model_store(spark, folder))


def lr_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The quick fit (10 iterations, penalty 0.01) on the training rows: its coefficients."""
    rows, _ = packed_readings(spark, folder)
    train = rows.where(split_side("_id") == "train")
    model = clf.fit(train, base=clf.QUICK_SETTINGS)
    return clf.model_coefficients(spark, model, clf.QUICK_SETTINGS)


def _kept_fit(rows: DataFrame):
    """The quick settings overridden by the kept ones, fitted on the training rows."""
    return clf.fit(rows.where(split_side("_id") == "train"), base=clf.QUICK_SETTINGS, overrides=[clf.KEPT_SETTINGS])


def lr_fit_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """The kept fit: quick settings overridden by the kept ones, last value winning."""
    rows, _ = packed_readings(spark, folder)
    return clf.model_coefficients(spark, _kept_fit(rows), clf.KEPT_SETTINGS)


def _usable_test_rows(rows: DataFrame) -> int:
    return clf.usable(rows).where(split_side("_id") == "test").count()


def holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows and accuracy of the kept fit; accuracy is null when nothing can
    be fitted or tested."""
    rows, _ = packed_readings(spark, folder)
    try:
        result = clf.fit_with_holdout(rows)
        figures = (result.n_test, result.accuracy)
    except clf.NoTrainingRows:
        figures = (_usable_test_rows(rows), None)
    return spark.createDataFrame([figures], "n_test bigint, accuracy double")


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Store the kept fit only when its holdout accuracy is strictly above 0.9;
    a missing accuracy (nothing to fit or test) fails the gate."""
    rows, names = packed_readings(spark, folder)
    try:
        result, passed = train_and_gate(rows, names, model_store(spark, folder), raise_on_reject=False)
        accuracy = result.accuracy
    except clf.NoTrainingRows:
        log.warning("model rejected: no usable training rows; the stored model is unchanged")
        accuracy, passed = None, False
    return spark.createDataFrame([(accuracy, clf.GATE_THRESHOLD, passed)],
                                 "accuracy double, threshold double, passed boolean")


def model_save(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the kept model on the training rows and store it as ``lrm``."""
    rows, names = packed_readings(spark, folder)
    model = _kept_fit(rows)
    model_store(spark, folder).save(MODEL_NAME, model, names, [FEATURE_TYPE] * len(names))
    return spark.createDataFrame([(MODEL_NAME, int(model.numClasses), int(model.numFeatures), names)],
                                 "name string, n_classes int, n_features int, feature_names array<string>")


def model_load(spark: SparkSession, folder: str) -> DataFrame:
    """Store the kept fit as ``lrm``, load it and score every readings row without a null feature."""
    model_save(spark, folder)
    rows, names = packed_readings(spark, folder)
    return score_rows(stored_model(spark, folder), rows, names)


def score(spark: SparkSession, folder: str) -> DataFrame:
    """Class margins, probabilities and prediction for every readings row without a null
    feature, by the kept fit on the current training rows."""
    rows, _ = packed_readings(spark, folder)
    return clf.score(_kept_fit(rows), clf.usable(rows, None), KEYS + [clf.LABEL])


def lr_threshold_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Moving (activity 1-3) versus resting: predict moving only when p1 > 0.55."""
    rows, _ = packed_readings(spark, folder)
    binary = (clf.usable(rows).withColumn("label", F.col(clf.LABEL).isin(1, 2, 3).cast("int"))
              .withColumn("split", split_side("_id")))
    model = clf.fit(binary.where(F.col("split") == "train"), label="label",
                    base={"maxIter": 30, "regParam": 0.1, "threshold": 0.55})
    test = binary.where(F.col("split") == "test")
    vectors = clf.training_frame(test, "label", extra=KEYS)
    return model.transform(vectors).select(
        *KEYS, F.col("label").cast("int").alias("label"),
        F.element_at(vector_to_array(F.col("probability")), 2).alias("p1"),
        F.col("prediction"))


def reduced_train_job(spark: SparkSession, folder: str) -> DataFrame:
    """Drop correlated features (chosen on training rows), fit on the rest and
    tally holdout predictions; nothing is stored."""
    readings = read_table(spark, folder, "readings")
    names = list_features(readings.columns)
    usable = readings.where(F.col(clf.LABEL).isNotNull() & ~F.exists(double_array(names), lambda x: x.isNull())) \
                     .withColumn("split", split_side("_id"))
    pruner = CorrelationPruner(inputCols=names, threshold=0.5, absolute=False) \
        .fit(usable.where(F.col("split") == "train"))
    kept = pruner.kept()
    kept_rows = clf.pack(usable, kept, ["split", clf.LABEL])
    model = clf.fit(kept_rows.where(F.col("split") == "train"),
                    base=clf.QUICK_SETTINGS, overrides=[clf.KEPT_SETTINGS])
    scored = clf.score(model, kept_rows.where(F.col("split") == "test"), [clf.LABEL])
    tally = accuracy_tally(scored).collect()[0]
    return spark.createDataFrame(
        [(len(kept), tally["n_right"], tally["n_wrong"], tally["n_total"], tally["percent"])],
        "n_kept int, n_right bigint, n_wrong bigint, n_total bigint, percent int")
