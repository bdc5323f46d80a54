"""Classifier fitting, scoring, holdout accuracy and the quality gate.

Rows come in the prepared shape: key columns, the label and ``features``, an
``array<double>`` holding the feature columns in a known order (a wide table is
packed once with :func:`pack`). The learner is any ``pyspark.ml`` classifier, by
default ``LogisticRegression``: L-BFGS, where every iteration is one distributed pass
that sums gradients partition by partition and merges them in a tree, so rows
never move. A model is stored with its feature names and types, and scoring
binds features by those names.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionml.functions.columns import ColumnError, double_array, ident, literal_array
from motionml.functions.splits import split_side
from motionml.session import fresh_dir

# Settings of the kept model: at most 30 iterations, L2 penalty weight 0.1,
# binary threshold 0.55, probabilities in a column named "probability".
KEPT_SETTINGS = {"maxIter": 30, "regParam": 0.1, "threshold": 0.55,
                 "probabilityCol": "probability"}
# Settings of the quick first fit: at most 10 iterations, penalty weight 0.01.
QUICK_SETTINGS = {"maxIter": 10, "regParam": 0.01}
GATE_THRESHOLD = 0.9
VECTOR = "features_vec"
LABEL = "activity"
#: Activities are 0 to 6; a class without training rows keeps its place in the scores.
N_CLASSES = 7


class GateRejected(RuntimeError):
    """The model's holdout accuracy did not clear the gate."""


class NoTrainingRows(RuntimeError):
    """No row has a label and a complete set of features."""


def _require_rows(n_rows: int) -> None:
    if n_rows == 0:
        raise NoTrainingRows("no training row has a label and no null feature; nothing to fit")


def pack(df: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``features``: the named columns as one array<double>,
    nulls kept as null entries."""
    if LABEL in features:
        raise ColumnError(f"label column {LABEL!r} is listed as a feature")
    return df.select(*[F.col(ident(c)) for c in keep], double_array(features).alias("features"))


def has_null_feature(column: str = "features") -> Column:
    return F.exists(F.col(column), lambda x: x.isNull())


def usable(df: DataFrame, label: str | None = LABEL) -> DataFrame:
    """Rows a model can use: no null feature, and a label when ``label`` is given."""
    cond = ~has_null_feature()
    if label is not None:
        cond = cond & F.col(label).isNotNull()
    return df.where(cond)


def logistic_regression(label: str = LABEL, base: dict | None = None) -> LogisticRegression:
    """L2 logistic regression (multinomial unless the label has two classes)."""
    lr = LogisticRegression(featuresCol=VECTOR, labelCol=label, elasticNetParam=0.0,
                            predictionCol="prediction", rawPredictionCol="rawPrediction")
    return lr.setParams(**base) if base else lr


def training_frame(df: DataFrame, label: str = LABEL, extra: Sequence[str] = ()) -> DataFrame:
    classes = {"ml_attr": {"type": "nominal", "num_vals": N_CLASSES}} if label == LABEL else {}
    return df.select(*extra, array_to_vector("features").alias(VECTOR),
                     F.col(label).cast("double").alias(label, metadata=classes))


def fit(rows: DataFrame, label: str = LABEL, base: dict | None = None,
        overrides: Sequence[dict] = ()):
    """Fit on usable rows. ``overrides`` are parameter maps applied in order,
    the last value of a parameter winning, as with ``Estimator.fit(df, params)``.
    The learner itself caches the training vectors for its passes.
    """
    lr = logistic_regression(label, base)
    merged = {}
    for params in overrides:
        for key, value in params.items():
            merged[lr.getParam(key)] = value
    data = training_frame(usable(rows, label), label)
    _require_rows(data.limit(1).count())
    return lr.fit(data, merged) if merged else lr.fit(data)


def align_features(df: DataFrame, have: Sequence[str], want: Sequence[str]) -> DataFrame:
    """Reorder the ``features`` array from the ``have`` names to the ``want`` names."""
    if list(have) == list(want):
        return df
    index = {n: i for i, n in enumerate(have)}
    missing = [n for n in want if n not in index]
    if missing:
        raise ColumnError(f"the model needs features the table lacks: {missing[:5]}")
    picks = literal_array([index[n] + 1 for n in want], "int")
    return df.withColumn("features", F.transform(picks, lambda i: F.element_at("features", i)))


def score(model, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` plus ``raw_prediction`` and ``probability`` (one entry per class
    label) and ``prediction``. Rows must have no null feature."""
    vectors = df.select(*[F.col(f"`{c}`") for c in keep], array_to_vector("features").alias(VECTOR))
    prob_col = model.getOrDefault("probabilityCol")
    return model.transform(vectors).select(
        *[F.col(f"`{c}`") for c in keep],
        vector_to_array(F.col("rawPrediction")).alias("raw_prediction"),
        vector_to_array(F.col(prob_col)).alias("probability"),
        F.col("prediction"))


def model_coefficients(spark: SparkSession, model, settings: dict) -> DataFrame:
    """One row per class: label, intercept and coefficients beside the fit's
    settings and convergence; sized by classes times features."""
    matrix = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    n_classes = int(model.numClasses)
    labels = list(range(n_classes)) if matrix.shape[0] == n_classes else [1]
    rows = [(int(lab), float(intercepts[i]), [float(v) for v in matrix[i]])
            for i, lab in enumerate(labels)]
    out = spark.createDataFrame(rows, "class_label int, intercept double, coefficients array<double>")
    summary = model.summary if model.hasSummary else None
    iterations = int(summary.totalIterations) if summary is not None else None
    history = summary.objectiveHistory if summary is not None else []
    return out.select(
        "class_label", "intercept", "coefficients",
        F.lit(n_classes).alias("n_classes"), F.lit(int(model.numFeatures)).alias("n_features"),
        F.lit(int(model.getOrDefault("maxIter"))).alias("max_iter"),
        F.lit(float(model.getOrDefault("regParam"))).alias("reg_param"),
        F.lit(iterations).cast("int").alias("iterations"),
        F.lit(float(history[-1]) if history else None).cast("double").alias("final_loss"))


@dataclass
class HoldoutResult:
    model: object
    n_train: int
    n_test: int
    n_right: int

    @property
    def accuracy(self) -> float | None:
        return None if self.n_test == 0 else self.n_right / self.n_test


def store_vectors(rows: DataFrame, label: str = LABEL, key: str = "_id", **extra: Column) -> DataFrame:
    """The usable rows as training vectors with their side of the hash split, stored once.

    Every count, fit and test then reads this narrow table, never the wide one again.
    ``extra`` columns are stored beside them.
    """
    spark = rows.sparkSession
    named = usable(rows.withColumns({"split": split_side(key), **extra}), label)
    data = training_frame(named, label, extra=["split", *extra])
    path = fresh_dir(spark, "training-vectors")
    data.write.parquet(path)
    return spark.read.schema(data.schema).parquet(path)


def fit_and_test(vectors: DataFrame, label: str = LABEL, settings: dict | None = None,
                 learner: Estimator | None = None) -> HoldoutResult:
    """Fit on the train side of :func:`store_vectors`, accuracy on its test side.

    ``learner`` may be any classifier, used with its own settings; by default
    logistic regression is fitted with ``settings``.
    """
    if learner is None:
        lr = logistic_regression(label)
        learner = lr.copy({lr.getParam(k): v for k, v in (settings or KEPT_SETTINGS).items()})
    else:
        learner = learner.copy({learner.featuresCol: VECTOR, learner.labelCol: label})
    sizes = dict(vectors.groupBy("split").count().collect())
    _require_rows(sizes.get("train", 0))
    model = learner.fit(vectors.where(F.col("split") == "train").select(VECTOR, label))
    right = (model.transform(vectors.where(F.col("split") == "test"))
             .agg(F.count_if(F.col("prediction") == F.col(label))).first()[0])
    return HoldoutResult(model, sizes["train"], sizes.get("test", 0), right)


def fit_with_holdout(rows: DataFrame, label: str = LABEL, key: str = "_id",
                     settings: dict | None = None, learner: Estimator | None = None) -> HoldoutResult:
    """Hash split of the usable rows, fit on the train side, accuracy on the test side."""
    return fit_and_test(store_vectors(rows, label, key), label, settings, learner)


def gate_passes(accuracy: float | None, threshold: float = GATE_THRESHOLD) -> bool:
    """Strictly above the threshold; a missing accuracy fails."""
    return accuracy is not None and accuracy > threshold
