"""Compress many correlated features into the few components that hold most of their variance."""

from __future__ import annotations

from itertools import accumulate

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionml.functions.splits import split_side
from motionml.operators import classifier as clf
from motionml.plans.training import FEATURE_TYPE, KEYS, model_store, packed_readings
from motionml.session import fresh_dir
from motionml.sources.store import TableStore

COMPRESSION, COMPRESSED = "compression", "compressed_readings"
#: The kept components hold at least this share of the variance.
SHARE = 0.95


def _vectors(rows: DataFrame) -> DataFrame:
    return clf.usable(rows, None).withColumn(clf.VECTOR, array_to_vector("features"))


def learn_components(rows: DataFrame, n_features: int) -> tuple[PipelineModel, list[tuple]]:
    """Principal components of the training rows' standardised features, and those to keep:
    their number, variance, share of all variance and weights, by falling variance.

    Rows with a null feature take no part; a constant feature counts as 0. Fewer than two
    rows are an error. One pass each finds means and scales, and the features' covariance.
    """
    train = _vectors(rows.where(split_side("_id") == "train"))
    if train.limit(2).count() < 2:
        raise clf.NoTrainingRows("components need at least two training rows without a null feature")
    model = Pipeline(stages=[
        StandardScaler(withMean=True, withStd=True, inputCol=clf.VECTOR, outputCol="standard"),
        PCA(k=n_features, inputCol="standard", outputCol="components")]).fit(train.select(clf.VECTOR))
    scaler, pca = model.stages
    total = sum(scale > 0 for scale in scaler.std.toArray())  # each varying feature has variance 1
    shares, weights = pca.explainedVariance.toArray() if total else [], pca.pc.toArray().T
    n_kept = sum(held < SHARE for held in accumulate(shares)) + 1 if total else 0
    return model, [(i + 1, float(shares[i] * total), float(shares[i]), weights[i].tolist())
                   for i in range(min(n_kept, len(shares)))]


def compress(rows: DataFrame, model: PipelineModel, n_kept: int) -> DataFrame:
    """Keys, label and the kept components' values of every row without a null feature."""
    return model.transform(_vectors(rows)).select(
        *KEYS, clf.LABEL, F.slice(vector_to_array("components"), 1, n_kept).alias("features"))


def compress_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """The components that hold 95% of the features' variance; the model and the compressed readings are stored."""
    rows, names = packed_readings(spark, folder)
    model, kept = learn_components(rows, len(names))
    model_store(spark, folder).save(COMPRESSION, model, names, [FEATURE_TYPE] * len(names), {"n_kept": len(kept)})
    TableStore(spark, fresh_dir(spark, "compress_features")).overwrite(COMPRESSED, compress(rows, model, len(kept)))
    return spark.createDataFrame(kept, "component int, variance double, share double, weights array<double>")
