"""How likely a stored prediction is right, given the model's confidence in it."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionml.functions.splits import split_side
from motionml.plans.training import model_store
from motionml.sources.folder import read_table

CALIBRATION = "calibration"


def with_confidence(scored: DataFrame) -> DataFrame:
    """Add ``confidence``: the probability of the most probable class."""
    return scored.withColumn("confidence", F.array_max("probability"))


def learn_chances(scored: DataFrame) -> IsotonicRegressionModel | None:
    """For each confidence the chance that a prediction is right, never falling as confidence rises.

    Learned from labelled rows that no model was trained on (the test side of the hash split);
    None without any. Rows of one confidence are summed up first, so that the fit sees one row for each.
    """
    right = (F.col("prediction") == F.col("activity")).cast("double")
    learned = (with_confidence(scored).where(F.col("activity").isNotNull() & (split_side("_id") == "test"))
               .groupBy("confidence").agg(F.avg(right).alias("right"), F.count("*").cast("double").alias("n")))
    if learned.isEmpty():
        return None
    return IsotonicRegression(featuresCol="confidence", labelCol="right", weightCol="n",
                              predictionCol="chance").fit(learned)


def add_chances(scored: DataFrame, model: IsotonicRegressionModel | None) -> DataFrame:
    """Add ``confidence`` and ``chance``, which runs in a straight line between learned confidences."""
    scored = with_confidence(scored)
    return model.transform(scored) if model else scored.withColumn("chance", F.lit(None).cast("double"))


def calibrate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored prediction's chance of being right; what was learned is stored as a model."""
    scored = read_table(spark, folder, "scored_rows")
    model = learn_chances(scored)
    if model:
        model_store(spark, folder).save(CALIBRATION, model, ["confidence"], ["double"])
    return add_chances(scored, model).select("_id", "file", "row", "prediction", "confidence", "chance")
