"""Accuracy figures over scored rows.

All are single-pass aggregates: partial sums on every partition and one tiny
final merge, so they scale with the data and never move rows. Rows without a
label take no part; repeated rows count each time. Ratios over zero rows are
null rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionml.functions.splits import split_side


def _is_right(label: str, prediction: str) -> Column:
    return F.col(prediction) == F.col(label).cast("double")


def _ratio(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def accuracy(df: DataFrame, label: str = "activity", prediction: str = "prediction") -> DataFrame:
    """One row: the share of labelled rows whose prediction equals the label."""
    labelled = F.col(label).isNotNull()
    return df.agg(_ratio(F.count_if(labelled & _is_right(label, prediction)),
                         F.count_if(labelled)).alias("accuracy"))


def accuracy_tally(df: DataFrame, label: str = "activity",
                   prediction: str = "prediction") -> DataFrame:
    """One row: right, wrong, total and the whole percentage right (half to even)."""
    counted = df.where(F.col(label).isNotNull()).agg(
        F.count_if(_is_right(label, prediction)).alias("n_right"),
        F.count(F.lit(1)).alias("n_total"))
    return counted.select(
        "n_right",
        (F.col("n_total") - F.col("n_right")).alias("n_wrong"),
        "n_total",
        F.bround(_ratio(F.col("n_right") * 100, F.col("n_total")), 0).cast("int").alias("percent"))


def accuracy_percent(df: DataFrame, label: str = "activity",
                     prediction: str = "prediction") -> DataFrame:
    """One row: labelled rows, right rows, and the percentage right to two decimals."""
    counted = df.where(F.col(label).isNotNull()).agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.count_if(_is_right(label, prediction)).alias("n_right"))
    return counted.select(
        "n_labelled", "n_right",
        F.bround(_ratio(F.col("n_right") * 100, F.col("n_labelled")), 2).alias("accuracy_pct"))


def accuracy_overall_and_holdout(df: DataFrame, key: str = "_id", label: str = "activity",
                                 prediction: str = "prediction") -> DataFrame:
    """Accuracy over all labelled rows beside accuracy over the hash split's test rows."""
    labelled = df.where(F.col(label).isNotNull()).select(
        _is_right(label, prediction).alias("right"),
        (split_side(key) == "test").alias("held_out"))
    sums = labelled.agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if("right").alias("r_all"),
        F.count_if("held_out").alias("n_holdout"),
        F.count_if(F.col("held_out") & F.col("right")).alias("r_holdout"))
    return sums.select("n_all", _ratio(F.col("r_all"), F.col("n_all")).alias("acc_all"),
                       "n_holdout", _ratio(F.col("r_holdout"), F.col("n_holdout")).alias("acc_holdout"))


def confusion_counts(df: DataFrame, label: str = "activity",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per (true label, predicted label) pair that occurs."""
    return (df.where(F.col(label).isNotNull())
              .groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n")))


def accuracy_by_group(df: DataFrame, group: str = "file", label: str = "activity",
                      prediction: str = "prediction") -> DataFrame:
    """Labelled rows, right rows and accuracy per value of ``group``."""
    counted = (df.where(F.col(label).isNotNull())
                 .groupBy(group).agg(F.count(F.lit(1)).alias("n_labelled"),
                                     F.count_if(_is_right(label, prediction)).alias("n_right")))
    return counted.withColumn("accuracy", _ratio(F.col("n_right"), F.col("n_labelled")))


def results_check(df: DataFrame, n_classes: int = 7, tolerance: float = 1e-9,
                  label: str = "activity") -> DataFrame:
    """One row of counts of malformed scored rows.

    A row is malformed in length when either array lacks ``n_classes`` entries,
    in sum when its probabilities don't add up to one within ``tolerance`` or
    leave [0, 1], and in prediction when the predicted label is not a position
    holding the largest probability (any tied position counts as right).
    """
    prob, raw = F.col("probability"), F.col("raw_prediction")
    good_length = (F.coalesce(F.size(prob), F.lit(-1)) == n_classes) & \
                  (F.coalesce(F.size(raw), F.lit(-1)) == n_classes)
    total = F.aggregate(prob, F.lit(0.0), lambda acc, x: acc + x)
    in_range = F.forall(prob, lambda x: (x >= 0) & (x <= 1))
    bad_sum = (F.size(prob) == n_classes) & \
        ~F.coalesce((F.abs(total - 1.0) <= tolerance) & in_range, F.lit(False))
    position = F.col("prediction")
    whole = (position == F.floor(position)) & (position >= 0) & (position < F.size(prob))
    at_position = F.try_element_at(prob, (F.when(whole, position).otherwise(F.lit(0.0))
                                          .cast("int") + 1))
    good_prediction = whole & (at_position == F.array_max(prob))
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~good_length).alias("n_bad_length"),
        F.count_if(bad_sum).alias("n_bad_sum"),
        F.count_if(~F.coalesce(good_prediction, F.lit(False))).alias("n_bad_prediction"),
        F.count_if(F.col(label).isNull()).alias("n_unlabelled"))
