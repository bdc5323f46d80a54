"""Accuracy figures, rounding, gate and splits."""

import pytest
from pyspark.sql import functions as F

from motionml.functions import metrics
from motionml.functions.splits import hash_split, seeded_split
from motionml.operators.classifier import gate_passes


def scored(spark, right, total):
    rows = [(1, 1.0)] * right + [(1, 2.0)] * (total - right) + [(None, 3.0)]
    return spark.createDataFrame(rows, "activity int, prediction double")


@pytest.mark.parametrize("right,total,percent", [(1, 8, 12), (3, 8, 38), (9, 10, 90), (19, 20, 95), (0, 0, None)])
def test_tally_rounds_half_to_even(spark, right, total, percent):
    row = metrics.accuracy_tally(scored(spark, right, total)).first()
    assert (row["n_right"], row["n_wrong"], row["n_total"], row["percent"]) == \
           (right, total - right, total, percent)


def test_percent_two_decimals_and_empty(spark):
    assert metrics.accuracy_percent(scored(spark, 1, 8)).first()["accuracy_pct"] == 12.5
    assert metrics.accuracy_percent(scored(spark, 0, 0)).first()["accuracy_pct"] is None
    assert metrics.accuracy(scored(spark, 0, 0)).first()["accuracy"] is None


@pytest.mark.parametrize("acc,passed", [(0.95, True), (0.9, False), (0.85, False), (None, False)])
def test_gate_is_strict(acc, passed):
    assert gate_passes(acc) is passed


def test_results_check_counts(spark):
    rows = [([0.0, 1.0], [0.0, 0.0], 1.0, 1), ([0.5, 0.5], [0.0, 0.0], 0.0, None),
            ([0.2, 0.2], [0.0, 0.0], 0.0, 1), ([0.9, 0.1], [0.0], 1.0, 1)]
    df = spark.createDataFrame(rows, "probability array<double>, raw_prediction array<double>, "
                                     "prediction double, activity int")
    row = metrics.results_check(df, n_classes=2).first()
    assert tuple(row) == (4, 1, 1, 1, 1)


def test_hash_split_ignores_partitioning(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("_id"))
    one = {r["_id"]: r["split"] for r in hash_split(df.coalesce(1)).collect()}
    many = {r["_id"]: r["split"] for r in hash_split(df.repartition(7)).collect()}
    assert one == many
    share = sum(v == "test" for v in one.values()) / len(one)
    assert 0.15 < share < 0.25


def test_seeded_split_is_complete_and_disjoint(spark):
    df = spark.range(1000)
    out = seeded_split(df).groupBy("split").count().collect()
    assert sum(r["count"] for r in out) == 1000
    assert {r["split"] for r in out} <= {"train", "test"}
