"""Chances of stored predictions, against pooling neighbours one by one."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from motionml.functions.splits import split_side
from motionml.plans import calibration
from motionml.plans.training import model_store


def pooled(confidences, scores):
    """Distinct confidences and their chances: neighbours out of order are averaged until none is left."""
    values, places = np.unique(confidences, return_inverse=True)
    blocks = []  # sum, count, values
    for i in range(len(values)):
        own = np.array(scores)[places == i]
        blocks.append([own.sum(), len(own), 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return values, np.repeat([s / n for s, n, _ in blocks], [k for *_, k in blocks])


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_chances_equal_pooling_by_hand(spark, data_root, table):
    folder = f"{data_root}/{table}"
    scored = spark.read.parquet(f"{folder}/scored_rows.parquet")
    known = scored.where((split_side("_id") == "test") & F.col("activity").isNotNull()).collect()
    values, chances = pooled([max(r.probability) for r in known], [float(r.prediction == r.activity) for r in known])
    found = calibration.calibrate_job(spark, folder).collect()
    assert len(found) == scored.count()
    assert [r.chance for r in found] == pytest.approx(np.interp([r.confidence for r in found], values, chances), abs=1e-9)
    stored = model_store(spark, folder).load(calibration.CALIBRATION)
    again = calibration.add_chances(scored, stored.model).select("_id", "file", "row", "chance").collect()
    assert sorted(map(tuple, again)) == sorted((r["_id"], r.file, r.row, r.chance) for r in found)


def test_nothing_to_learn_from(spark, sf001):
    scored = spark.read.parquet(f"{sf001}/scored_rows.parquet").withColumn("activity", F.lit(None).cast("int"))
    assert calibration.learn_chances(scored) is None
    assert {r.chance for r in calibration.add_chances(scored, None).collect()} == {None}
