"""The label never becomes a feature, and stored models bind columns by name."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from motionml.functions.columns import ColumnError, feature_columns, project_columns
from motionml.operators import classifier as clf
from motionml.plans.stages import verify_lines
from motionml.sources.models import StoredModel

COLUMNS = ["_id", "file", "row", "activity", "a", "b"]


def test_feature_columns_exclude_label_and_keys():
    assert feature_columns(COLUMNS) == ["a", "b"]
    with pytest.raises(ColumnError, match="activities"):
        feature_columns(COLUMNS, label="activities")
    with pytest.raises(ColumnError, match="listed as a feature"):
        feature_columns(COLUMNS, features=["a", "activity"])


def test_project_columns_keeps_order_and_rejects_unknown(spark):
    df = spark.createDataFrame([(1, "x", 2.0)], "activity int, file string, a double")
    assert project_columns(df, ["a", "activity"]).columns == ["a", "activity"]
    with pytest.raises(ColumnError, match="nope"):
        project_columns(df, ["nope"])


@pytest.fixture(scope="module")
def two_feature_model(spark):
    """Made-up rows: class 1 when a > b, else class 2."""
    rng = np.random.default_rng(11)
    x = rng.uniform(-1, 1, size=(400, 2))
    rows = [(f"r{i}", "made-up.csv", i, 1 if v[0] > v[1] else 2, [float(v[0]), float(v[1])])
            for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "_id string, file string, row bigint, activity int, features array<double>")
    model = clf.fit(df, base={"maxIter": 100, "regParam": 0.0})
    return StoredModel("lrm", 0, model, ["a", "b"], ["float", "float"], {})


def test_verification_binds_columns_by_header_name(spark, two_feature_model):
    # Made-up CSV files: the same lines with the two feature columns swapped in
    # the header and in every line, so binding by name must give equal results.
    plain = ["a,b,activity", "0.9,0.1,1", "0.1,0.9,2", "0.8,-0.5,1", "-0.7,0.2,2", "0.3,0.1,"]
    swapped = ["b,a,activity", "0.1,0.9,1", "0.9,0.1,2", "-0.5,0.8,1", "0.2,-0.7,2", "0.1,0.3,"]
    rows = [(p, i + 1, t) for p, texts in (("d/plain.csv", plain), ("d/swapped.csv", swapped))
            for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, text string")
    got = verify_lines(lines, two_feature_model).first()
    assert got["n_rows"] == 8
    assert got["n_right"] == 8
    assert got["accuracy"] == 1.0


def test_binary_threshold_predicts_one_only_above_055(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 2))
    rows = [(int(v[0] + 0.5 * rng.normal() > 0), [float(v[0]), float(v[1])]) for v in x]
    df = spark.createDataFrame(rows, "label int, features array<double>")
    model = clf.fit(df, label="label", base={"maxIter": 30, "regParam": 0.1, "threshold": 0.55})
    out = model.transform(clf.training_frame(df, "label")).select(
        F.element_at(vector_to_array("probability"), 2).alias("p1"), "prediction").collect()
    assert all((r["p1"] > 0.55) == (r["prediction"] == 1.0) for r in out)


def test_verification_rejects_a_quoted_cell_with_a_comma(spark, two_feature_model):
    # Made-up file: the second line's first cell is the quoted text "1,5".
    texts = ["a,b,activity", "0.9,0.1,1", '"1,5",0.2,2']
    lines = spark.createDataFrame([("d/quoted.csv", i + 1, t) for i, t in enumerate(texts)],
                                  "path string, line_no bigint, text string")
    assert verify_lines(lines, two_feature_model).first()["n_rows"] == 0
