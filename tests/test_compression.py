"""Principal components against numpy's eigenvectors of the correlation matrix."""

import numpy as np
import pytest

from motionml.functions.splits import split_side
from motionml.operators import classifier as clf
from motionml.plans import compression
from motionml.plans.training import model_store, packed_readings


def test_components_of_a_table(spark, sf001):
    rows, names = packed_readings(spark, sf001)
    train = clf.usable(rows.where(split_side("_id") == "train"), None).collect()
    x = np.array([r.features for r in train])
    scale = x.std(axis=0, ddof=1)
    z = np.divide(x - x.mean(axis=0), scale, out=np.zeros_like(x), where=scale > 1e-12)
    matrix = np.cov(z.T)
    values = np.linalg.eigvalsh(matrix)[::-1]
    want = int(np.argmax(np.cumsum(values) >= 0.95 * values.sum())) + 1

    found = sorted(compression.compress_features_job(spark, sf001).collect())
    assert [r.component for r in found] == list(range(1, want + 1))
    assert [r.variance for r in found] == pytest.approx(values[:want], rel=1e-6)
    assert [r.share for r in found] == pytest.approx(values[:want] / values.sum(), rel=1e-6)
    weights = np.array([r.weights for r in found])
    assert np.allclose(weights @ weights.T, np.eye(want), atol=1e-8)
    assert np.allclose(matrix @ weights.T, weights.T * values[:want], atol=1e-6)

    stored = model_store(spark, sf001).load(compression.COMPRESSION)
    small = compression.compress(rows, stored.model, stored.meta["n_kept"])
    values = {(r["_id"], r.file): r.features for r in small.collect()}
    assert small.count() == clf.usable(rows, None).count()
    for row, standard in list(zip(train, z))[:20]:
        assert values[row["_id"], row.file] == pytest.approx(weights @ standard, abs=1e-6)


def test_too_few_rows_and_constant_features(spark):
    rows = spark.range(40).selectExpr("concat('r_', id) AS _id", "'f' AS file", "id AS row", "1 AS activity",
                                      "array(0.1D, cast(id AS double), cast(-2 * id AS double)) AS features")
    _, kept = compression.learn_components(rows, 3)
    assert [k[:3] for k in kept] == [(1, pytest.approx(2.0), pytest.approx(1.0))]
    with pytest.raises(clf.NoTrainingRows):
        compression.learn_components(rows.where("row < 0"), 3)
