"""Per-feature figures on small tables made up for the tests."""

import math

from motionml.plans.features import drift, fill_missing, fill_values

SCHEMA = "id int, features array<double>"


def test_gaps_get_the_mean_of_the_present_cells(spark):
    rows = spark.createDataFrame([(1, [1.0, None]), (2, [3.0, math.nan]), (3, [None, None])], SCHEMA)
    values = fill_values(rows, 2)
    assert values == [2.0, 0.0]
    filled = {r.id: (r.features, r.n_filled) for r in fill_missing(rows, values).collect()}
    assert filled == {1: ([1.0, 0.0], 1), 2: ([3.0, 0.0], 1), 3: ([2.0, 0.0], 2)}


def test_drift_of_equal_apart_mixed_and_missing_values(spark):
    stored = spark.createDataFrame([(1, [1.0, -5.0, 0.1, None]), (2, [1.0, -4.0, 0.3, 1.0])], SCHEMA)
    incoming = spark.createDataFrame([(i, [1.0, 7.0, v, None]) for i, v in enumerate((0.1, 0.2, 0.3, 0.3))], SCHEMA)
    names = ["same", "apart", "mixed", "missing"]
    found = {r.feature: (r.n_stored, r.n_incoming, r.distance) for r in drift(stored, incoming, names).collect()}
    assert found == {"same": (2, 4, 0.0), "apart": (2, 4, 1.0), "mixed": (2, 4, 0.25), "missing": (1, 0, None)}
    back = {r.feature: r.distance for r in drift(incoming, stored, names).collect()}
    assert back == {name: figures[2] for name, figures in found.items()}
