"""Pairwise correlation and the greedy pruning rule."""

import numpy as np
import pandas as pd
import pytest

from motionml.operators import correlation as corr
from motionml.plans.correlation import REDUCED, prune_into
from motionml.session import fresh_dir
from motionml.sources.store import TableStore

# (pairs above the threshold, expected groups, expected redundant) on columns a, b, c, d.
CASES = {
    "nothing": ([], [], set()),
    "one pair": ([(0, 1)], [(0, [1])], {0}),
    "triangle": ([(0, 1), (0, 2), (1, 2)], [(0, [1, 2])], {0, 2}),
    "chain": ([(0, 1), (1, 2)], [(0, [1])], {0}),
    "shared survivor": ([(0, 2), (1, 2)], [(0, [2]), (1, [2])], {0, 1}),
    "survivor removed": ([(0, 3), (1, 2), (1, 3)], [(0, [3]), (1, [2, 3])], {0, 1, 3}),
}


@pytest.mark.parametrize("name", list(CASES))
def test_greedy_rule(name):
    pairs, groups, redundant = CASES[name]
    got = corr.greedy_groups(4, pairs)
    assert got == groups
    assert corr.redundant_positions(got) == redundant


def test_small_table(spark):
    df = spark.createDataFrame([(1.0, 2.0, 4.0, 1.0, 7.0), (2.0, 4.0, 3.0, -1.0, 7.0),
                                (3.0, 6.0, 2.0, -1.0, 7.0), (4.0, 8.0, 1.0, 1.0, 7.0)],
                               "a double, b double, c double, d double, k double")
    cols = ["a", "b", "c", "d", "k"]
    m = {(r["col_a"], r["col_b"]): r["r"] for r in corr.correlation_matrix(df, cols).collect()}
    assert m[("a", "b")] == pytest.approx(1.0)
    assert m[("a", "c")] == pytest.approx(-1.0)
    assert m[("a", "d")] == pytest.approx(0.0, abs=1e-12)
    assert m[("a", "k")] is None
    assert corr.choose_redundant(df, cols, 0.5)[1] == {0}
    assert corr.choose_redundant(df, cols, 0.5, absolute=True)[1] == {0, 2}


def test_pairwise_complete_matches_pandas(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(300, 6))
    base[:, 1] = base[:, 0] * 0.8 + base[:, 1] * 0.2
    base[rng.random(base.shape) < 0.05] = np.nan
    pdf = pd.DataFrame(base, columns=[f"c{i}" for i in range(6)])
    df = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in row) for row in base],
                               ", ".join(f"c{i} double" for i in range(6))).repartition(4)
    got = {(r["col_a"], r["col_b"]): r["r"] for r in corr.correlation_matrix(df, list(pdf.columns)).collect()}
    want = pdf.corr()
    for (a, b), r in got.items():
        assert r == pytest.approx(want.loc[a, b], abs=1e-12)


def test_pruner_estimator_drops_redundant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0.3), (2.0, 4.1, 0.1), (3.0, 6.2, 0.9), (4.0, 7.9, 0.2)],
                               "a double, b double, c double")
    model = corr.CorrelationPruner(inputCols=["a", "b", "c"]).fit(df)
    assert model.redundant() == ["a"]
    assert model.transform(df).columns == ["b", "c"]


def test_nearly_constant_column_with_a_large_mean(spark):
    rng = np.random.default_rng(1)
    small = rng.integers(0, 1000, 400)
    df = spark.createDataFrame([(1e9 + float(s) / 1024, float(s) + float(e), -0.1)
                                for s, e in zip(small, rng.normal(0, 100, 400))],
                               "a double, b double, k double").repartition(7)
    pdf = df.toPandas()
    want = np.corrcoef(pdf["a"] - 1e9, pdf["b"])[0, 1]
    got = {(r["col_a"], r["col_b"]): r["r"] for r in corr.correlation_matrix(df, ["a", "b", "k"]).collect()}
    assert got == {("a", "b"): pytest.approx(want, abs=1e-9), ("a", "k"): None, ("b", "k"): None}


def test_pruning_stores_the_reduced_table(spark):
    df = spark.createDataFrame([("i", 1.0, 2.0, 0.3), ("j", 2.0, 4.1, 0.1), ("k", 3.0, 6.2, 0.9), ("l", 4.0, 7.9, 0.2)],
                               "_id string, a double, b double, c double")
    store = TableStore(spark, fresh_dir(spark, "prune"))
    kept = prune_into(store, df, ["a", "b", "c"]).collect()
    assert [(r["name"], r["kept"]) for r in kept] == [("a", False), ("b", True), ("c", True)]
    assert sorted(store.read(REDUCED).collect()) == sorted(df.drop("a").collect())


def test_partial_sums_hold_one_number_a_pair_where_no_cell_is_missing():
    size, rng = 200, np.random.default_rng(5)
    whole = rng.normal(size=(300, size))
    gaps = whole.copy()
    gaps[7, 3] = np.nan

    def n_bytes(table):
        sums = next(corr._partition_sums(np.zeros(size))(iter([pd.DataFrame(table)])))
        return sum(len(v) for column in ("products", "places", "gaps") for v in sums[column])
    assert n_bytes(whole) == 8 * size * (size + 1) / 2
    assert n_bytes(gaps) < 1.1 * n_bytes(whole)


def test_columns_that_are_empty_or_start_late(spark):
    late = [None] * 150 + [1e9 + i % 7 for i in range(50)]
    df = spark.createDataFrame([(v, float(i % 7), None) for i, v in enumerate(late)], "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in corr.correlation_matrix(df, ["a", "b", "c"]).collect()}
    want = np.corrcoef([v - 1e9 for v in late[150:]], [i % 7 for i in range(150, 200)])[0, 1]
    assert got == {("a", "b"): pytest.approx(want, abs=1e-9), ("a", "c"): None, ("b", "c"): None}
    assert corr.correlation_matrix(df.where("b < 0"), ["a", "b"]).first()["r"] is None
