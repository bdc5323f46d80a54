"""Pairwise Pearson correlation and greedy correlation-based feature pruning.

Correlation (``correlation_matrix``)
    Pairwise-complete Pearson r for every pair of columns: each pair uses the
    rows where both cells are present. One pass over the data: every partition
    turns its Arrow batches into numpy matrices and sums up the products of all
    pairs, and what rows with gaps take from each pair. These sums, mostly one
    number for each pair and task, are added up in two steps; rows never leave a task.

Pruning (``greedy_groups``, ``CorrelationPruner``)
    Columns are visited in table order. A column's partners are the later
    columns it pairs with (r above the threshold, or |r| with ``absolute``). A
    column with partners that no earlier anchor claimed becomes an anchor and
    claims all its partners; the first partner survives, the anchor and the
    other partners are redundant. The pass is sequential over columns, so it
    runs on the driver over the qualifying pairs, whose number is bounded by
    the square of the column count, not by the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionml.functions.columns import ident, literal_array, select_named
from motionml.session import ensure_checkpoint_dir, ship_package

SUMS_SCHEMA = "i int, n double, total double, products binary, places binary, gaps binary"
MOMENT_SCHEMA = "i int, j int, n double, vx double, vy double, cxy double"
# Sums of squares this small beside the squares they come from are rounding errors.
ROUNDING = 1e-12
# So many tasks' partial results are merged by one task before the last merge.
MERGED_TASKS = 64
# Rows that show about where each column's values lie.
ORIGIN_ROWS = 100


class _Sums:
    """One column's sums, alone and with itself and each later column.

    ``pairs`` has a row of products and, for the rows of the table where one of both cells is
    missing, how often both are, and the sums and squared sums of either column's cells. Those
    five rows are mostly zeros and are stored for the columns that need them only.
    """

    def __init__(self, n: float, total: float, pairs: np.ndarray):
        self.n, self.total, self.pairs = n, total, pairs

    def pack(self, i: int) -> tuple:
        products, gaps = self.pairs[0], self.pairs[1:]
        places = np.flatnonzero(gaps.any(axis=0)).astype(np.int32)
        return i, self.n, self.total, products.tobytes(), places.tobytes(), gaps[:, places].tobytes()

    @classmethod
    def unpack(cls, n: float, total: float, products: bytes, places: bytes, gaps: bytes) -> _Sums:
        products, places = np.frombuffer(products), np.frombuffer(places, np.int32)
        pairs = np.zeros((6, len(products)))
        pairs[0], pairs[1:, places] = products, np.frombuffer(gaps).reshape(5, -1)
        return cls(n, total, pairs)

    def add(self, other: _Sums) -> None:
        self.n, self.total = self.n + other.n, self.total + other.total
        self.pairs += other.pairs


def _partition_sums(origin: np.ndarray):
    """mapInPandas body: one partition's sums, one row for each column. Values are taken
    relative to ``origin``, so that a large mean costs no digits."""
    n_cols = len(origin)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total = 0, np.zeros(n_cols)
        products, missing, moved, squares = (np.zeros((n_cols, n_cols)) for _ in range(4))
        for batch in batches:
            x = batch.to_numpy(dtype=np.float64, na_value=np.nan) - origin
            absent = np.isnan(x)
            x[absent] = 0
            n += len(x)
            total += x.sum(axis=0)
            products += x.T @ x
            gaps = absent.any(axis=1)
            if gaps.any():
                x, absent = x[gaps], absent[gaps].astype(np.float64)
                missing += absent.T @ absent
                moved += x.T @ absent
                squares += np.square(x).T @ absent
        yield _rows({i: _Sums(n, total[i], np.stack([
            products[i, i:], missing[i, i:], moved[i, i:], moved[i:, i], squares[i, i:], squares[i:, i]]))
            for i in range(n_cols)})

    return run


def _rows(sums: dict[int, _Sums]) -> pd.DataFrame:
    return pd.DataFrame([s.pack(i) for i, s in sums.items()],
                        columns=["i", "n", "total", "products", "places", "gaps"])


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the sums of each column; only one set for each is held."""
    merged: dict[int, _Sums] = {}
    for batch in batches:
        for i, *values in batch.itertuples(index=False):
            sums = _Sums.unpack(*values)
            if i in merged:
                merged[i].add(sums)
            else:
                merged[i] = sums
    yield _rows(merged)


def _pair_moments(total: np.ndarray, square: np.ndarray, missing: np.ndarray):
    """mapInPandas body: moments of a column's pairs, given each column's sum, squared sum and gaps."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, *values in batch.itertuples(index=False):
                sums, j = _Sums.unpack(*values), np.arange(i + 1, len(total))
                products, both, x_moved, y_moved, x_squares, y_squares = sums.pairs[:, 1:]
                n = sums.n - missing[i] - missing[j] + both
                known = np.maximum(n, 1)
                sx, sy = total[i] - x_moved, total[j] - y_moved
                vx, vy = square[i] - x_squares - sx * sx / known, square[j] - y_squares - sy * sy / known
                yield pd.DataFrame({"i": i, "j": j, "n": n, "vx": np.where(vx > ROUNDING * square[i], vx, 0),
                                    "vy": np.where(vy > ROUNDING * square[j], vy, 0),
                                    "cxy": products - sx * sy / known})
    return run


def _origins(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """A value amid each column's first ones; 0 for a column without any."""
    first = np.array([list(row) for row in select_named(df, columns).limit(ORIGIN_ROWS).collect()],
                     np.float64).reshape(-1, len(columns))
    unseen = np.flatnonzero(np.isnan(first).all(axis=0))
    if len(first) == ORIGIN_ROWS and len(unseen):
        found = df.agg(*[F.first(F.col(ident(columns[i])), ignorenulls=True) for i in unseen]).first()
        first[0, unseen] = np.array(list(found), np.float64)
    return np.nan_to_num([np.median(c[~np.isnan(c)]) if (~np.isnan(c)).any() else 0.0 for c in first.T])


def pair_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Moments ``(i, j, n, vx, vy, cxy)`` of every pair i < j (0-based positions
    in ``columns``) over rows where both cells are present: their count, sums
    of squared deviations and of their products."""
    spark = df.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    partials = select_named(df, columns).mapInPandas(_partition_sums(_origins(df, columns)), SUMS_SCHEMA)
    some = (partials.withColumn("tasks", F.floor(F.spark_partition_id() / MERGED_TASKS)).repartition("i", "tasks")
            .drop("tasks").mapInPandas(_merge, SUMS_SCHEMA))
    # One row for each column; all pairs need each column's own sums.
    sums = some.repartition("i").mapInPandas(_merge, SUMS_SCHEMA).checkpoint()
    own = np.zeros((3, len(columns)))
    for row in sums.select("i", "total", F.substring("products", 1, 8).alias("square"), F.substring("places", 1, 4)
                           .alias("place"), "gaps").collect():
        gaps = np.frombuffer(row.gaps)
        own[:, row.i] = (row.total, np.frombuffer(row.square)[0], gaps[0] if row.place == bytes(4) else 0)
    return sums.mapInPandas(_pair_moments(*own), MOMENT_SCHEMA)


def _pearson() -> F.Column:
    r = F.col("cxy") / F.sqrt("vx") / F.sqrt("vy")
    return F.when((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0),
                  F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(col_a, col_b, r, i, j)`` for every pair with col_a before col_b in
    ``columns`` (i, j are 0-based positions).

    r is null when fewer than two rows hold both cells or either column is
    constant on them.
    """
    names = literal_array(columns)
    return pair_moments(df, columns).select(
        F.element_at(names, F.col("i") + 1).alias("col_a"),
        F.element_at(names, F.col("j") + 1).alias("col_b"),
        _pearson().alias("r"), "i", "j")


def correlated_pairs(matrix: DataFrame, threshold: float = 0.5, absolute: bool = False) -> DataFrame:
    """Pairs whose r is strictly above ``threshold`` (|r| with ``absolute``).
    A null r never qualifies."""
    if not 0.0 <= threshold <= 1.0:
        raise ValueError("threshold must lie in [0, 1]")
    r = F.col("r")
    test = F.abs(r) > threshold if absolute else r > threshold
    return matrix.where(r.isNotNull() & ~F.isnan(r) & test)


def greedy_groups(n_columns: int, pairs: Sequence[tuple[int, int]]) -> list[tuple[int, list[int]]]:
    """``(anchor, partners)`` groups in column order by the greedy rule.

    ``pairs`` holds 0-based positions ``(i, j)`` with ``i < j``.
    """
    partners: dict[int, list[int]] = {}
    for i, j in pairs:
        partners.setdefault(i, []).append(j)
    claimed: set[int] = set()
    groups = []
    for col in range(n_columns):
        later = sorted(partners.get(col, ()))
        if later and col not in claimed:
            groups.append((col, later))
            claimed.update(later)
    return groups


def redundant_positions(groups: Sequence[tuple[int, list[int]]]) -> set[int]:
    """Every anchor and every partner except the first of each group."""
    out: set[int] = set()
    for anchor, members in groups:
        out.add(anchor)
        out.update(members[1:])
    return out


def choose_redundant(df: DataFrame, columns: Sequence[str], threshold: float = 0.5,
                     absolute: bool = False) -> tuple[list[tuple[int, list[int]]], set[int]]:
    """Fit the greedy rule on ``df``: its groups and the redundant positions."""
    pairs = correlated_pairs(correlation_matrix(df, columns), threshold, absolute)
    found = [(r["i"], r["j"]) for r in pairs.select("i", "j").collect()]
    groups = greedy_groups(len(columns), found)
    return groups, redundant_positions(groups)


class _PrunerParams(HasInputCols):
    threshold = Param(Params._dummy(), "threshold", "correlation above which two columns pair, in [0, 1]",
                      typeConverter=TypeConverters.toFloat)
    absolute = Param(Params._dummy(), "absolute", "pair on |r| instead of r",
                     typeConverter=TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(threshold=0.5, absolute=False)


class CorrelationPruner(Estimator, _PrunerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator that learns which of ``inputCols`` are redundant by the greedy
    correlation rule; its model drops them."""

    @keyword_only
    def __init__(self, *, inputCols=None, threshold=0.5, absolute=False):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "CorrelationPrunerModel":
        columns = self.getInputCols()
        _, redundant = choose_redundant(dataset, columns, self.getOrDefault("threshold"),
                                        self.getOrDefault("absolute"))
        model = CorrelationPrunerModel(
            inputCols=columns,
            redundantCols=[c for k, c in enumerate(columns) if k in redundant])
        return self._copyValues(model)


class CorrelationPrunerModel(Model, _PrunerParams, DefaultParamsReadable, DefaultParamsWritable):
    redundantCols = Param(Params._dummy(), "redundantCols", "columns the rule found redundant",
                          typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCols=None, redundantCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def redundant(self) -> list[str]:
        return list(self.getOrDefault("redundantCols"))

    def kept(self) -> list[str]:
        gone = set(self.redundant())
        return [c for c in self.getInputCols() if c not in gone]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*self.redundant())
