"""Correlation reports and correlation-based feature selection over ``readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionml.functions.columns import double_array, feature_columns
from motionml.functions.splits import split_side
from motionml.operators import correlation as corr
from motionml.session import fresh_dir
from motionml.sources.folder import read_table
from motionml.sources.store import TableStore

THRESHOLD = 0.5
REDUCED = "reduced_readings"


def _readings(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    df = read_table(spark, folder, "readings")
    return df, feature_columns(df.columns)


def corr_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise-complete Pearson r for every pair of feature columns."""
    df, names = _readings(spark, folder)
    return corr.correlation_matrix(df, names).select("col_a", "col_b", "r")


def corr_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of feature columns with r strictly above 0.5."""
    df, names = _readings(spark, folder)
    return corr.correlated_pairs(corr.correlation_matrix(df, names), THRESHOLD).select("col_a", "col_b", "r")


def corr_pairs_abs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of feature columns with |r| strictly above 0.5, sign kept."""
    df, names = _readings(spark, folder)
    return corr.correlated_pairs(corr.correlation_matrix(df, names), THRESHOLD, absolute=True) \
               .select("col_a", "col_b", "r")


def _groups_frame(spark: SparkSession, names: list[str], groups) -> DataFrame:
    rows = [(names[a], names[m[0]], [names[k] for k in m]) for a, m in groups]
    return spark.createDataFrame(rows, "anchor string, survivor string, members array<string>")


def corr_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy groups of correlated feature columns: anchor, survivor and members."""
    df, names = _readings(spark, folder)
    groups, _ = corr.choose_redundant(df, names, THRESHOLD)
    return _groups_frame(spark, names, groups)


def _decision_frame(spark: SparkSession, names: list[str], redundant: set[int]) -> DataFrame:
    rows = [(k + 1, n, k not in redundant) for k, n in enumerate(names)]
    return spark.createDataFrame(rows, "position int, name string, kept boolean")


def prune_table(df: DataFrame, names: list[str], threshold: float = THRESHOLD,
                absolute: bool = False, fit_on: DataFrame | None = None):
    """Fit the greedy rule (on ``fit_on``, default ``df``) and return the model and
    ``df`` reduced to its kept features, keys and label."""
    model = corr.CorrelationPruner(inputCols=names, threshold=threshold, absolute=absolute) \
                .fit(df if fit_on is None else fit_on)
    return model, model.transform(df)


def prune_into(store: TableStore, df: DataFrame, names: list[str], absolute: bool = False) -> DataFrame:
    """Store ``df`` reduced to its kept features, keys and label, and return which features are kept."""
    model, reduced = prune_table(df, names, absolute=absolute)
    store.overwrite(REDUCED, reduced)
    return _decision_frame(df.sparkSession, names, {names.index(c) for c in model.redundant()})


def corr_prune(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce readings to the features that the greedy rule keeps (signed r above 0.5): which are kept."""
    return prune_into(TableStore(spark, fresh_dir(spark, "corr_prune")), *_readings(spark, folder))


def corr_prune_abs(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce readings to the features kept when |r| above 0.5 pairs columns: which are kept."""
    return prune_into(TableStore(spark, fresh_dir(spark, "corr_prune_abs")), *_readings(spark, folder), absolute=True)


def corr_prune_train_only(spark: SparkSession, folder: str) -> DataFrame:
    """The greedy choice fitted on the usable training rows only."""
    df, names = _readings(spark, folder)
    train = _usable_train(df, names)
    model = corr.CorrelationPruner(inputCols=names, threshold=THRESHOLD).fit(train)
    return _decision_frame(spark, names, {names.index(c) for c in model.redundant()})


def _usable_train(df: DataFrame, names: list[str]) -> DataFrame:
    return df.where(F.col("activity").isNotNull()
                    & ~F.exists(double_array(names), lambda x: x.isNull())
                    & (split_side("_id") == "train"))


# Reference SQL (DuckDB, tables as views under their names): every pair of
# feature columns over the rows where both cells are present; a constant
# column gives null.

CORR_MATRIX_SQL = """
WITH numbered AS (SELECT row_number() OVER () AS rid, COLUMNS('^feature_') FROM readings),
long AS (SELECT rid, col, CAST(substr(col, 9) AS INTEGER) AS p, CAST(v AS DOUBLE) AS v
         FROM (UNPIVOT numbered ON COLUMNS('^feature_') INTO NAME col VALUE v)),
pairs AS (SELECT a.col AS col_a, b.col AS col_b, corr(a.v, b.v) AS r
          FROM long a JOIN long b ON a.rid = b.rid AND a.p < b.p
          GROUP BY a.col, b.col)
SELECT col_a, col_b, CASE WHEN isnan(r) THEN NULL ELSE greatest(-1.0, least(1.0, r)) END AS r
FROM pairs
"""

CORR_PAIRS_SQL = f"SELECT * FROM ({CORR_MATRIX_SQL}) WHERE r > 0.5"

CORR_PAIRS_ABS_SQL = f"SELECT * FROM ({CORR_MATRIX_SQL}) WHERE abs(r) > 0.5"
