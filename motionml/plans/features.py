"""Jobs that look at every feature column by itself: relevance, missing cells and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionml.functions.columns import literal_array
from motionml.functions.splits import split_side
from motionml.operators import classifier as clf
from motionml.operators.importer import import_files
from motionml.plans.importing import IMPORTED_ROWS_SQL
from motionml.plans.training import KEYS, packed_readings
from motionml.session import ensure_checkpoint_dir, fresh_dir
from motionml.sources.catalog import csv_columns, split_catalog
from motionml.sources.folder import read_table
from motionml.sources.store import TableStore

FILLED = "filled"


def cells(rows: DataFrame, *keep: str) -> DataFrame:
    """One row ``(pos, value)`` per feature cell that is neither null nor NaN; ``pos`` counts from 0."""
    return (rows.select(*keep, F.posexplode("features").alias("pos", "value"))
            .where(F.col("value").isNotNull() & ~F.isnan("value")))


def _by_name(spark: SparkSession, names: list[str], figures: DataFrame) -> DataFrame:
    """``figures`` (by ``pos``) with each feature's name; features without figures have nulls."""
    listed = spark.createDataFrame(list(enumerate(names)), "pos int, feature string")
    return listed.join(figures, "pos", "left")


def relevance(rows: DataFrame, names: list[str], label: str = clf.LABEL) -> DataFrame:
    """Each feature's variance ratio between and within the labels, and its rank by that."""
    by_label = (cells(rows.where(F.col(label).isNotNull()), label).groupBy("pos", label)
                .agg(F.count("*").alias("n"), F.avg("value").alias("mean"),
                     # Merged partial variances of equal values can miss zero by a rounding error.
                     F.when(F.min("value") == F.max("value"), 0.0).otherwise(F.var_pop("value")).alias("var")))
    whole = Window.partitionBy("pos")
    overall = F.sum(F.col("n") * F.col("mean")).over(whole) / F.sum("n").over(whole)
    sums = (by_label.withColumn("overall", overall).groupBy("pos")
            .agg(F.sum("n").alias("n_rows"), F.count("*").alias("k"),
                 F.sum(F.col("n") * F.pow(F.col("mean") - F.col("overall"), 2)).alias("between"),
                 F.sum(F.col("n") * F.col("var")).alias("within")))
    ratio = F.when(F.expr("k >= 2 AND n_rows > k AND within > 0"),
                   F.expr("(between / (k - 1)) / (within / (n_rows - k))"))
    # Ten digits decide, so that rounding doesn't order equal features.
    digits = F.format_string("%.9e", "f_value").cast("double")
    return (_by_name(rows.sparkSession, names, sums.withColumn("f_value", ratio))
            .select("feature", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "f_value",
                    F.row_number().over(Window.orderBy(F.when(F.col("f_value").isNotNull(), digits).desc_nulls_last(),
                                                       "pos")).alias("rank")))


def fill_values(rows: DataFrame, n_features: int) -> list[float]:
    """The mean of each feature's present cells, 0 where it has none."""
    means = dict(cells(rows).groupBy("pos").agg(F.avg("value")).collect())
    return [means.get(i, 0.0) for i in range(n_features)]


def fill_missing(rows: DataFrame, values: list[float]) -> DataFrame:
    """``rows`` with null and NaN features replaced by ``values``, and their count ``n_filled``."""
    def missing(x):
        return x.isNull() | F.isnan(x)
    filled = F.zip_with("features", literal_array(values, "double"), lambda x, v: F.when(missing(x), v).otherwise(x))
    return (rows.withColumn("n_filled", F.size(F.filter("features", missing)))
            .withColumn("features", F.when(F.col("n_filled") > 0, filled).otherwise(F.col("features"))))


def drift(stored: DataFrame, incoming: DataFrame, names: list[str]) -> DataFrame:
    """Per feature the largest distance between the two sides' cumulative shares, over all values.

    Equal values are counted together first. The running sums go over blocks of near
    values and then within each block, so no task holds all values of a feature.
    """
    def side(rows: DataFrame, is_new: int) -> DataFrame:
        return cells(rows).select("pos", F.col("value").cast("float").alias("value"),
                                  F.lit(1 - is_new).alias("old"), F.lit(is_new).alias("new"))

    sums = [F.sum(c).alias(c) for c in ("old", "new")]
    counts = (side(stored, 0).union(side(incoming, 1)).groupBy("pos", "value").agg(*sums)
              .withColumn("block", F.round("value", 2)))
    earlier = Window.partitionBy("pos").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole, within = Window.partitionBy("pos"), Window.partitionBy("pos", "block").orderBy("value")
    blocks = counts.groupBy("pos", "block").agg(*sums).select(
        "pos", "block", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("old", "new")),
        *(F.sum(c).over(whole).alias(f"n_{c}") for c in ("old", "new")))
    share = {c: F.try_divide(F.col(f"{c}_before") + F.sum(c).over(within), F.col(f"n_{c}")) for c in ("old", "new")}
    distances = (counts.join(blocks, ["pos", "block"])
                 .select("pos", "n_old", "n_new", F.abs(share["old"] - share["new"]).alias("distance"))
                 .groupBy("pos").agg(F.first("n_old").alias("n_old"), F.first("n_new").alias("n_new"),
                                     F.max("distance").alias("distance")))
    return _by_name(stored.sparkSession, names, distances).select(
        "feature", F.coalesce("n_old", F.lit(0)).alias("n_stored"), F.coalesce("n_new", F.lit(0)).alias("n_incoming"),
        "distance")


# ---------------------------------------------------------------- jobs

def feature_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """Features ranked by how well each one alone separates the activities of the training rows."""
    rows, names = packed_readings(spark, folder)
    return relevance(rows.where(split_side("_id") == "train"), names)


def fill_missing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store readings with missing cells filled by the training rows' means, which are stored as well."""
    rows, names = packed_readings(spark, folder)
    values = fill_values(rows.where(split_side("_id") == "train"), len(names))
    store = TableStore(spark, fresh_dir(spark, "fill_missing"))
    filled = fill_missing(rows, values).select(*KEYS, clf.LABEL, "features", "n_filled")
    store.overwrite(FILLED, filled, meta={"features": names, "fill_values": values})
    return store.read(FILLED)


def drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature's values in the dropped CSV files are from those in readings."""
    ensure_checkpoint_dir(spark)
    stored, names = packed_readings(spark, folder)
    catalog = csv_columns(read_table(spark, folder, "attribute_catalog"))
    incoming = import_files(read_table(spark, folder, "csv_lines"), catalog).rows
    return drift(stored, clf.align_features(incoming, split_catalog(catalog)[0], names), names)


# Reference SQL (DuckDB, tables as views under their names).

FEATURE_RELEVANCE_SQL = """
WITH train AS (
  SELECT * FROM readings WHERE activity IS NOT NULL
  AND CAST('0x' || substr(md5('1234:' || _id), 1, 8) AS BIGINT) % 10000 < 8000),
c AS (SELECT feature, activity, CAST(v AS DOUBLE) AS v
      FROM (UNPIVOT train ON COLUMNS('^feature_') INTO NAME feature VALUE v) WHERE NOT isnan(v)),
m AS (SELECT *, avg(v) OVER (PARTITION BY feature, activity) AS own, avg(v) OVER (PARTITION BY feature) AS overall,
             min(v) OVER (PARTITION BY feature, activity) < max(v) OVER (PARTITION BY feature, activity) AS varies FROM c),
s AS (SELECT feature, count(*) AS n, count(DISTINCT activity) AS k, sum((own - overall) ** 2) AS b,
             sum((v - own) ** 2) FILTER (WHERE varies) AS w FROM m GROUP BY feature),
f AS (SELECT feature, n, CASE WHEN k >= 2 AND n > k AND w > 0 THEN (b / (k - 1)) / (w / (n - k)) END AS f_value FROM s)
SELECT 'feature_' || i AS feature, coalesce(n, 0) AS n_rows, f_value,
       CAST(row_number() OVER (ORDER BY CAST(format('{:.9e}', f_value) AS DOUBLE) DESC NULLS LAST, i) AS INTEGER) AS rank
FROM range(1, 562) r(i) LEFT JOIN f ON f.feature = 'feature_' || i
"""

DRIFT_SQL = f"""
WITH incoming AS ({IMPORTED_ROWS_SQL}),
c AS (SELECT CAST(substr(feature, 9) AS BIGINT) AS i, CAST(v AS FLOAT) AS v, 1 AS old, 0 AS new
      FROM (UNPIVOT readings ON COLUMNS('^feature_') INTO NAME feature VALUE v)
      UNION ALL SELECT unnest(range(1, 562)), CAST(unnest(features) AS FLOAT), 0, 1 FROM incoming),
n AS (SELECT i, v, sum(old) AS old, sum(new) AS new FROM c WHERE NOT isnan(v) GROUP BY i, v),
s AS (SELECT i, sum(old) OVER all_values AS n_old, sum(new) OVER all_values AS n_new,
             sum(old) OVER up_to AS old, sum(new) OVER up_to AS new
      FROM n WINDOW all_values AS (PARTITION BY i), up_to AS (PARTITION BY i ORDER BY v))
SELECT 'feature_' || r.i AS feature, CAST(coalesce(any_value(n_old), 0) AS BIGINT) AS n_stored,
       CAST(coalesce(any_value(n_new), 0) AS BIGINT) AS n_incoming,
       max(abs(old / nullif(n_old, 0) - new / nullif(n_new, 0))) AS distance
FROM range(1, 562) r(i) LEFT JOIN s ON s.i = r.i GROUP BY r.i
"""
