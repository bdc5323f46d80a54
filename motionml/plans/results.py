"""Reports over stored scored rows (``scored_rows``) and table counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionml.functions import metrics
from motionml.sources.folder import read_table


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scored_rows")


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of labelled scored rows whose prediction equals the label."""
    return metrics.accuracy(_scored(spark, folder))


def accuracy_tally(spark: SparkSession, folder: str) -> DataFrame:
    """Right, wrong, total and whole percentage right (half to even)."""
    return metrics.accuracy_tally(_scored(spark, folder))


def evaluate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the stored scored rows as a percentage with two decimals."""
    return metrics.accuracy_percent(_scored(spark, folder))


def accuracy_overall_and_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy over all labelled scored rows beside the held-out rows only."""
    return metrics.accuracy_overall_and_holdout(_scored(spark, folder))


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows per (true label, predicted label)."""
    return metrics.confusion_counts(_scored(spark, folder))


def accuracy_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy per source file."""
    return metrics.accuracy_by_group(_scored(spark, folder), "file")


def results_check(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of malformed scored rows."""
    return metrics.results_check(_scored(spark, folder))


def preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """A few scored rows, in no defined order."""
    return _scored(spark, folder).limit(n)


COUNTED_TABLES = ("attribute_catalog", "readings", "csv_lines", "scored_rows", "score_updates")


def row_count(spark: SparkSession, folder: str, tables=COUNTED_TABLES) -> DataFrame:
    """Rows per table, repeated rows counting each time; one job for all tables."""
    counts = [read_table(spark, folder, t).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(t).alias("table_name"), "n_rows") for t in tables]
    return reduce(DataFrame.unionByName, counts)


# Reference SQL (DuckDB, tables as views under their names) stating what each
# report returns; the tests compare the jobs with it.

ACCURACY_SQL = """
SELECT CAST(count(*) FILTER (WHERE prediction = activity) AS DOUBLE)
       / NULLIF(count(*) FILTER (WHERE activity IS NOT NULL), 0) AS accuracy
FROM scored_rows
"""

ACCURACY_TALLY_SQL = """
SELECT n_right, n_total - n_right AS n_wrong, n_total,
       CAST(round_even(CAST(n_right AS DOUBLE) * 100 / NULLIF(n_total, 0), 0) AS INTEGER) AS percent
FROM (SELECT count(*) FILTER (WHERE prediction = activity) AS n_right, count(*) AS n_total
      FROM scored_rows WHERE activity IS NOT NULL)
"""

EVALUATE_JOB_SQL = """
SELECT n_labelled, n_right,
       round_even(CAST(n_right AS DOUBLE) * 100 / NULLIF(n_labelled, 0), 2) AS accuracy_pct
FROM (SELECT count(*) AS n_labelled, count(*) FILTER (WHERE prediction = activity) AS n_right
      FROM scored_rows WHERE activity IS NOT NULL)
"""

ACCURACY_OVERALL_AND_HOLDOUT_SQL = """
SELECT count(*) AS n_all,
       CAST(count(*) FILTER (WHERE prediction = activity) AS DOUBLE) / NULLIF(count(*), 0) AS acc_all,
       count(*) FILTER (WHERE held) AS n_holdout,
       CAST(count(*) FILTER (WHERE held AND prediction = activity) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE held), 0) AS acc_holdout
FROM (SELECT *, (('0x' || substr(md5('1234:' || _id), 1, 8))::BIGINT % 10000) >= 8000 AS held
      FROM scored_rows WHERE activity IS NOT NULL)
"""

CONFUSION_COUNTS_SQL = """
SELECT activity, prediction, count(*) AS n
FROM scored_rows WHERE activity IS NOT NULL GROUP BY activity, prediction
"""

ACCURACY_BY_FILE_SQL = """
SELECT file, count(*) AS n_labelled, count(*) FILTER (WHERE prediction = activity) AS n_right,
       CAST(count(*) FILTER (WHERE prediction = activity) AS DOUBLE) / count(*) AS accuracy
FROM scored_rows WHERE activity IS NOT NULL GROUP BY file
"""

RESULTS_CHECK_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE coalesce(len(probability), -1) <> 7
                           OR coalesce(len(raw_prediction), -1) <> 7) AS n_bad_length,
       count(*) FILTER (WHERE len(probability) = 7 AND NOT coalesce(
           abs(list_sum(probability) - 1) <= 1e-9 AND list_min(probability) >= 0
           AND list_max(probability) <= 1, false)) AS n_bad_sum,
       count(*) FILTER (WHERE NOT coalesce(
           prediction = floor(prediction) AND prediction >= 0 AND prediction < len(probability)
           AND probability[CAST(prediction AS INTEGER) + 1] = list_max(probability), false))
         AS n_bad_prediction,
       count(*) FILTER (WHERE activity IS NULL) AS n_unlabelled
FROM scored_rows
"""

ROW_COUNT_SQL = """
SELECT 'attribute_catalog' AS table_name, count(*) AS n_rows FROM attribute_catalog
UNION ALL SELECT 'readings', count(*) FROM readings
UNION ALL SELECT 'csv_lines', count(*) FROM csv_lines
UNION ALL SELECT 'scored_rows', count(*) FROM scored_rows
UNION ALL SELECT 'score_updates', count(*) FROM score_updates
"""


def accuracy_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of stored scored rows per calendar month (UTC) of ``scored_at``, to
    see whether the model in use drifts; labelled rows only, repeats counted."""
    session_zone = spark.conf.get("spark.sql.session.timeZone")
    utc_clock = F.to_utc_timestamp(F.col("scored_at"), session_zone)
    scored = _scored(spark, folder).withColumn("month", F.date_format(utc_clock, "yyyy-MM"))
    return metrics.accuracy_by_group(scored, "month")


ACCURACY_BY_MONTH_SQL = """
SELECT strftime(scored_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS n_labelled,
       count(*) FILTER (WHERE prediction = activity) AS n_right,
       CAST(count(*) FILTER (WHERE prediction = activity) AS DOUBLE) / count(*) AS accuracy
FROM scored_rows WHERE activity IS NOT NULL GROUP BY 1
"""


def class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per class label of the labelled scored rows: rows with that label, rows
    predicted as it, right predictions, precision, recall and F1 (null where a
    denominator is zero). Classes are unbalanced, so accuracy alone hides weak
    classes. Two partial aggregations over (label) and (prediction), joined per class."""
    labelled = _scored(spark, folder).where(F.col("activity").isNotNull())
    truth = labelled.groupBy(F.col("activity").cast("double").alias("label")).agg(
        F.count(F.lit(1)).alias("n_true"),
        F.count_if(F.col("prediction") == F.col("activity").cast("double")).alias("n_right"))
    predicted = labelled.groupBy(F.col("prediction").alias("label")).agg(F.count(F.lit(1)).alias("n_predicted"))
    joined = truth.join(predicted, "label", "full_outer").select(
        F.col("label"),
        F.coalesce("n_true", F.lit(0)).alias("n_true"),
        F.coalesce("n_predicted", F.lit(0)).alias("n_predicted"),
        F.coalesce("n_right", F.lit(0)).alias("n_right"))
    precision = F.try_divide(F.col("n_right").cast("double"), F.col("n_predicted").cast("double"))
    recall = F.try_divide(F.col("n_right").cast("double"), F.col("n_true").cast("double"))
    return joined.select("label", "n_true", "n_predicted", "n_right",
                         precision.alias("precision"), recall.alias("recall")) \
                 .withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                F.col("precision") + F.col("recall")))


CLASS_METRICS_SQL = """
WITH l AS (SELECT CAST(activity AS DOUBLE) AS truth, prediction FROM scored_rows WHERE activity IS NOT NULL),
t AS (SELECT truth AS label, count(*) AS n_true, count(*) FILTER (WHERE prediction = truth) AS n_right
      FROM l GROUP BY truth),
p AS (SELECT prediction AS label, count(*) AS n_predicted FROM l GROUP BY prediction),
j AS (SELECT coalesce(t.label, p.label) AS label, coalesce(n_true, 0) AS n_true,
             coalesce(n_predicted, 0) AS n_predicted, coalesce(n_right, 0) AS n_right
      FROM t FULL OUTER JOIN p ON t.label = p.label),
m AS (SELECT *, CAST(n_right AS DOUBLE) / NULLIF(n_predicted, 0) AS precision,
             CAST(n_right AS DOUBLE) / NULLIF(n_true, 0) AS recall FROM j)
SELECT *, 2 * precision * recall / NULLIF(precision + recall, 0) AS f1 FROM m
"""
