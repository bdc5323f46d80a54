"""Jobs around new scoring results: score new files, compare, append, and read as a timeline."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from motionml.operators import classifier as clf
from motionml.operators.importer import import_files
from motionml.plans import importing, training
from motionml.plans.storage import merge_into
from motionml.session import ensure_checkpoint_dir, fresh_dir
from motionml.sources.catalog import csv_columns, split_catalog
from motionml.sources.connectors import append_rows
from motionml.sources.folder import read_table
from motionml.sources.store import TableStore

log = logging.getLogger(__name__)

RESULTS, NEW_RESULTS = "results", "new_results"
#: Row numbers of a file that are looked at in one place.
BLOCK_ROWS = 1 << 16


def timeline(scored: DataFrame) -> DataFrame:
    """Per file, the longest runs of neighbouring rows with the same prediction.

    Of several results for a row the latest counts, then the highest prediction. Runs
    are found in blocks of row numbers and numbered across them, so a large file is
    spread over many tasks.
    """
    latest = (scored.groupBy("file", "row").agg(F.max(F.struct("scored_at", "prediction")).alias("last"))
              .select("file", "row", "last.prediction", F.floor(F.col("row") / BLOCK_ROWS).alias("block")))
    in_block = Window.partitionBy("file", "block").orderBy("row")
    changed = F.coalesce(F.lag("prediction").over(in_block) != F.col("prediction"), F.lit(False)).cast("long")
    runs = (latest.withColumn("changed", changed).withColumn("run", F.sum("changed").over(in_block))
            .groupBy("file", "block", "run")
            .agg(F.first("prediction").alias("prediction"), F.min("row").alias("first_row"),
                 F.max("row").alias("last_row"), F.count("*").alias("n_rows")))
    blocks = runs.groupBy("file", "block").agg(
        F.min_by("prediction", "run").alias("head"), F.max_by("prediction", "run").alias("tail"),
        F.max("run").alias("changes"))
    by_block = Window.partitionBy("file").orderBy("block")
    # A block that starts as the one before it ended goes on with its last run.
    new_run = F.coalesce(F.lag("tail").over(by_block) != F.col("head"), F.lit(True)).cast("long")
    starts = (blocks.withColumn("new_run", new_run)
              .select("file", "block", (F.sum(F.col("new_run") + F.col("changes")).over(by_block)
                                        - F.col("changes")).alias("start")))
    return (runs.join(starts, ["file", "block"]).withColumn("stretch", F.col("start") + F.col("run"))
            .groupBy("file", "stretch")
            .agg(F.first("prediction").alias("prediction"), F.min("first_row").alias("first_row"),
                 F.max("last_row").alias("last_row"), F.sum("n_rows").alias("n_rows")))


def compare_results(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per pair of old and new prediction of the same ``_id``: rows, labelled rows, and how
    many of those the old and the new prediction get right."""
    def latest(results: DataFrame, name: str) -> DataFrame:
        return results.groupBy("_id").agg(F.max(F.struct("scored_at", "prediction", "activity")).alias(name))

    label, before, after = F.col("new.activity"), F.col("old.prediction"), F.col("new.prediction")
    return (latest(old, "old").join(latest(new, "new"), "_id")
            .groupBy(before.alias("old_prediction"), after.alias("new_prediction"))
            .agg(F.count("*").alias("n_rows"), F.count(label).alias("n_labelled"),
                 F.count_if(label == before).alias("n_old_right"), F.count_if(label == after).alias("n_new_right")))


def score_into(store: TableStore, incoming: DataFrame, names: list[str], model) -> int:
    """Score prepared rows and merge them into the stored results, whose rows of the same
    ``_id`` they replace. Returns the number of rows scored."""
    aligned = clf.align_features(incoming, names, model.features)
    scored = clf.score(model.model, aligned, [*training.KEYS, clf.LABEL]).withColumn("scored_at", F.current_timestamp())
    counted = Observation()
    store.overwrite(NEW_RESULTS, scored.observe(counted, F.count("*").alias("n")))
    if counted.get["n"]:
        merge_into(store, RESULTS, store.read(NEW_RESULTS))
    return counted.get["n"]


# ---------------------------------------------------------------- jobs

def activity_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Stored predictions as a timeline: the stretches of one activity in each file."""
    return timeline(read_table(spark, folder, "scored_rows"))


def rescore_compare(spark: SparkSession, folder: str) -> DataFrame:
    """What changes if score_updates replace scored_rows, and whether that corrects more than it spoils."""
    return compare_results(read_table(spark, folder, "scored_rows"), read_table(spark, folder, "score_updates"))


def connector_append(spark: SparkSession, folder: str) -> DataFrame:
    """Add scored_rows and score_updates to a collection of gzip-compressed JSON lines, and read it back."""
    tables = [read_table(spark, folder, name) for name in ("scored_rows", "score_updates")]
    options = {"path": fresh_dir(spark, "collections"), "compression": "gzip",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    for rows in tables:
        append_rows(rows, "json", options)
    return spark.read.format("json").schema(tables[0].schema).options(**options).load()


def score_drops_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the kept model, then import the CSV files, score them with it and merge the results into scored_rows."""
    ensure_checkpoint_dir(spark)
    training.model_save(spark, folder)
    catalog = csv_columns(read_table(spark, folder, "attribute_catalog"))
    result = import_files(read_table(spark, folder, "csv_lines"), catalog)
    store = TableStore(spark, fresh_dir(spark, "score_drops"))
    store.overwrite(importing.FILES, result.files)
    store.overwrite(RESULTS, read_table(spark, folder, "scored_rows"))
    scored = score_into(store, result.rows, split_catalog(catalog)[0], training.stored_model(spark, folder))
    log.info("scored %d rows", scored)
    return store.read(RESULTS)


# Reference SQL (DuckDB, tables as views under their names).

ACTIVITY_TIMELINE_SQL = """
WITH latest AS (
  SELECT file, row, prediction FROM scored_rows
  QUALIFY row_number() OVER (PARTITION BY file, row ORDER BY scored_at DESC, prediction DESC) = 1),
marked AS (
  SELECT *, coalesce(lag(prediction) OVER (PARTITION BY file ORDER BY row) <> prediction, true) AS starts FROM latest),
numbered AS (
  SELECT *, CAST(count(*) FILTER (WHERE starts) OVER (PARTITION BY file ORDER BY row) AS BIGINT) AS stretch FROM marked)
SELECT file, stretch, min(prediction) AS prediction, min(row) AS first_row, max(row) AS last_row, count(*) AS n_rows
FROM numbered GROUP BY file, stretch
"""

_LATEST = """
  SELECT _id, prediction, activity FROM {}
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY scored_at DESC, prediction DESC, activity DESC NULLS LAST) = 1"""

RESCORE_COMPARE_SQL = f"""
WITH o AS ({_LATEST.format("scored_rows")}),
n AS ({_LATEST.format("score_updates")})
SELECT o.prediction AS old_prediction, n.prediction AS new_prediction, count(*) AS n_rows,
       count(n.activity) AS n_labelled,
       count(*) FILTER (WHERE n.activity = o.prediction) AS n_old_right,
       count(*) FILTER (WHERE n.activity = n.prediction) AS n_new_right
FROM o JOIN n USING (_id) GROUP BY ALL
"""
