"""Streaming jobs over a folder of tables, each run until the input is drained.

Every run gets a fresh store and checkpoint below the shared folder; the
library functions in :mod:`motionml.streaming.jobs` take any stream, store and
checkpoint, so a long-running deployment restarts from its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motionml.plans import training
from motionml.plans.importing import PREPARED, empty_prepared
from motionml.session import ensure_checkpoint_dir, fresh_dir
from motionml.sources.catalog import csv_columns
from motionml.sources.folder import read_table, stream_table
from motionml.sources.store import TableStore
from motionml.streaming import jobs


def import_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Import CSV files as they land; the stored table equals one full import."""
    ensure_checkpoint_dir(spark)
    root = fresh_dir(spark, "import_stream")
    store = TableStore(spark, f"{root}/tables")
    catalog = csv_columns(read_table(spark, folder, "attribute_catalog"))
    query = jobs.start_import(stream_table(spark, folder, "csv_lines"), catalog, store, f"{root}/checkpoint")
    query.awaitTermination()
    return store.read(PREPARED) if store.exists(PREPARED) else empty_prepared(spark)


def score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Train and store the model, then score readings with it as they arrive."""
    training.train_job(spark, folder)
    stored = training.stored_model(spark, folder)
    names = [c for c in read_table(spark, folder, "readings").columns
             if c not in ("_id", "file", "row", "activity")]
    root = fresh_dir(spark, "score_stream")
    store = TableStore(spark, f"{root}/tables")
    query = jobs.start_scoring(stream_table(spark, folder, "readings"), stored, names, store,
                               f"{root}/checkpoint")
    query.awaitTermination()
    if store.exists("results"):
        return store.read("results")
    return training.score_rows(stored, training.packed_readings(spark, folder)[0].limit(0), names)


def results_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Merge score_updates into scored_rows as a stream; the merged table equals one upsert."""
    root = fresh_dir(spark, "results_upsert_stream")
    store = TableStore(spark, f"{root}/tables")
    store.overwrite("base", read_table(spark, folder, "scored_rows"))
    query = jobs.start_result_merge(stream_table(spark, folder, "score_updates"), store,
                                    f"{root}/checkpoint")
    query.awaitTermination()
    return jobs.merged_results(store.read("base"), store)


def evaluate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running accuracy over scored rows as they arrive."""
    root = fresh_dir(spark, "evaluate_stream")
    store = TableStore(spark, f"{root}/tables")
    query = jobs.start_evaluation(stream_table(spark, folder, "scored_rows"), store, f"{root}/checkpoint")
    query.awaitTermination()
    return jobs.final_figures(store, read_table(spark, folder, "scored_rows").limit(0))
