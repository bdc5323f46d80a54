"""The four batch stages (import, train, predict, evaluate) and model checks."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from motionml.functions.columns import literal_array
from motionml.functions.metrics import accuracy_percent
from motionml.operators import classifier as clf
from motionml.plans import importing, training
from motionml.session import ensure_checkpoint_dir, fresh_dir
from motionml.sources import csvfiles
from motionml.sources.catalog import csv_columns
from motionml.sources.folder import read_table
from motionml.sources.models import ModelStore
from motionml.sources.store import TableStore

log = logging.getLogger(__name__)

SCORED = "results"
STAGES = ("import", "train", "predict", "evaluate")


def predict_into(store: TableStore, stored_model, rows: DataFrame, names: list[str]) -> tuple[int, int]:
    """Score every row without a null feature and store the scored table.
    Returns (rows written, rows left out for a null feature)."""
    counted = Observation()
    rows = rows.observe(counted, F.count("*").alias("n"), F.count_if(clf.has_null_feature()).alias("left_out"))
    store.overwrite(SCORED, training.score_rows(stored_model, rows, names))
    left_out = counted.get["left_out"]
    written = counted.get["n"] - left_out
    log.info("scored %d rows; %d rows left out for a null feature", written, left_out)
    return written, left_out


def predict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and store the model, score every readings row with it and store the scored table."""
    training.train_job(spark, folder)
    rows, names = training.packed_readings(spark, folder)
    store = TableStore(spark, fresh_dir(spark, "predict_job"))
    predict_into(store, training.stored_model(spark, folder), rows, names)
    return store.read(SCORED)


def evaluate_scored(scored: DataFrame) -> DataFrame:
    return accuracy_percent(scored)


def run_stages(spark: SparkSession, folder: str, stages: Iterable[str] | None = None,
               root: str | None = None) -> DataFrame:
    """Run the chosen stages in the fixed order import, train, predict, evaluate,
    each reading what the stage before stored (or what is already stored).

    If the gate rejects the model, the later stages don't run and the job fails.
    """
    chosen = set(STAGES if stages is None else stages)
    unknown = chosen - set(STAGES)
    if unknown:
        raise ValueError(f"unknown stages: {sorted(unknown)}")
    root = root or fresh_dir(spark, "run_stages")
    tables = TableStore(spark, f"{root}/tables")
    models = ModelStore(spark, f"{root}/models")
    out: list[tuple[str, int, float | None]] = []
    if "import" in chosen:
        lines = read_table(spark, folder, "csv_lines")
        catalog = csv_columns(read_table(spark, folder, "attribute_catalog"))
        ensure_checkpoint_dir(spark)
        out.append(("import", importing.import_into(tables, lines, catalog), None))
    if "train" in chosen or "predict" in chosen:
        prepared = tables.read(importing.PREPARED)
        names = tables.latest(importing.PREPARED).meta["features"]
    if "train" in chosen:
        result, _ = training.train_and_gate(prepared, names, models, raise_on_reject=True)
        out.append(("train", result.n_train + result.n_test, result.accuracy))
    if "predict" in chosen:
        written, _ = predict_into(tables, models.load(training.MODEL_NAME), prepared, names)
        out.append(("predict", written, None))
    if "evaluate" in chosen:
        figures = evaluate_scored(tables.read(SCORED)).collect()[0]
        out.append(("evaluate", figures["n_labelled"], figures["accuracy_pct"]))
    return spark.createDataFrame(out, "stage string, rows_out bigint, metric double")


def verify_lines(lines: DataFrame, stored_model, label: str = "activity") -> DataFrame:
    """Accuracy of a stored model on raw labelled CSV lines, columns bound by
    header name. Files qualify when all their data lines carry numbers in the
    model's feature columns, no other cell but an empty or whole-number label; identical
    files each count; lines with an empty label take no part."""
    names = list(stored_model.features)
    prepared = csvfiles.prepared_lines(lines)
    headers = prepared.where("is_header").select(
        "path", F.split("body", ",", -1).alias("header"))
    wanted = literal_array(names)
    # Per file: where each model feature and the label sit in this file's header.
    layout = headers.select(
        "path",
        F.transform(wanted, lambda n: F.array_position(F.col("header"), n).cast("int")).alias("picks"),
        F.array_position(F.col("header"), label).cast("int").alias("label_at"))
    data = (prepared.where("is_data")
            .select("path", "line_no", csvfiles.split_cells("body").alias("cells"))
            .join(layout, "path"))
    values = F.transform("picks", lambda p: F.when(p > 0, F.try_element_at("cells", F.greatest(p, F.lit(1)))))
    data = data.select("path", "cells", "label_at", values.alias("values"),
                       F.when(F.col("label_at") > 0,
                              F.try_element_at("cells", F.greatest(F.col("label_at"), F.lit(1)))).alias("label_cell"))
    # Every picked cell a number: count number cells in one regex pass (a missing
    # cell becomes "-", which is not a number) instead of a lambda per cell. A
    # cell holding a comma (quoted) would split, so the separators are counted too.
    joined = F.array_join("values", ",", null_replacement="-")
    separators = F.length(joined) - F.length(F.regexp_replace(joined, ",", ""))
    numbers_ok = ((separators == F.size("values") - 1)
                  & (F.regexp_count(joined, F.lit(csvfiles.NUMBER_CELL_RE)) == F.size("values")))
    line_ok = ((F.size("cells") == len(names) + 1) & (F.col("label_at") > 0) & numbers_ok
               & ((F.col("label_cell") == "") | (F.col("label_cell").rlike(csvfiles.WHOLE_RE)
                                                 & F.col("label_cell").try_cast("int").isNotNull())))
    # Every line is scored in the pass that parses it (a line that can't be, as zeros), and only
    # then are the totals of files with a bad line left out.
    ok, given = F.coalesce(line_ok, F.lit(False)), F.col("label_cell") != ""
    zeros = F.array_repeat(F.lit(0.0), len(names))
    rows = data.select("path", ok.alias("ok"), F.when(given, F.col("label_cell").try_cast("int")).alias(label),
                       F.when(ok, F.col("values").try_cast("array<float>").cast("array<double>")).otherwise(zeros)
                       .alias("features"))
    files = (clf.score(stored_model.model, rows, ["path", "ok", label]).groupBy("path")
             .agg(F.count_if(~F.col("ok")).alias("n_bad"), F.count(label).alias("n_rows"),
                  F.count_if(F.col("prediction") == F.col(label).cast("double")).alias("n_right")))
    counts = files.where("n_bad = 0").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("n_rows", "n_right")])
    return counts.withColumn("accuracy", F.try_divide(F.col("n_right").cast("double"), F.col("n_rows").cast("double")))


def verify_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and store the model, then check it against the raw CSV files, bypassing the stored tables."""
    training.train_job(spark, folder)
    return verify_lines(read_table(spark, folder, "csv_lines"), training.stored_model(spark, folder))
