"""Structured Streaming versions of import, scoring, result merging and evaluation.

Every stream keeps a checkpoint (offsets and state) and writes through
``foreachBatch`` into a :class:`~motionml.sources.store.TableStore`. Each
micro-batch is committed in one step together with its number, kept per stream
(a checkpoint names its stream, so several may write to one table); a batch that
runs again after a failure finds its number already committed and writes nothing,
so every row's result lands exactly once across stops and restarts.

* ``start_import`` imports files as they land. All lines are kept beside the
  table: when a file's lines arrive in several batches, or a corrected file comes
  again, it is imported again whole and its earlier rows go.
* ``start_scoring`` scores rows with a stored model and appends them.
* ``start_result_merge`` appends incoming result rows to an update log; the
  merged table is read as ``upsert(base, latest update per key)``, so arrival
  order and batching do not matter and no batch rewrites the whole table.
* ``start_evaluation`` keeps running counts in Spark's state store and
  replaces a one-row figures table after every batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motionml.functions.metrics import accuracy_percent
from motionml.operators import classifier as clf
from motionml.plans.importing import import_arrivals
from motionml.plans.storage import latest_per_key, merge_into, upsert
from motionml.sources.catalog import CatalogEntry
from motionml.sources.csvfiles import number_lines
from motionml.sources.store import TableStore

def _run(stream: DataFrame, write: Callable[[DataFrame, dict], None], store: TableStore, table: str,
         checkpoint: str, available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    """Call ``write`` once for each batch, with the batch's number as metadata to commit."""

    def handler(batch: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(store.files.read_text(f"{checkpoint}/metadata"))["id"]
        key, commit = f"last_batch_of_{stream_id}", store.latest(table)
        if commit is None or commit.meta.get(key, -1) < batch_id:
            write(batch, {key: batch_id})

    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


#: Side table of an imported table: all lines that a stream delivered.
LINES = "lines"


def start_import(lines: DataFrame, catalog: list[CatalogEntry], store: TableStore, checkpoint: str,
                 table: str = "prepared", available_now: bool = True,
                 raw_files: bool = False) -> StreamingQuery:
    """Import CSV files from a stream of their lines ``(path, modified, line_no, text)``,
    or, with ``raw_files``, from :func:`~motionml.sources.csvfiles.stream_csv_files`."""

    def write(batch: DataFrame, done: dict) -> None:
        batch = (number_lines(batch) if raw_files else batch).select("path", "modified", "line_no", "text")
        import_arrivals(store, batch, store.read_sidecar(table, LINES), catalog, table, {LINES: batch}, done)

    return _run(lines, write, store, table, checkpoint, available_now)


def start_scoring(rows: DataFrame, stored_model, names: list[str], store: TableStore,
                  checkpoint: str, table: str = "results", keys=("_id", "file", "row", "activity"),
                  available_now: bool = True) -> StreamingQuery:
    """Score a stream of wide rows with a stored model; rows with a null feature are skipped."""

    def write(batch: DataFrame, done: dict) -> None:
        packed = clf.pack(batch, names, list(keys))
        aligned = clf.align_features(clf.usable(packed, None), names, stored_model.features)
        scored = clf.score(stored_model.model, aligned, list(keys))
        store.append(table, scored, meta=done)

    return _run(rows, write, store, table, checkpoint, available_now)


UPDATES = "updates"


def start_result_merge(updates: DataFrame, store: TableStore, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append a stream of incoming result rows to the store's update log."""

    def write(batch: DataFrame, done: dict) -> None:
        store.append(UPDATES, batch, meta=done)

    return _run(updates, write, store, UPDATES, checkpoint, available_now)


def merged_results(base: DataFrame, store: TableStore) -> DataFrame:
    """The base results with every logged update applied (latest per key wins)."""
    if not store.exists(UPDATES):
        return base
    return upsert(base, store.read(UPDATES))


def compact_results(base_name: str, store: TableStore) -> None:
    """Fold the update log into the base table: merge it into the base's parts that it
    changes, then take the folded updates out of the log. Updates that arrive
    meanwhile stay in it. Applying an update twice gives the same rows, so
    stopping between the two commits loses nothing."""
    log = store.latest(UPDATES)
    if log is None:
        return
    updates = store.read(UPDATES, log)
    merge_into(store, base_name, latest_per_key(updates), updates)
    store.remove_parts(UPDATES, log.parts)


def start_evaluation(scored: DataFrame, store: TableStore, checkpoint: str, table: str = "figures",
                     available_now: bool = True) -> StreamingQuery:
    """Running labelled and right counts and the percentage right over a stream."""
    labelled = scored.where(F.col("activity").isNotNull())
    running = labelled.agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.count_if(F.col("prediction") == F.col("activity").cast("double")).alias("n_right"))

    def write(batch: DataFrame, done: dict) -> None:
        figures = batch.select(
            "n_labelled", "n_right",
            F.bround(F.try_divide(F.col("n_right").cast("double") * 100,
                                  F.col("n_labelled").cast("double")), 2).alias("accuracy_pct"))
        store.overwrite(table, figures, meta=done)

    return _run(running, write, store, table, checkpoint, available_now, output_mode="complete")


def final_figures(store: TableStore, empty: DataFrame, table: str = "figures") -> DataFrame:
    """The latest figures; the empty-input figures when no batch ran yet."""
    return store.read(table) if store.exists(table) else accuracy_percent(empty)
