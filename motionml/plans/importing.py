"""Import jobs: raw CSV lines to the stored prepared table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from motionml.functions.columns import feature_columns
from motionml.operators import classifier as clf
from motionml.operators.importer import PREPARED_SCHEMA, import_files, import_lines
from motionml.plans.storage import merge_into
from motionml.session import ensure_checkpoint_dir, fresh_dir
from motionml.sources.catalog import CatalogEntry, csv_columns, split_catalog
from motionml.sources.csvfiles import file_hashes, raw_file_hashes, read_csv_lines
from motionml.sources.folder import read_table
from motionml.sources.store import TableStore

log = logging.getLogger(__name__)

PREPARED = "prepared"
FILES = "import_files"
INCOMING = "incoming"
QUARANTINE = "quarantine"
LEDGER = "ledger"


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, list[CatalogEntry]]:
    ensure_checkpoint_dir(spark)
    return read_table(spark, folder, "csv_lines"), csv_columns(read_table(spark, folder, "attribute_catalog"))


def import_into(store: TableStore, lines: DataFrame, catalog: list[CatalogEntry],
                hashes: DataFrame | None = None) -> int:
    """Strict import of ``lines`` as the store's prepared table (replacing it);
    the per-file report, rejected files with their reasons included, is stored
    beside it. Returns the number of rows written."""
    features, _ = split_catalog(catalog)
    result = import_files(lines, catalog, hashes=hashes)
    store.overwrite(FILES, result.files)
    counted = Observation()
    rows = result.rows.observe(counted, F.count("*").alias("n"))
    store.overwrite(PREPARED, rows, meta={"features": features})
    rejected = store.read(FILES).where(F.col("status") == "rejected").count()
    log.info("imported %d rows; %d files rejected", counted.get["n"], rejected)
    return counted.get["n"]


def known_files(store: TableStore, table: str = PREPARED) -> DataFrame | None:
    """The latest content hash and status of every file that ``table`` took in."""
    ledger = store.read_sidecar(table, LEDGER)
    if ledger is None:
        return None
    return (ledger.groupBy("path").agg(F.max_by(F.struct("md5", "status"), "version").alias("last"))
            .select("path", "last.*"))


def import_arrivals(store: TableStore, batch: DataFrame, earlier: DataFrame | None, catalog: list[CatalogEntry],
                    table: str = PREPARED, sidecars: dict[str, DataFrame] | None = None,
                    meta: dict | None = None, hashes: DataFrame | None = None) -> None:
    """Add the files whose lines are in ``batch`` to ``table``, in one commit with
    their ledger entries. Content already imported adds nothing.

    A file known by its path is imported again whole, with its lines in ``earlier``,
    and its earlier rows go. If copies of its earlier content exist, one of them takes
    over. Only then the stored table is written anew; otherwise rows are appended.
    Of a file delivered several times the lines with the latest ``modified`` count.
    """
    features, _ = split_catalog(catalog)
    known, stored, skip, lines = known_files(store, table), None, None, batch
    if known is not None:
        again = known.join(batch.select("path").distinct(), "path", "left_semi").select("md5").distinct().checkpoint()
        skip = known.where(F.col("status") == "imported").select("md5").distinct()
        if not again.isEmpty():
            skip = skip.join(again, "md5", "left_anti")
            stored = store.read(table).join(again, F.substring_index("_id", "_", 1) == again.md5, "left_anti")
            paths = known.join(again, "md5", "left_semi").select("path").distinct()
            lines = batch.unionByName(earlier.join(paths, "path", "left_semi"))
            latest = lines.groupBy(F.col("path").alias("_path")).agg(F.max("modified").alias("_modified"))
            lines = lines.join(latest, (F.col("path") == F.col("_path"))
                               & F.col("modified").eqNullSafe(F.col("_modified"))).drop("_path", "_modified")
            hashes = None
    result = import_files(lines, catalog, skip_md5=skip, hashes=hashes)
    rows = result.rows if stored is None else stored.unionByName(result.rows)
    previous = store.latest(table)
    version = F.lit(previous.version + 1 if previous else 0).cast("bigint").alias("version")
    entries = result.files.select("path", "md5", "status", "reason", version)
    store.append_with(table, rows, {LEDGER: entries} | (sidecars or {}), {"features": features} | (meta or {}),
                      replace=stored is not None)


def import_in_batches(store: TableStore, lines: DataFrame, catalog: list[CatalogEntry],
                      batch_format: str = "yyyy-MM", max_batches: int | None = None) -> int:
    """Restartable import: files are taken in batches by the period of their
    ``modified`` time (``batch_format``, a date pattern; calendar months by
    default), oldest first. Each batch is published whole or not at all. A file is
    skipped when the ledger holds its path with the same content hash; one
    corrected under its old path replaces its earlier rows. Returns the number of
    batches that held anything new, at most ``max_batches``.
    """
    micros = F.unix_micros("modified")
    periods = lines.groupBy(F.date_format("modified", batch_format)).agg(
        F.min(micros).alias("first"), F.max(micros).alias("last")).collect()
    done = 0
    for period in sorted(periods, key=lambda p: (p["first"] is not None, p["first"])):
        if done == max_batches:
            break
        # A plain range of times is pushed down to the scan.
        batch = lines.where(F.col("modified").isNull() if period["first"] is None else F.col("modified").between(
            F.timestamp_micros(F.lit(period["first"])), F.timestamp_micros(F.lit(period["last"]))))
        known, hashes = known_files(store), file_hashes(batch).checkpoint()
        if known is not None:
            hashes = hashes.join(known, ["path", "md5"], "left_anti").checkpoint()
            batch = batch.join(hashes, "path", "left_semi")
        if not hashes.isEmpty():
            import_arrivals(store, batch, lines.join(hashes, "path", "left_anti"), catalog, hashes=hashes)
            done += 1
    return done


def empty_prepared(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], PREPARED_SCHEMA)


def import_raw_files(spark: SparkSession, paths, catalog: DataFrame, root: str) -> DataFrame:
    """Import raw CSV files (a folder, glob or list of paths) into the prepared
    table of the store at ``root``, typed by the ``catalog`` table, and read it
    back. File hashes come from the stored bytes, so no file text is shuffled
    for hashing."""
    ensure_checkpoint_dir(spark)
    store = TableStore(spark, root)
    import_into(store, read_csv_lines(spark, paths), csv_columns(catalog),
                hashes=raw_file_hashes(spark, paths))
    return store.read(PREPARED)


# ---------------------------------------------------------------- jobs

def import_job(spark: SparkSession, folder: str) -> DataFrame:
    """Import the CSV files into a freshly stored prepared table and read it back."""
    lines, catalog = _inputs(spark, folder)
    store = TableStore(spark, fresh_dir(spark, "import_job"))
    import_into(store, lines, catalog)
    return store.read(PREPARED)


def import_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Permissive import: valid lines to the prepared table, the rest to a quarantine."""
    lines, catalog = _inputs(spark, folder)
    features, _ = split_catalog(catalog)
    store = TableStore(spark, fresh_dir(spark, "import_quarantine"))
    result = import_lines(lines, catalog)
    store.overwrite(QUARANTINE, result.quarantine)
    store.overwrite(PREPARED, result.rows, meta={"features": features})
    return store.read(PREPARED)


def import_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-by-batch import that resumes where it stopped; here run to the end."""
    lines, catalog = _inputs(spark, folder)
    store = TableStore(spark, fresh_dir(spark, "import_restart"))
    import_in_batches(store, lines, catalog)
    return store.read(PREPARED) if store.exists(PREPARED) else empty_prepared(spark)


def import_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Import the CSV files and merge their rows into the stored readings by _id."""
    lines, catalog = _inputs(spark, folder)
    readings = read_table(spark, folder, "readings")
    features, _ = split_catalog(catalog)
    stored_features = feature_columns(readings.columns)
    stored = clf.pack(readings, stored_features, ["_id", "file", "row", "activity"])
    # Incoming rows follow the catalog's order; bind them to the stored order by name.
    result = import_files(lines, catalog)
    store = TableStore(spark, fresh_dir(spark, "import_upsert"))
    store.overwrite(FILES, result.files)
    store.overwrite(INCOMING, clf.align_features(result.rows, features, stored_features))
    store.overwrite(PREPARED, stored, meta={"features": stored_features})
    merge_into(store, PREPARED, store.read(INCOMING))
    return store.read(PREPARED)


# Reference SQL (DuckDB, tables as views under their names) for a strict
# import: valid files only, one path (the first in byte order) per content.

IMPORTED_ROWS_SQL = """
WITH cat AS (SELECT string_agg(name, ',' ORDER BY name = 'activity', TRY_CAST(split_part(name, '_', 2) AS INTEGER))
               AS header FROM attribute_catalog),
files AS (
  SELECT path, md5(string_agg(text || chr(10), '' ORDER BY line_no)) AS md5
  FROM csv_lines GROUP BY path),
heads AS (
  SELECT path, regexp_replace(regexp_replace(text, '\\r$', ''), '^' || chr(65279), '') AS header
  FROM csv_lines WHERE line_no = 1),
data AS (
  SELECT path, line_no, string_split(regexp_replace(text, '\\r$', ''), ',') AS cells
  FROM csv_lines WHERE line_no > 1 AND NOT regexp_full_match(text, '\\s*')),
checked AS (
  SELECT *, len(cells) = 562
        AND len(list_filter(cells[1:561],
              lambda c: NOT regexp_full_match(c, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0
        AND (cells[562] = '' OR (regexp_full_match(cells[562], '[+-]?[0-9]+')
                                 AND TRY_CAST(cells[562] AS INTEGER) IS NOT NULL)) AS valid
  FROM data),
good AS (
  SELECT f.path, f.md5 FROM files f JOIN heads h USING (path) CROSS JOIN cat
  WHERE h.header = cat.header
    AND NOT EXISTS (SELECT 1 FROM checked c WHERE c.path = f.path AND NOT c.valid)),
chosen AS (SELECT md5, min(path) AS path FROM good GROUP BY md5),
numbered AS (
  SELECT d.*, c.md5, row_number() OVER (PARTITION BY d.path ORDER BY d.line_no) - 1 AS row
  FROM data d JOIN chosen c USING (path))
SELECT md5 || '_' || CAST(row AS VARCHAR) AS _id,
       regexp_extract(path, '[^/]*$', 0) AS file,
       row,
       CASE WHEN cells[562] <> '' THEN CAST(cells[562] AS INTEGER) END AS activity,
       list_transform(cells[1:561], lambda c: CAST(CAST(c AS FLOAT) AS DOUBLE)) AS features
FROM numbered
"""

UPSERTED_IMPORT_SQL = f"""
WITH incoming AS ({IMPORTED_ROWS_SQL}),
stored AS (SELECT _id, file, row, activity,
                  CAST(list_value(*COLUMNS('^feature_')) AS DOUBLE[]) AS features FROM readings)
SELECT * FROM stored WHERE _id NOT IN (SELECT _id FROM incoming)
UNION ALL SELECT * FROM incoming
"""
