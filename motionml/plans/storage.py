"""Storing, reading and merging the scored-results table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionml.functions.columns import ident
from motionml.session import fresh_dir
from motionml.sources.folder import read_table
from motionml.sources.store import TableStore

RESULTS = "results"


class AmbiguousUpdateError(RuntimeError):
    """Different incoming rows share a key and its latest time."""


def latest_per_key(incoming: DataFrame, key: str = "_id", order: str = "scored_at") -> DataFrame:
    """One row per key: the row with the latest ``order`` value.

    Identical rows count once; different rows tied on the latest time make the
    job fail. Only aggregations and an equi-join on the key are used, each
    pre-aggregated on every partition, so a key with very many rows never
    needs to fit in one task's memory.
    """
    others = [c for c in incoming.columns if c != key]
    latest = incoming.groupBy(key).agg(F.max(order).alias("_latest"))
    at_latest = (incoming.join(latest, key)
                 .where(F.col(order) == F.col("_latest")).drop("_latest").dropDuplicates())
    grouped = at_latest.groupBy(key).agg(F.count(F.lit(1)).alias("_n"),
                                         F.any_value(F.struct(*others)).alias("_row"))
    checked = F.when(F.col("_n") > 1, F.raise_error(F.concat(
        F.lit("different incoming rows share _id "), F.col(key).cast("string"),
        F.lit(" and its latest scored_at")))).otherwise(F.col("_row"))
    return grouped.select(key, checked.alias("_row")).select(key, "_row.*").select(*incoming.columns)


def upsert(stored: DataFrame, incoming: DataFrame, key: str = "_id", order: str = "scored_at") -> DataFrame:
    """Stored rows whose key is not incoming, plus the latest incoming row per key."""
    winners = latest_per_key(incoming, key, order)
    # Every incoming key has a winner, so the keys to replace are the incoming keys.
    kept = stored.join(incoming.select(key).distinct(), key, "left_anti")
    return kept.unionByName(winners)


def merge_into(store: TableStore, name: str, rows: DataFrame, incoming: DataFrame | None = None,
               key: str = "_id") -> list[str]:
    """Merge ``rows`` into a stored table: each replaces all stored rows with its key.

    Only the parts that hold such a key are written anew (with the new rows), in one
    commit; their names are returned. ``incoming`` may give the keys of ``rows`` from a
    cheaper source.
    """
    latest = store.latest(name)
    keys = (rows if incoming is None else incoming).select(key).distinct()
    part = F.regexp_extract("_metadata.file_path", "/(part-[0-9a-f]+)/[^/]*$", 1).alias("part")
    held = store.read(name, latest).select(key, part).join(keys, key, "left_semi").select("part").distinct()
    touched = [r.part for r in held.collect()]
    stored = store.read(name, replace(latest, parts=touched)).join(keys, key, "left_anti")
    rows = rows.select(*[F.col(ident(column)).cast(kind).alias(column) for column, kind in stored.dtypes])
    store.replace_parts(name, latest, touched, stored.unionByName(rows))
    return touched


def _store(spark: SparkSession, label: str, fmt: str = "parquet") -> TableStore:
    return TableStore(spark, fresh_dir(spark, label), fmt)


def table_overwrite(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Store scored rows under a name that already holds another table, and read back."""
    store = _store(spark, "table_overwrite", fmt)
    store.overwrite(RESULTS, read_table(spark, folder, "readings").select("_id", "file", "row"))
    store.overwrite(RESULTS, read_table(spark, folder, "scored_rows"))
    return store.read(RESULTS)


def table_scan(spark: SparkSession, folder: str, fmt: str = "json") -> DataFrame:
    """Scored rows stored as JSON lines, read back under the recorded schema."""
    store = _store(spark, "table_scan", fmt)
    store.overwrite(RESULTS, read_table(spark, folder, "scored_rows"))
    return store.read(RESULTS)


def table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge score_updates into scored_rows by _id, latest incoming row winning."""
    store = _store(spark, "table_upsert")
    store.overwrite(RESULTS, read_table(spark, folder, "scored_rows"))
    incoming = read_table(spark, folder, "score_updates")
    merge_into(store, RESULTS, latest_per_key(incoming), incoming)
    return store.read(RESULTS)


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Add score_updates to the stored scored_rows without merging."""
    store = _store(spark, "table_append")
    store.overwrite(RESULTS, read_table(spark, folder, "scored_rows"))
    store.append(RESULTS, read_table(spark, folder, "score_updates"))
    return store.read(RESULTS)


# Reference SQL (DuckDB, tables as views under their names).

STORED_RESULTS_SQL = "SELECT * FROM scored_rows"

APPENDED_RESULTS_SQL = "SELECT * FROM scored_rows UNION ALL SELECT * FROM score_updates"

UPSERTED_RESULTS_SQL = """
WITH latest AS (
  SELECT DISTINCT * FROM score_updates u
  WHERE scored_at = (SELECT max(scored_at) FROM score_updates v WHERE v._id = u._id))
SELECT * FROM scored_rows WHERE _id NOT IN (SELECT _id FROM score_updates)
UNION ALL SELECT * FROM latest
"""
