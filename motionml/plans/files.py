"""Jobs over raw CSV files (``csv_lines``) and the attribute catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionml.operators.importer import import_files
from motionml.session import ensure_checkpoint_dir
from motionml.sources import catalog as cat
from motionml.sources import csvfiles
from motionml.sources.folder import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_lines")


def _entries(spark: SparkSession, folder: str) -> list[cat.CatalogEntry]:
    return cat.catalog_entries(read_table(spark, folder, "attribute_catalog"))


def file_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct path with its last segment, exactly as written."""
    paths = _lines(spark, folder).select("path").distinct()
    return paths.select("path", csvfiles.file_name("path").alias("file_name"))


def file_md5(spark: SparkSession, folder: str) -> DataFrame:
    """Size and lower-case hex MD5 of every file's bytes."""
    return csvfiles.file_hashes(_lines(spark, folder))


def row_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """0-based position of every non-blank data line among its file's data lines."""
    data = csvfiles.prepared_lines(_lines(spark, folder)).where("is_data").select("path", "line_no")
    return csvfiles.with_row_ordinals(data)


def row_id(spark: SparkSession, folder: str) -> DataFrame:
    """Content-based id ``<file md5>_<row>`` of every data line."""
    lines = _lines(spark, folder)
    data = csvfiles.prepared_lines(lines).where("is_data").select("path", "line_no")
    numbered = csvfiles.with_row_ordinals(data)
    hashes = csvfiles.file_hashes(lines).select("path", "md5")
    return numbered.join(hashes, "path").select(
        "path", "line_no", csvfiles.file_name("path").alias("file"), "row",
        F.concat_ws("_", "md5", F.col("row").cast("string")).alias("_id"))


def duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Content hashes shared by two or more paths, with those paths in byte order."""
    hashes = csvfiles.file_hashes(_lines(spark, folder))
    grouped = hashes.groupBy("md5").agg(F.array_sort(F.collect_set("path")).alias("paths"))
    return grouped.select("md5", "paths", F.size("paths").alias("n_files")).where("n_files >= 2")


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: BOM, CRLF, whether the header equals the catalog names, and where not."""
    names = [e.name for e in _entries(spark, folder)]
    return csvfiles.header_check(_lines(spark, folder), names)


def csv_scan_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines typed by the catalog, cells bound by position."""
    entries = _entries(spark, folder)
    features, _ = cat.split_catalog(entries)
    return csvfiles.scan_typed(_lines(spark, folder), len(features))


def csv_scan_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines as string cells, one per catalog column."""
    width = len(_entries(spark, folder))
    return csvfiles.scan_strings(_lines(spark, folder), width)


def csv_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """The type each column position would infer from its values."""
    width = len(_entries(spark, folder))
    return csvfiles.infer_types(_lines(spark, folder), width)


def catalog_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The schema the catalog declares: one non-null field per row, in order."""
    return cat.catalog_schema_frame(spark, _entries(spark, folder))


def catalog_check(spark: SparkSession, folder: str) -> DataFrame:
    """Counts saying whether the catalog can type a labelled table."""
    return cat.catalog_check(read_table(spark, folder, "attribute_catalog"))


# Reference SQL (DuckDB, tables as views under their names). The catalog's
# stored row order is its column order; a plain scan of its single row group
# keeps that order.
_DATA_LINES = "line_no > 1 AND NOT regexp_full_match(text, '\\s*')"
_BODY = "regexp_replace(text, '\\r$', '')"
_HEADER_BODY = "regexp_replace(regexp_replace(text, '\\r$', ''), '^' || chr(65279), '')"
_NUMBER = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"

FILE_NAME_SQL = """
SELECT DISTINCT path, regexp_extract(path, '[^/]*$', 0) AS file_name FROM csv_lines
"""

FILE_MD5_SQL = """
SELECT path, CAST(sum(strlen(text) + 1) AS BIGINT) AS n_bytes,
       md5(string_agg(text || chr(10), '' ORDER BY line_no)) AS md5
FROM csv_lines GROUP BY path
"""

ROW_ORDINAL_SQL = f"""
SELECT path, line_no, row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS row
FROM csv_lines WHERE {_DATA_LINES}
"""

ROW_ID_SQL = f"""
WITH h AS ({FILE_MD5_SQL}), o AS ({ROW_ORDINAL_SQL})
SELECT o.path, o.line_no, regexp_extract(o.path, '[^/]*$', 0) AS file, o.row,
       h.md5 || '_' || CAST(o.row AS VARCHAR) AS _id
FROM o JOIN h USING (path)
"""

DUPLICATE_FILES_SQL = f"""
SELECT md5, list_sort(list(path)) AS paths, CAST(count(*) AS INTEGER) AS n_files
FROM ({FILE_MD5_SQL}) GROUP BY md5 HAVING count(*) >= 2
"""

CSV_HEADER_CHECK_SQL = f"""
WITH c AS (SELECT list(name) AS names FROM attribute_catalog),
h AS (SELECT path, starts_with(text, chr(65279)) AS has_bom, ends_with(text, chr(13)) AS crlf,
             string_split({_HEADER_BODY}, ',') AS got
      FROM csv_lines WHERE line_no = 1),
m AS (SELECT path, has_bom, crlf,
             CAST(list_filter(range(1, greatest(len(got), len(names)) + 1),
                              lambda i: got[i] IS DISTINCT FROM names[i]) AS INTEGER[]) AS mismatched
      FROM h, c)
SELECT path, has_bom, crlf, len(mismatched) = 0 AS header_ok, mismatched FROM m
"""

CSV_SCAN_TYPED_SQL = f"""
SELECT path, line_no,
       list_transform(range(1, 562), lambda i: TRY_CAST(cells[i] AS FLOAT)) AS features,
       CASE WHEN regexp_full_match(cells[562], '[+-]?[0-9]+') THEN TRY_CAST(cells[562] AS INTEGER) END
         AS activity
FROM (SELECT path, line_no, string_split({_BODY}, ',') AS cells FROM csv_lines WHERE {_DATA_LINES})
"""

CSV_SCAN_STRINGS_SQL = f"""
SELECT path, line_no, list_transform(range(1, 563), lambda i: NULLIF(cells[i], '')) AS cells
FROM (SELECT path, line_no, string_split({_BODY}, ',') AS cells FROM csv_lines WHERE {_DATA_LINES})
"""

CSV_SCAN_INFERRED_SQL = f"""
WITH d AS (SELECT string_split({_BODY}, ',') AS cells FROM csv_lines WHERE {_DATA_LINES}),
e AS (SELECT generate_subscripts(cells, 1) AS position, unnest(cells) AS cell FROM d),
k AS (SELECT position,
             bool_and(regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS INTEGER) IS NOT NULL)
               AS all_int,
             bool_and(regexp_full_match(cell, '{_NUMBER}') OR cell = 'NaN') AS all_num
      FROM e WHERE cell <> '' AND position <= 562 GROUP BY position),
hl AS (SELECT path, string_split({_HEADER_BODY}, ',') AS names FROM csv_lines WHERE line_no = 1),
h AS (SELECT path, generate_subscripts(names, 1) AS position, unnest(names) AS name FROM hl),
hn AS (SELECT position, arg_min(name, path) AS name FROM h WHERE position <= 562 GROUP BY position)
SELECT CAST(p.position AS INTEGER) AS position, hn.name,
       CASE WHEN coalesce(k.all_int, true) THEN 'int' WHEN k.all_num THEN 'double' ELSE 'string' END
         AS type
FROM range(1, 563) p(position) LEFT JOIN k USING (position) LEFT JOIN hn USING (position)
"""

CATALOG_SCHEMA_SQL = f"""
SELECT CAST(row_number() OVER () AS INTEGER) AS position, name,
       CASE type WHEN 'float' THEN 'float' WHEN 'integer' THEN 'int' END AS field_type,
       false AS nullable
FROM attribute_catalog
"""

CATALOG_CHECK_SQL = """
SELECT CAST(count(*) AS INTEGER) AS n_columns,
       CAST(count(*) FILTER (WHERE name <> 'activity') AS INTEGER) AS n_features,
       CAST(count(*) FILTER (WHERE name = 'activity') AS INTEGER) AS n_labels,
       CAST(count(*) FILTER (WHERE type NOT IN ('float', 'integer')) AS INTEGER) AS n_unknown_types,
       CAST(count(*) - count(DISTINCT name) AS INTEGER) AS n_repeated_names
FROM attribute_catalog
"""


def rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV file with its import verdict (imported, duplicate or rejected),
    content hash, size and, for rejected files, the first reason."""
    ensure_checkpoint_dir(spark)
    catalog = cat.csv_columns(read_table(spark, folder, "attribute_catalog"))
    result = import_files(_lines(spark, folder), catalog)
    return result.files.select("path", "md5", "n_bytes", "status", "reason")
