"""Import raw CSV lines into prepared rows.

A prepared row is ``(_id, file, row, activity, features)``: ``features`` holds the
catalog's feature columns in order (32-bit floats widened to double),
``activity`` the label (null when empty), ``row`` the line's 0-based position
among its file's non-blank data lines and ``_id`` = ``<md5 of the file's bytes>_<row>``,
so identity follows content, not file name.

Strict mode (``import_files``) imports a file only when its header equals the
catalog names and every data line is valid; a rejected file gives no rows and
is listed with a reason. Permissive mode (``import_lines``) validates line by
line and sends failing lines to a quarantine. Files with identical bytes are
imported once.

Plan shape: one shuffle streams each file's text through an incremental MD5,
per-file facts are partial aggregations, and a shuffle of line numbers alone
finds the rows' positions. What is joined back to the lines has one row per
block of a file and is broadcast by adaptive execution when small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionml.session import ensure_checkpoint_dir
from motionml.sources.catalog import CatalogEntry, catalog_struct, split_catalog
from motionml.sources.csvfiles import (
    feature_values, file_hashes, file_name, header_check, label_value, prepared_lines,
    split_cells, valid_line, with_row_ordinals)

PREPARED_SCHEMA = "_id string, file string, row bigint, activity int, features array<double>"


@dataclass
class ImportResult:
    rows: DataFrame        # prepared rows
    files: DataFrame       # one row per file: path, md5, n_bytes, header_ok, n_bad, status, reason
    quarantine: DataFrame | None = None


def _data_lines(lines: DataFrame) -> DataFrame:
    return prepared_lines(lines).where("is_data").select("path", "line_no", "text", "body")


def _checked(data: DataFrame, n_features: int) -> DataFrame:
    """Data lines with their ``cells``, and whether and why they are not ``valid``."""
    _, reason = valid_line(F.col("cells"), n_features, F.col("body"))
    return (data.withColumn("cells", split_cells("body"))
                .withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()))


def file_report(lines: DataFrame, data: DataFrame, names: list[str],
                hashes: DataFrame | None = None) -> DataFrame:
    """Per file: md5, size, header verdict, count of bad lines and the first reason.
    ``hashes`` (path, n_bytes, md5) may come from the stored files themselves;
    otherwise they are computed from the lines."""
    headers = header_check(lines, names).select("path", "header_ok", "mismatched")
    bad = data.groupBy("path").agg(
        F.count_if(~F.col("valid")).alias("n_bad"),
        F.min_by(F.when(~F.col("valid"), F.format_string("line %d: %s", "line_no", "reason")),
                 F.when(~F.col("valid"), F.col("line_no"))).alias("first_bad"))
    hashes = file_hashes(lines) if hashes is None else hashes
    report = (hashes.join(headers, "path", "left").join(bad, "path", "left")
              .withColumn("header_ok", F.coalesce("header_ok", F.lit(False)))
              .withColumn("n_bad", F.coalesce("n_bad", F.lit(0))))
    reason = (F.when(~F.col("header_ok"),
                     F.format_string("header differs from the catalog at positions %s",
                                     F.array_join(F.col("mismatched").cast("array<string>"), ",")))
               .when(F.col("n_bad") > 0, F.col("first_bad")))
    return report.withColumn("reason", reason).drop("first_bad", "mismatched")


def _one_path_per_content(files: DataFrame) -> DataFrame:
    """Among files with equal bytes keep the first path (byte order)."""
    return files.groupBy("md5").agg(F.min("path").alias("path"))


def _prepared(rows: DataFrame, n_features: int) -> DataFrame:
    return rows.select(
        F.concat_ws("_", "md5", F.col("row").cast("string")).alias("_id"),
        file_name("path").alias("file"),
        "row",
        label_value(F.col("cells"), n_features).alias("activity"),
        feature_values(F.col("cells"), n_features).alias("features"))


def lines_report(lines: DataFrame, catalog: list[CatalogEntry],
                 hashes: DataFrame | None = None) -> DataFrame:
    """The per-file report of :func:`file_report`, checkpointed (one row per
    file) so the hashing pass runs once however often the report is used."""
    catalog_struct(catalog)
    features, _ = split_catalog(catalog)
    ensure_checkpoint_dir(lines.sparkSession)
    return file_report(lines, _checked(_data_lines(lines), len(features)), [e.name for e in catalog],
                       hashes).checkpoint()


def import_files(lines: DataFrame, catalog: list[CatalogEntry],
                 skip_md5: DataFrame | None = None,
                 hashes: DataFrame | None = None) -> ImportResult:
    """Strict import: valid files only, each content hash once.

    ``skip_md5`` (a one-column ``md5`` table) lists content already imported;
    such files add nothing. ``hashes`` may hold the hashes of exactly these
    files, if they are known already.
    """
    catalog_struct(catalog)
    features, _ = split_catalog(catalog)
    n_features = len(features)
    report = lines_report(lines, catalog, hashes)
    ok = report.where(F.col("header_ok") & (F.col("n_bad") == 0))
    chosen = _one_path_per_content(ok)
    if skip_md5 is not None:
        chosen = chosen.join(skip_md5, "md5", "left_anti")
    files = (report.join(chosen.withColumn("chosen", F.lit(True)), ["path", "md5"], "left")
             .withColumn("status", F.when(F.col("reason").isNotNull(), F.lit("rejected"))
                         .when(F.col("chosen"), F.lit("imported"))
                         .otherwise(F.lit("duplicate")))
             .drop("chosen"))
    # Lines are split after the joins, so that these never move split cells.
    numbered = with_row_ordinals(_data_lines(lines), files=chosen).withColumn("cells", split_cells("body"))
    return ImportResult(_prepared(numbered, n_features), files)


def import_lines(lines: DataFrame, catalog: list[CatalogEntry]) -> ImportResult:
    """Permissive import: every valid line of a header-ok file becomes a row;
    invalid lines (and every line of a file whose header differs) go to the
    quarantine ``(path, line_no, reason, text)``. Rows keep their positions
    among all of the file's non-blank data lines."""
    catalog_struct(catalog)
    names = [e.name for e in catalog]
    features, _ = split_catalog(catalog)
    n_features = len(features)
    data = _data_lines(lines)
    report = file_report(lines, _checked(data, n_features), names).checkpoint()
    chosen = _one_path_per_content(report).join(report.select("path", "header_ok"), "path")
    good_files = chosen.where("header_ok").select("path", "md5")
    numbered = _checked(with_row_ordinals(data, files=good_files), n_features)
    rows = _prepared(numbered.where("valid"), n_features)
    bad_lines = numbered.where(~F.col("valid")).select("path", "line_no", "reason", "text")
    bad_header_lines = (prepared_lines(lines).where(~F.col("blank"))
                        .join(chosen.where(~F.col("header_ok")).select("path"), "path")
                        .select("path", "line_no",
                                F.lit("header differs from the catalog").alias("reason"), "text"))
    status = (F.when(~F.col("header_ok"), "rejected").when(F.col("chosen"), "imported").otherwise("duplicate"))
    files = (report.join(chosen.select("path", F.lit(True).alias("chosen")), "path", "left")
             .withColumn("status", status).drop("chosen"))
    return ImportResult(rows, files, bad_lines.unionByName(bad_header_lines))
