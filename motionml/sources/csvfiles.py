"""Raw CSV files held as lines: ``(path, line_no, text[, modified])``.

A file's bytes are its lines in ``line_no`` order, each followed by ``\\n``; line
1 is the header. A trailing ``\\r`` belongs to the line break (CRLF files) and a
leading byte-order mark on line 1 is not part of the header names.

Everything here is a DataFrame program that scales with the number of lines:

* parsing and validation are narrow projections (one line at a time);
* per-file facts (header check, validity, size) are partial aggregations, so a
  huge file never sits in one task;
* the position of a line among its file's data lines comes from a small table of
  bitmaps of line numbers, one row per block of a file, so the lines
  themselves are not shuffled for it and a huge file never sits in one task;
* the MD5 of a file's bytes is the only inherently sequential step: lines are
  hash-partitioned by path, sorted, and streamed through an incremental MD5 in
  an Arrow iterator, holding one batch at a time, never a whole file.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionml.functions.columns import literal_array
from motionml.session import ship_package

BOM = "\ufeff"
# A plain or exponent-form decimal number (no NaN, no infinity, no thousands separators).
NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_RE = r"^[+-]?[0-9]+$"
# One cell after its comma; commas inside double quotes belong to it.
QUOTED_CELL_RE = r',((?:"[^"]*+(?:"|$)|[^",]++)*+)'
# Anything that a plain number cell doesn't hold.
UNUSUAL_RE = r"[^0-9eE+\-.,]"
# Two bits for each cell, and a sign that stays free.
CELLS_PER_LONG = 31
# Line numbers in one bitmap; Spark's bitmaps hold no more.
BLOCK_LINES = 1 << 15


def prepared_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``body`` (the text without line break or header BOM),
    ``is_header``, ``blank`` and ``is_data`` (non-blank, not the header)."""
    no_cr = F.regexp_replace(F.col("text"), "\r$", "")
    is_header = F.col("line_no") == 1
    body = F.when(is_header, F.regexp_replace(no_cr, f"^{BOM}", "")).otherwise(no_cr)
    return (lines.withColumn("body", body)
                 .withColumn("is_header", is_header)
                 .withColumn("blank", F.col("body").rlike(r"^\s*$"))
                 .withColumn("is_data", ~F.col("is_header") & ~F.col("blank")))


def file_name(path: str | Column = "path") -> Column:
    """The last segment of a path, exactly as written."""
    path = F.col(path) if isinstance(path, str) else path
    return F.substring_index(path, "/", -1)


def split_cells(body: str | Column = "body") -> Column:
    """array<string>: the line split at commas outside double quotes; a quoted
    cell loses its quotes (a doubled quote inside stands for one quote).
    Lines without quotes take the plain split, with no per-cell function."""
    body = F.col(body) if isinstance(body, str) else body
    return F.when(F.instr(body, '"') > 0, F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(QUOTED_CELL_RE), 1), _unquote)) \
            .otherwise(F.split(body, ",", -1))


def _unquote(c: Column) -> Column:
    quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    stripped = F.regexp_extract(c, r'^"(.*)"$', 1)
    return F.when(quoted, F.regexp_replace(stripped, '""', '"')).otherwise(c)


def fixed_width(cells: Column, width: int) -> Column:
    """Exactly ``width`` entries: missing ones null, extra ones dropped."""
    padding = F.array_repeat(F.lit(None).cast("string"), width)
    return F.slice(F.concat(cells, padding), 1, width)


# A number cell between separators, for counting valid cells in one regex pass.
NUMBER_CELL_RE = r"(?:^|,)[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?(?=,|$)"


def valid_line(cells: Column, n_features: int, body: Column | None = None) -> tuple[Column, Column]:
    """(valid, reason) for a data line of ``n_features`` numbers and a label.

    With ``body`` (the line text), a line without quotes is checked by counting
    number cells among its first ``n_features`` cells in one regex pass; the
    per-cell check, which also names the first bad cell, runs only for lines
    with quotes and to explain a failure.
    """
    width = n_features + 1
    count_ok = F.size(cells) == width
    numbers = F.slice(cells, 1, n_features)
    flags = F.transform(numbers, lambda c: F.coalesce(c.rlike(NUMBER_RE), F.lit(False)))
    first_bad = F.array_position(flags, False)
    label = F.try_element_at(cells, F.lit(width))
    label_ok = (label == "") | (label.rlike(WHOLE_RE) & label.try_cast("int").isNotNull())
    reason = (F.when(~count_ok, F.format_string(f"expected {width} cells, found %d", F.size(cells)))
               .when(first_bad > 0,
                     F.format_string("cell %d is not a number: %s", first_bad,
                                     F.element_at(numbers, first_bad.cast("int"))))
               .when(~label_ok, F.format_string("label is not a whole number: %s", label)))
    if body is None:
        return reason.isNull(), reason
    leading = F.substring_index(body, ",", n_features)
    plain_numbers_ok = F.regexp_count(leading, F.lit(NUMBER_CELL_RE)) == n_features
    fast_ok = (F.instr(body, '"') == 0) & count_ok & plain_numbers_ok & label_ok
    valid = F.coalesce(fast_ok, F.lit(False)) | reason.isNull()
    return valid, F.when(F.coalesce(fast_ok, F.lit(False)), F.lit(None).cast("string")).otherwise(reason)


def feature_values(cells: Column, n_features: int) -> Column:
    """array<double>: the first ``n_features`` cells read as 32-bit floats, widened.
    Meant for validated lines: one array cast, no per-cell function. Cells that are no
    numbers are null rather than an error, as a filter on the features may run before validation."""
    return F.slice(cells, 1, n_features).try_cast("array<float>").cast("array<double>")


def label_value(cells: Column, n_features: int) -> Column:
    """The label cell as an int; empty or unparsable gives null."""
    return F.nullif(F.try_element_at(cells, F.lit(n_features + 1)), F.lit("")).try_cast("int")


# ---------------------------------------------------------------- file facts

def _md5_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incremental MD5 and byte count per path over rows sorted by (path, line_no).

    A batch's lines lie one after the other in memory, so each file takes one update for each batch.
    """
    done, current, digest, size = [], None, None, 0
    nothing, newline = (pa.scalar(b, pa.large_binary()) for b in (b"", b"\n"))
    for batch in batches:
        lines = pc.binary_join_element_wise(batch.column(1).cast(pa.large_binary()), nothing, newline)
        offsets = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset:]
        data, start = memoryview(lines.buffers()[2] or b""), 0
        files = pc.run_end_encode(batch.column(0))
        for path, end in zip(files.values.to_pylist(), files.run_ends.to_pylist()):
            if path != current:
                if digest:
                    done.append((current, size, digest.hexdigest()))
                current, digest, size = path, hashlib.md5(), 0
            digest.update(data[offsets[start]:offsets[end]])
            size, start = size + int(offsets[end] - offsets[start]), end
    if digest:
        done.append((current, size, digest.hexdigest()))
    columns = zip(*done) if done else [[]] * 3
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string()))],
                                     names=["path", "n_bytes", "md5"])


def file_hashes(lines: DataFrame) -> DataFrame:
    """(path, n_bytes, md5): lower-case hex MD5 of each file's bytes.

    MD5 cannot be split, so all lines of a file meet in one task; they arrive
    sorted and are hashed as a stream, one Arrow batch at a time.
    """
    ship_package(lines.sparkSession)
    ordered = (lines.select("path", "line_no", "text")
                    .repartition("path")
                    .sortWithinPartitions("path", "line_no"))
    return ordered.select("path", "text").mapInArrow(_md5_stream, "path string, n_bytes bigint, md5 string")


def with_row_ordinals(data_lines: DataFrame, block_lines: int = BLOCK_LINES,
                      files: DataFrame | None = None) -> DataFrame:
    """Add ``row``: the 0-based position of each line among its file's lines in
    ``data_lines`` (ordered by ``line_no``, which is unique in a file).

    Only line numbers are shuffled, not lines, as bitmaps: a bit for each of the
    ``block_lines`` numbers of a block. A line's position is the number of lines in the
    blocks and bits before its own. ``files`` (one row per ``path``) keeps its files only
    and adds its columns, in the same join.
    """
    block = F.floor(F.col("line_no") / F.lit(block_lines)).alias("_block")
    place = F.pmod(F.col("line_no"), F.lit(block_lines))
    blocks = (data_lines.select("path", block, place.alias("_place")).groupBy("path", "_block")
              .agg(F.bitmap_construct_agg("_place").alias("_lines")))
    earlier = Window.partitionBy("path").orderBy("_block") \
                    .rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum(F.bitmap_count("_lines")).over(earlier), F.lit(0)))
    added = []
    if files is not None:
        blocks, added = blocks.join(files, "path"), [c for c in files.columns if c != "path"]
    row = F.expr("""_offset + bitmap_count(substring(_lines, 1, cast(_place div 8 AS int)))
        + bit_count(cast(conv(hex(substring(_lines, cast(_place div 8 AS int) + 1, 1)), 16, 10) AS int)
                    & (shiftleft(1, cast(_place % 8 AS int)) - 1))""")
    return (data_lines.select("*", block, place.alias("_place")).join(blocks, ["path", "_block"])
            .select(*data_lines.columns, *added, row.cast("bigint").alias("row")))


def header_check(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """(path, has_bom, crlf, header_ok, mismatched) for line 1 of every file.

    The header loses its BOM and trailing carriage return, splits at commas and
    compares exactly with ``names``; ``mismatched`` holds the 1-based positions
    that differ or exist on one side only.
    """
    header = lines.where(F.col("line_no") == 1)
    text = F.col("text")
    clean = F.regexp_replace(F.regexp_replace(text, "\r$", ""), f"^{BOM}", "")
    expected = literal_array(names)
    split = header.select("path", text.startswith(BOM).alias("has_bom"),
                          text.endswith("\r").alias("crlf"), F.split(clean, ",", -1).alias("got"))
    width = F.greatest(F.size("got"), F.lit(len(names)))
    same = F.zip_with(_padded(F.col("got"), width),
                      _padded(expected, width), lambda a, b: a.eqNullSafe(b))
    mismatched = F.filter(F.transform(same, lambda eq, i: F.when(~eq, i + 1)), lambda p: p.isNotNull())
    return split.select("path", "has_bom", "crlf",
                        (F.size(mismatched) == 0).alias("header_ok"),
                        mismatched.cast("array<int>").alias("mismatched"))


def _padded(cells: Column, width: Column) -> Column:
    return F.slice(F.concat(cells, F.array_repeat(F.lit(None).cast("string"), width)), 1, width)


# ---------------------------------------------------------------- scans

def scan_strings(lines: DataFrame, width: int) -> DataFrame:
    """(path, line_no, cells): every data line as ``width`` string cells.
    Empty cells and the missing cells of short lines are null."""
    prepared = prepared_lines(lines).where("is_data")
    cells = fixed_width(split_cells("body"), width)
    return prepared.select("path", "line_no",
                           F.transform(cells, lambda c: F.nullif(c, F.lit(""))).alias("cells"))


def scan_typed(lines: DataFrame, n_features: int) -> DataFrame:
    """(path, line_no, features array<float>, activity int), cells bound by position.
    A cell that is no decimal number is null; the text NaN reads as NaN."""
    prepared = prepared_lines(lines).where("is_data")
    cells = fixed_width(split_cells("body"), n_features + 1)
    # Casts also take spellings like 1d or 0x1p3; lines that may hold some are looked at cell by cell.
    plain = F.transform(cells, lambda c: F.when(c.rlike(NUMBER_RE) | (c == "NaN"), c))
    return prepared.select("path", "line_no", F.when(F.col("body").rlike(UNUSUAL_RE), plain).otherwise(cells)
                           .alias("cells")).select(
        "path", "line_no",
        F.slice(F.col("cells").try_cast("array<float>"), 1, n_features).alias("features"),
        F.element_at("cells", n_features + 1).try_cast("int").alias("activity"))


def infer_types(lines: DataFrame, width: int) -> DataFrame:
    """(position, name, type) per column position 1..width over all data lines.

    'int' when every non-empty cell is a whole number within 32 bits, else
    'double' when every such cell is a plain or exponent-form number or NaN,
    else 'string'. Names come from the widest header, of several the first by path.
    """
    def kind(cell: Column) -> Column:
        whole = cell.rlike(WHOLE_RE) & cell.try_cast("int").isNotNull()
        return F.when((cell == "") | whole, "3").when(cell.rlike(NUMBER_RE) | (cell == "NaN"), "2").otherwise("0")

    # Each line packs its cells' kinds into a few longs, two bits a cell (can be a number, can be
    # an int). These are merged by AND, so a line never becomes a row for each cell.
    firsts = range(1, width + 1, CELLS_PER_LONG)
    kinds = F.array_join(F.transform(F.slice(split_cells("body"), 1, width), kind), "")
    header = F.when(F.col("is_header"), F.split("body", ",", -1))
    prepared = prepared_lines(lines).select(
        F.when(F.col("is_data"), F.rpad(kinds, CELLS_PER_LONG * len(firsts), "3")).alias("kinds"),
        header.alias("header"), F.struct(-F.least(F.size(header), F.lit(width)), "path").alias("widest_first"))
    merged = prepared.agg(
        F.min_by("header", F.when(F.col("header").isNotNull(), F.col("widest_first"))).alias("header"),
        *[F.bit_and(F.conv(F.substring("kinds", first, CELLS_PER_LONG), 4, 10).cast("bigint")).alias(f"from_{first}")
          for first in firsts])
    digits = F.concat(*[F.lpad(F.conv(F.col(f"from_{first}").cast("string"), 10, 4), CELLS_PER_LONG, "0")
                        for first in firsts])
    kind_at = F.substring("digits", F.col("position"), F.lit(1))
    return (merged.select("header", digits.alias("digits"), F.explode(F.sequence(F.lit(1), F.lit(width))).alias("position"))
            .select("position", F.get("header", F.col("position") - 1).alias("name"),
                    F.when(kind_at == "2", "double").when(kind_at == "0", "string").otherwise("int").alias("type")))


# ---------------------------------------------------------------- raw files

def _bom_flags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whether each file (by URI) starts with a UTF-8 byte-order mark; reads 3 bytes."""
    from pyarrow import fs as pafs
    for batch in batches:
        flags = []
        for uri in batch["uri"]:
            filesystem, location = pafs.FileSystem.from_uri(uri)
            with filesystem.open_input_stream(location) as stream:
                flags.append(stream.read(3) == b"\xef\xbb\xbf")
        yield pd.DataFrame({"uri": batch["uri"], "has_bom": flags})


def raw_text_lines(reader_output: DataFrame) -> DataFrame:
    """The columns a text-source scan must carry for :func:`number_lines`:
    file URI, modification time, split start and the line text."""
    return reader_output.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("value").alias("text"))


def number_lines(raw: DataFrame) -> DataFrame:
    """``(path, modified, line_no, text)`` from a text scan of whole files.

    Every file split is read in order by one task, so within a
    ``(file, split start)`` group generated ids are consecutive; a running sum
    over the splits of a file (ordered by their start) turns them into 1-based
    line numbers. Ids are generated directly on the scan, before any filter or
    shuffle, so both uses of it see the same splits. The line reader drops a
    byte-order mark at the start of a file, so each file's first three bytes
    are checked on an executor and the mark is put back on line 1.
    """
    ship_package(raw.sparkSession)
    raw = raw.withColumn("_id", F.monotonically_increasing_id())
    splits = raw.groupBy("uri", "_split").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("uri").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("uri", "_split", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    boms = splits.select("uri").distinct().mapInPandas(_bom_flags, "uri string, has_bom boolean")
    numbered = (raw.join(offsets, ["uri", "_split"]).join(boms, "uri")
                .withColumn("line_no", F.col("_id") - F.col("_first") + F.col("_before") + 1))
    text = F.when((F.col("line_no") == 1) & F.col("has_bom"), F.concat(F.lit(BOM), "text")) \
            .otherwise(F.col("text"))
    return numbered.select(_decoded_path(F.col("uri")).alias("path"), "modified", "line_no",
                           text.alias("text"))


def _hash_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """MD5 and size of each file (by URI), read in 8 MiB chunks on the executor."""
    from pyarrow import fs as pafs
    for batch in batches:
        sizes, digests = [], []
        for uri in batch["uri"]:
            filesystem, location = pafs.FileSystem.from_uri(uri)
            digest, size = hashlib.md5(), 0
            with filesystem.open_input_stream(location) as stream:
                while chunk := stream.read(8 << 20):
                    digest.update(chunk)
                    size += len(chunk)
            sizes.append(size)
            digests.append(digest.hexdigest())
        yield pd.DataFrame({"uri": batch["uri"], "n_bytes": sizes, "md5": digests})


def _decoded_path(uri: Column) -> Column:
    # The metadata path is a URI; '+' is literal there, so protect it from url_decode.
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def raw_file_hashes(spark, paths, recursive: bool = True) -> DataFrame:
    """(path, n_bytes, md5) of raw files, hashed from their bytes where they are
    stored: one small row per file is spread over tasks and each task streams
    its files, so no file content is shuffled."""
    ship_package(spark)
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    # Only file metadata is selected, so the binary source never loads contents.
    listed = reader.load(paths).select(F.col("_metadata.file_path").alias("uri")).repartition("uri")
    hashed = listed.mapInPandas(_hash_files, "uri string, n_bytes bigint, md5 string")
    return hashed.select(_decoded_path(F.col("uri")).alias("path"), "n_bytes", "md5")


def read_csv_lines(spark, paths, recursive: bool = True) -> DataFrame:
    """Raw CSV files as lines ``(path, modified, line_no, text)``.

    Files are read with the text source split at ``\n`` only, so a CRLF line
    keeps its ``\r`` and the lines are the file's bytes; see :func:`number_lines`.
    """
    reader = spark.read.format("text").option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return number_lines(raw_text_lines(reader.load(paths)))


def stream_csv_files(spark, folder: str, max_files: int | None = None) -> DataFrame:
    """A stream of raw text lines of CSV files landing in ``folder`` (any depth);
    each micro-batch holds whole files. Number them with :func:`number_lines`
    inside ``foreachBatch``."""
    reader = (spark.readStream.format("text").option("lineSep", "\n")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return raw_text_lines(reader.load(folder))
