"""CSV lines: hashing, numbering, validation and import on small handmade files."""

import hashlib

from pyspark.sql import functions as F

import numpy as np
import pytest

from motionml.operators.importer import import_files, import_lines
from motionml.sources import csvfiles
from motionml.sources.catalog import CatalogEntry, CatalogError, catalog_struct

NAMES = ["f1", "f2", "f3", "activity"]
CATALOG = [CatalogEntry(i + 1, n, "integer" if n == "activity" else "float") for i, n in enumerate(NAMES)]
HEADER = ",".join(NAMES)


def lines_frame(spark, files):
    """files: {path: [text, ...]} -> csv_lines rows (line_no from 1)."""
    rows = [(path, i + 1, text) for path, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "path string, line_no bigint, text string") \
                .withColumn("modified", F.current_timestamp())


def file_bytes(texts):
    return "".join(t + "\n" for t in texts).encode("utf-8")


# Made-up files for the tests: a BOM header, CRLF copies under two names, a
# non-numeric cell, a short line, NaN, swapped header names and a non-ASCII name.
FILES = {
    "drops/a.csv": ["\ufeff" + HEADER, "0.1,0.2,0.3,1", "", "1e-2,-2.5E3,.5,", "0.4,0.5,0.6,2"],
    "drops/b (1).csv": [HEADER + "\r", "0.1,0.2,0.3,3\r", "\r"],
    "drops/b.csv": [HEADER + "\r", "0.1,0.2,0.3,3\r", "\r"],
    "drops/bad cell.csv": [HEADER, "0.1,n/a,0.3,1", "0.1,0.2,0.3,1"],
    "drops/short.csv": [HEADER, "0.1,0.2,1"],
    "drops/nan.csv": [HEADER, "NaN,0.2,0.3,1"],
    "drops/swapped.csv": ["f2,f1,f3,activity", "0.1,0.2,0.3,1"],
    "drops/überprüfung séance.csv": [HEADER, "0.7,0.8,0.9,4"],
}


def test_md5_and_size_match_hashlib(spark):
    got = {r["path"]: (r["n_bytes"], r["md5"]) for r in csvfiles.file_hashes(lines_frame(spark, FILES)).collect()}
    for path, texts in FILES.items():
        data = file_bytes(texts)
        assert got[path] == (len(data), hashlib.md5(data).hexdigest())


def test_row_ordinals_ignore_blank_lines_and_block_size(spark):
    data = csvfiles.prepared_lines(lines_frame(spark, FILES)).where("is_data").select("path", "line_no")
    expected = None
    for block in (1, 2, 3, 1 << 14):
        got = sorted(tuple(r) for r in csvfiles.with_row_ordinals(data.repartition(3), block).collect())
        expected = expected or got
        assert got == expected
    rows = {(p, n): r for p, n, r in expected}
    assert rows[("drops/a.csv", 2)] == 0
    assert rows[("drops/a.csv", 4)] == 1
    assert rows[("drops/a.csv", 5)] == 2
    assert ("drops/a.csv", 3) not in rows


def test_row_ordinals_with_gaps_between_line_numbers(spark):
    # Every third number and a long stretch are missing; files differ in where they start.
    numbers = {"a.csv": [n for n in range(2, 400) if n % 3 and not 100 < n < 250], "b.csv": [7], "c.csv": [2, 3, 4, 90]}
    data = spark.createDataFrame([(p, n, f"{p} {n}") for p, ns in numbers.items() for n in ns],
                                 "path string, line_no bigint, text string").repartition(5)
    expected = {(p, n, f"{p} {n}", row) for p, ns in numbers.items() for row, n in enumerate(ns)}
    assert {tuple(r) for r in csvfiles.with_row_ordinals(data, 16).collect()} == expected
    files = spark.createDataFrame([("a.csv", "x"), ("c.csv", "y")], "path string, md5 string")
    got = csvfiles.with_row_ordinals(data, 16, files)
    assert got.columns == ["path", "line_no", "text", "md5", "row"]
    assert {(r.path, r.line_no, r.text, r.row) for r in got.collect()} == {e for e in expected if e[0] != "b.csv"}


def test_split_cells_respects_quotes(spark):
    df = spark.createDataFrame([('a,"b,c",,"d""e"',)], "body string")
    assert df.select(csvfiles.split_cells("body")).first()[0] == ["a", "b,c", "", 'd"e']


def test_strict_import_rejects_bad_files_and_dedupes_content(spark):
    result = import_files(lines_frame(spark, FILES), CATALOG)
    status = {r["path"]: r["status"] for r in result.files.collect()}
    assert status["drops/a.csv"] == "imported"
    assert status["drops/bad cell.csv"] == "rejected"
    assert status["drops/short.csv"] == "rejected"
    assert status["drops/nan.csv"] == "rejected"
    assert status["drops/swapped.csv"] == "rejected"
    assert sorted([status["drops/b.csv"], status["drops/b (1).csv"]]) == ["duplicate", "imported"]
    rows = {(r["file"], r["row"]): r for r in result.rows.collect()}
    a_md5 = hashlib.md5(file_bytes(FILES["drops/a.csv"])).hexdigest()
    assert rows[("a.csv", 1)]["_id"] == f"{a_md5}_1"
    assert rows[("a.csv", 1)]["activity"] is None
    assert rows[("a.csv", 1)]["features"] == [float(np.float32(v)) for v in (1e-2, -2.5e3, 0.5)]
    assert rows[("a.csv", 2)]["activity"] == 2
    assert ("überprüfung séance.csv", 0) in rows
    assert len(rows) == 3 + 1 + 1


def test_permissive_import_quarantines_lines(spark):
    result = import_lines(lines_frame(spark, FILES), CATALOG)
    rows = {(r["file"], r["row"]) for r in result.rows.collect()}
    assert ("bad cell.csv", 1) in rows and ("bad cell.csv", 0) not in rows
    bad = {(r["path"], r["line_no"]) for r in result.quarantine.collect()}
    assert ("drops/bad cell.csv", 2) in bad
    assert ("drops/swapped.csv", 1) in bad and ("drops/swapped.csv", 2) in bad
    assert ("drops/short.csv", 2) in bad


def test_unknown_catalog_type_is_an_error():
    with pytest.raises(CatalogError, match="double precision"):
        catalog_struct([CatalogEntry(1, "x", "double precision")])


def test_header_check_positions(spark):
    out = {r["path"]: r for r in csvfiles.header_check(lines_frame(spark, FILES), NAMES).collect()}
    assert out["drops/a.csv"]["has_bom"] and out["drops/a.csv"]["header_ok"]
    assert out["drops/b.csv"]["crlf"] and out["drops/b.csv"]["header_ok"]
    assert out["drops/swapped.csv"]["mismatched"] == [1, 2]


def test_split_cells_agrees_with_python_csv(spark):
    import csv
    import io
    import random

    rng = random.Random(17)
    alphabet = ['a', 'b', '1', '.', '-', ' ', ',', '"', 'é']
    lines, expected = [], []
    for _ in range(300):
        cells = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6)))
                 for _ in range(rng.randint(1, 6))]
        if cells == [""]:
            continue
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(cells)
        lines.append((len(lines), buffer.getvalue()))
        expected.append(cells)
    df = spark.createDataFrame(lines, "k int, body string")
    got = {r["k"]: r["cells"] for r in df.select("k", csvfiles.split_cells("body").alias("cells")).collect()}
    for k, cells in enumerate(expected):
        assert got[k] == cells, (lines[k][1], got[k], cells)


def test_large_file_spans_blocks_and_keeps_positions(spark):
    # Made-up files: one large file of 40,000 data lines (three line blocks) and a small one.
    big = [HEADER] + [f"{i % 7}.5,{i % 11},-{i % 5}e-1,{1 + i % 6}" for i in range(40000)]
    small = [HEADER, "0.1,0.2,0.3,1"]
    lines = lines_frame(spark, {"drops/big.csv": big, "drops/small.csv": small}).repartition(7)
    result = import_files(lines, CATALOG)
    got = result.rows.where(F.col("file") == "big.csv").select("row", "_id", "activity").collect()
    digest = hashlib.md5(file_bytes(big)).hexdigest()
    assert len(got) == 40000
    assert {r["row"] for r in got} == set(range(40000))
    assert all(r["_id"] == f"{digest}_{r['row']}" and r["activity"] == 1 + r["row"] % 6 for r in got)


def test_only_decimal_numbers_are_typed(spark):
    cells = ["0.5f", "1d", "0x1p3", "NaN", "-1.5e2", ".5", " 1", '"2"', "n/a", ""]
    lines = spark.createDataFrame([("a.csv", 2, ",".join(cells) + ",4"), ("a.csv", 3, "1," * 10 + "5")],
                                  "path string, line_no bigint, text string")
    odd, plain = csvfiles.scan_typed(lines, 10).orderBy("line_no").collect()
    assert repr(odd["features"]) == repr([None, None, None, float("nan"), -150.0, 0.5, None, 2.0, None, None])
    assert plain["features"] == [1.0] * 10 and (odd["activity"], plain["activity"]) == (4, 5)


def test_types_fit_every_cell_of_a_position(spark):
    # Made-up files with 65 columns, so that kinds take more than one long.
    kinds = {"1": "int", "-7": "int", "": "int", "3000000000": "double", ".5e1": "double", "NaN": "double", "x": "string"}
    files = {"b.csv": ["h0"] + ["1"], "a.csv": [",".join(f"c{i}" for i in range(65))], "c.csv": ["h0,h1", "", "2,2\r"]}
    texts = list(kinds)
    files["a.csv"] += [",".join(texts[(i + k) % 7 if i % 3 else i % 7] for i in range(65 - k)) for k in range(3)]
    found = csvfiles.infer_types(lines_frame(spark, files), 65).orderBy("position").collect()
    rank = ["int", "double", "string"]
    columns = [[line.rstrip("\r").split(",")[i] for lines in files.values() for line in lines[1:]
                if i < len(line.rstrip("\r").split(","))] for i in range(65)]
    assert [(r.position, r.name) for r in found] == [(i + 1, f"c{i}") for i in range(65)]
    assert [r.type for r in found] == [max((kinds.get(c, "int") for c in column), key=rank.index) for column in columns]
    assert {r.type for r in csvfiles.infer_types(lines_frame(spark, {"a.csv": ["x,y"]}), 2).collect()} == {"int"}
