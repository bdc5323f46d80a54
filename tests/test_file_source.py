"""Raw CSV files read back as lines equal the lines they were written from."""

import hashlib
import os

from pyspark.sql import functions as F

from motionml.sources.csvfiles import file_hashes, read_csv_lines
from motionml.sources.folder import read_table


def write_files(lines, root):
    """Write every file of a csv_lines table to ``root`` as real bytes."""
    by_path = {}
    for r in lines.select("path", "line_no", "text").collect():
        by_path.setdefault(r["path"], []).append((r["line_no"], r["text"]))
    for path, items in by_path.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as out:
            for _, text in sorted(items):
                out.write(text.encode("utf-8") + b"\n")
    return by_path


def test_round_trip_of_lines_and_hashes(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "csv_lines")
    root = str(tmp_path / "drop")
    written = write_files(lines, root)
    # Small splits force several splits per file, so the numbering is exercised.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        back = read_csv_lines(spark, root)
        got = {(r["path"][len(root) + 1:] if r["path"].startswith(root) else r["path"].split(root + "/")[-1],
                r["line_no"], r["text"]) for r in back.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {(p, n, t) for p, items in written.items() for n, t in items}
    assert got == want
    hashes = {r["path"].split(root + "/")[-1]: r["md5"] for r in file_hashes(back).collect()}
    for path in written:
        with open(os.path.join(root, path), "rb") as f:
            assert hashes[path] == hashlib.md5(f.read()).hexdigest()


def test_import_from_raw_files_matches_import_from_lines(spark, sf001, tmp_path):
    from motionml.operators.importer import import_files
    from motionml.plans.importing import import_raw_files
    from motionml.session import fresh_dir
    from motionml.sources.catalog import catalog_entries

    lines = read_table(spark, sf001, "csv_lines")
    catalog = read_table(spark, sf001, "attribute_catalog")
    root = str(tmp_path / "drop")
    write_files(lines, root)
    got = import_raw_files(spark, root, catalog, fresh_dir(spark, "raw-import"))
    want = import_files(lines, catalog_entries(catalog)).rows
    cols = ["_id", "row", "activity", "features"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_drop_folder_stream_imports_files_as_they_land(spark, sf001, tmp_path):
    from motionml.operators.importer import import_files
    from motionml.plans.importing import PREPARED
    from motionml.session import fresh_dir
    from motionml.sources.catalog import catalog_entries
    from motionml.sources.csvfiles import stream_csv_files
    from motionml.sources.store import TableStore
    from motionml.streaming import jobs

    lines = read_table(spark, sf001, "csv_lines")
    catalog = catalog_entries(read_table(spark, sf001, "attribute_catalog"))
    staged = str(tmp_path / "staged")
    written = sorted(write_files(lines, staged))
    drop = tmp_path / "drop"
    store = TableStore(spark, fresh_dir(spark, "drop-stream"))
    checkpoint = fresh_dir(spark, "drop-stream-checkpoint")
    for wave in (written[: len(written) // 2], written[len(written) // 2:]):
        for path in wave:
            target = drop / path
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_bytes((tmp_path / "staged" / path).read_bytes())
        jobs.start_import(stream_csv_files(spark, str(drop), max_files=3), catalog, store, checkpoint,
                          raw_files=True).awaitTermination()
    cols = ["_id", "row", "activity", "features"]
    want = import_files(lines, catalog).rows.select(*cols).collect()
    got = store.read(PREPARED).select(*cols).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_hashes_of_stored_bytes(spark, sf001, tmp_path):
    from motionml.sources.csvfiles import raw_file_hashes

    lines = read_table(spark, sf001, "csv_lines")
    root = str(tmp_path / "drop")
    written = write_files(lines, root)
    (tmp_path / "drop" / "no final newline.csv").write_bytes(b"a,b\r\n1,2")
    got = {r["path"].split(root + "/")[-1]: (r["n_bytes"], r["md5"])
           for r in raw_file_hashes(spark, root).collect()}
    for path in list(written) + ["no final newline.csv"]:
        with open(os.path.join(root, path), "rb") as f:
            data = f.read()
        assert got[path] == (len(data), hashlib.md5(data).hexdigest())
