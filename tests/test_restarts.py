"""Restartable imports and streams: stopping and resuming gives the one-shot result."""

import os

import pytest
from pyspark.sql import functions as F

from motionml.operators.importer import import_files
from motionml.plans.importing import LEDGER, PREPARED, import_in_batches
from motionml.plans.storage import upsert
from motionml.session import fresh_dir
from motionml.sources.catalog import catalog_entries
from motionml.sources.folder import read_table
from motionml.sources.store import TableStore
from motionml.streaming import jobs

PREPARED_KEYS = ["_id", "row", "activity", "features"]


def content(df, columns=PREPARED_KEYS):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    lines = read_table(spark, sf001, "csv_lines")
    catalog = catalog_entries(read_table(spark, sf001, "attribute_catalog"))
    expected = content(import_files(lines, catalog).rows)
    return lines, catalog, expected


def test_batch_import_resumes(spark, inputs):
    lines, catalog, expected = inputs
    store = TableStore(spark, fresh_dir(spark, "restart"))
    assert import_in_batches(store, lines, catalog, max_batches=1) == 1
    first = store.read(PREPARED).count()
    store._write_part(PREPARED, store.read(PREPARED).limit(3))
    assert store.read(PREPARED).count() == first
    import_in_batches(store, lines, catalog, max_batches=2)
    import_in_batches(store, lines, catalog)
    assert content(store.read(PREPARED)) == expected
    version = store.latest(PREPARED).version
    assert import_in_batches(store, lines, catalog) == 0
    assert store.latest(PREPARED).version == version
    ledger = store.read_sidecar(PREPARED, LEDGER)
    assert ledger.select("path").distinct().count() == lines.select("path").distinct().count()


def _drop_files(spark, df, folder, groups):
    """Write ``df`` split by ``groups`` (a column) as separate files into ``folder``."""
    keys = sorted(r[0] for r in df.select(groups).distinct().collect())
    for i, key in enumerate(keys):
        df.where(F.col(groups) == key).drop(groups).coalesce(1).write.parquet(f"{folder}/batch-{i:04d}")
    return len(keys)


def _stream(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_import_stream_restarts(spark, inputs, tmp_path):
    lines, catalog, expected = inputs
    landing = str(tmp_path / "landing")
    staged = str(tmp_path / "staged")
    n = _drop_files(spark, lines.withColumn("g", F.col("path")), staged, "g")
    store = TableStore(spark, fresh_dir(spark, "stream"))
    checkpoint = fresh_dir(spark, "stream-checkpoint")
    batches = sorted(os.listdir(staged))
    for cut in (n // 3, n):
        for name in batches[:cut]:
            target = f"{landing}/{name}"
            if not os.path.exists(target):
                spark.read.parquet(f"{staged}/{name}").write.parquet(target)
        stream = _stream(spark, landing, lines.schema)
        jobs.start_import(stream, catalog, store, checkpoint).awaitTermination()
    assert content(store.read(PREPARED)) == expected


def test_result_merge_and_evaluation_streams_restart(spark, sf001, tmp_path):
    base = read_table(spark, sf001, "scored_rows")
    updates = read_table(spark, sf001, "score_updates")
    landing = str(tmp_path / "updates")
    groups = updates.withColumn("g", F.abs(F.hash("_id", "scored_at")) % 4)
    store = TableStore(spark, fresh_dir(spark, "merge"))
    checkpoint = fresh_dir(spark, "merge-checkpoint")
    for g in range(4):
        groups.where(F.col("g") == g).drop("g").write.parquet(f"{landing}/part-{g}")
        jobs.start_result_merge(_stream(spark, landing, updates.schema), store,
                                checkpoint).awaitTermination()
    want = upsert(base, updates)
    got = jobs.merged_results(base, store)
    assert content(got, got.columns) == content(want, want.columns)

    figures = TableStore(spark, fresh_dir(spark, "figures"))
    fig_checkpoint = fresh_dir(spark, "figures-checkpoint")
    scored_landing = str(tmp_path / "scored")
    for g in range(3):
        base.where(F.abs(F.hash("_id")) % 3 == g).write.parquet(f"{scored_landing}/part-{g}")
        jobs.start_evaluation(_stream(spark, scored_landing, base.schema), figures,
                              fig_checkpoint).awaitTermination()
    final = figures.read("figures").first()
    labelled = base.where("activity IS NOT NULL")
    assert final["n_labelled"] == labelled.count()
    assert final["n_right"] == labelled.where("prediction = activity").count()


def test_compacting_the_update_log_keeps_the_merged_rows(spark, sf001, tmp_path):
    base = read_table(spark, sf001, "scored_rows")
    updates = read_table(spark, sf001, "score_updates")
    store = TableStore(spark, fresh_dir(spark, "compact"))
    store.overwrite("base", base)
    landing = str(tmp_path / "updates")
    updates.write.parquet(f"{landing}/part-0")
    checkpoint = fresh_dir(spark, "compact-checkpoint")
    jobs.start_result_merge(_stream(spark, landing, updates.schema), store, checkpoint).awaitTermination()
    before = jobs.merged_results(store.read("base"), store)
    want = content(before, before.columns)
    jobs.compact_results("base", store)
    assert store.read(jobs.UPDATES).count() == 0
    after = jobs.merged_results(store.read("base"), store)
    assert content(after, after.columns) == want


def test_updates_that_arrive_while_compacting_stay(spark, sf001, monkeypatch):
    base, updates = read_table(spark, sf001, "scored_rows"), read_table(spark, sf001, "score_updates")
    store = TableStore(spark, fresh_dir(spark, "compact"))
    store.overwrite("base", base)
    late = F.pmod(F.hash("_id"), F.lit(2)) == 0
    store.append(jobs.UPDATES, updates.where(~late))
    replace_parts = store.replace_parts

    def replace_slowly(*args):
        replace_parts(*args)
        store.append(jobs.UPDATES, updates.where(late))
    monkeypatch.setattr(store, "replace_parts", replace_slowly)
    jobs.compact_results("base", store)
    merged, want = jobs.merged_results(store.read("base"), store), upsert(base, updates)
    assert content(merged, merged.columns) == content(want, want.columns)


def test_a_second_stream_writes_to_the_same_table(spark, sf001, tmp_path):
    updates = read_table(spark, sf001, "score_updates")
    store = TableStore(spark, fresh_dir(spark, "two-streams"))
    updates.write.parquet(str(tmp_path / "updates"))
    for name in ("one", "two", "two"):
        jobs.start_result_merge(_stream(spark, str(tmp_path / "updates"), updates.schema), store,
                                f"{store.root}/checkpoint-{name}").awaitTermination()
    assert store.read(jobs.UPDATES).count() == 2 * updates.count()


# Made-up CSV files for a catalog of two features and a label.
SMALL_CATALOG = [("x", "float", ""), ("y", "float", ""), ("activity", "integer", "")]
FIRST, LATER = "2026-01-05 10:00:00", "2026-02-05 10:00:00"


def _small_catalog(spark):
    return catalog_entries(spark.createDataFrame(SMALL_CATALOG, "name string, type string, description string"))


def _file(spark, path, modified, *data, first_line=1):
    texts = ["x,y,activity", *data][first_line - 1:]
    return spark.createDataFrame([(path, modified, first_line + i, t) for i, t in enumerate(texts)],
                                 "path string, modified string, line_no bigint, text string"
                                 ).withColumn("modified", F.col("modified").cast("timestamp"))


def test_a_file_split_over_batches_is_imported_whole(spark, tmp_path):
    copy = _file(spark, "copy.csv", FIRST, "1,2,3")
    whole = _file(spark, "a.csv", FIRST, "1,2,3", "4,5,6", "7,8,1")
    store, catalog = TableStore(spark, fresh_dir(spark, "split-file")), _small_catalog(spark)
    for i, part in enumerate([whole.where("line_no < 3"), copy, whole.where("line_no >= 3")]):
        part.coalesce(1).write.parquet(str(tmp_path / f"drop/{i}"))
        jobs.start_import(_stream(spark, str(tmp_path / "drop"), whole.schema), catalog, store,
                          f"{store.root}/checkpoint").awaitTermination()
    got = store.read(PREPARED)
    assert content(got, got.columns) == content(import_files(whole.union(copy), catalog).rows, got.columns)


def test_a_corrected_file_is_imported_under_its_old_path(spark):
    store, catalog = TableStore(spark, fresh_dir(spark, "corrected")), _small_catalog(spark)
    other = _file(spark, "b.csv", FIRST, "1,1,1")
    assert import_in_batches(store, other.union(_file(spark, "a.csv", FIRST, "1,oops,3")), catalog) == 1
    assert store.read(PREPARED).count() == 1
    for data in (["1,2,3"], ["1,2,3", "4,5,6"]):
        lines = other.union(_file(spark, "a.csv", LATER, *data))
        assert import_in_batches(store, lines, catalog) == 1
        assert import_in_batches(store, lines, catalog) == 0
        got = store.read(PREPARED)
        assert content(got, got.columns) == content(import_files(lines, catalog).rows, got.columns)
