"""Versioned tables: overwrite, append, upsert, recorded schema, whole publishing."""

import datetime

import pytest
from pyspark.sql import functions as F

from motionml.plans.storage import latest_per_key, merge_into, upsert
from motionml.session import fresh_dir
from motionml.sources.store import MissingTableError, TableStore

SCHEMA = "_id string, v int, probs array<double>, at timestamp"
T0 = datetime.datetime(2026, 1, 5, 12, 0, 0, 123456)


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_overwrite_replaces_and_keeps_types(spark, fmt):
    store = TableStore(spark, fresh_dir(spark, "t"), fmt)
    store.overwrite("t", spark.range(3).withColumn("other", F.lit("x")))
    data = [("k1", 1, [0.1, None, 0.2], T0), ("k1", 1, [0.1, None, 0.2], T0), ("ü", None, None, None)]
    store.overwrite("t", rows(spark, data))
    back = store.read("t")
    assert back.schema == rows(spark, data).schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(data, key=repr)


def test_missing_schema_record_is_an_error(spark):
    root = fresh_dir(spark, "t")
    spark.range(2).write.parquet(f"{root}/lost/part-x")
    with pytest.raises(MissingTableError, match="lost"):
        TableStore(spark, root).read("lost")
    with pytest.raises(MissingTableError, match="nothing"):
        TableStore(spark, root).read("nothing")


def test_unfinished_write_stays_invisible(spark):
    store = TableStore(spark, fresh_dir(spark, "t"))
    store.overwrite("t", rows(spark, [("k1", 1, None, T0)]))
    store._write_part("t", rows(spark, [("k2", 2, None, T0)]))
    assert [r["_id"] for r in store.read("t").collect()] == ["k1"]


def test_append_keeps_stored_rows(spark):
    store = TableStore(spark, fresh_dir(spark, "t"))
    store.overwrite("t", rows(spark, [("k1", 1, None, T0), ("k2", 2, None, T0)]))
    store.append("t", rows(spark, [("k2", None, None, T0), ("k3", 3, None, T0)]))
    assert sorted(((r["_id"], r["v"]) for r in store.read("t").collect()), key=repr) == \
        sorted([("k1", 1), ("k2", 2), ("k2", None), ("k3", 3)], key=repr)


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    stored = rows(spark, [("k1", 1, None, T0), ("k2", 2, None, T0)])
    incoming = rows(spark, [("k2", None, None, T0), ("k3", 3, None, T0)])
    once = upsert(stored, incoming, order="at")
    twice = upsert(once, incoming, order="at")
    want = [("k1", 1), ("k2", None), ("k3", 3)]
    assert sorted(((r["_id"], r["v"]) for r in once.collect()), key=repr) == sorted(want, key=repr)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_latest_incoming_row_wins_and_ties_fail(spark):
    later = T0 + datetime.timedelta(seconds=1)
    incoming = rows(spark, [("k", 1, None, T0), ("k", 2, None, later), ("k", 2, None, later)])
    assert [r["v"] for r in latest_per_key(incoming, order="at").collect()] == [2]
    tied = rows(spark, [("k", 1, None, later), ("k", 2, None, later)])
    with pytest.raises(Exception, match="share _id"):
        latest_per_key(tied, order="at").collect()


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_a_merge_writes_only_the_parts_that_it_changes(spark, fmt):
    store = TableStore(spark, fresh_dir(spark, "t"), fmt)
    for i in range(10):
        store.append("t", rows(spark, [(f"k{i}", i, [0.5], T0), (f"k{i}", i, [0.5], T0), (f"other{i}", 0, None, T0)]),
                     meta={"known": 1})
    before, stored = store.latest("t"), store.read("t")
    incoming = rows(spark, [("k4", 40, None, T0), ("new", 41, [1.0], T0)])
    want = sorted(map(tuple, upsert(stored, incoming, order="at").collect()), key=repr)
    assert merge_into(store, "t", incoming) == [before.parts[4]]
    after = store.latest("t")
    assert after.parts[:-1] == before.parts[:4] + before.parts[5:]
    assert after.meta["known"] == 1 and after.schema == before.schema
    assert sorted(map(tuple, store.read("t").collect()), key=repr) == want and len(want) == 30
    assert merge_into(store, "t", incoming) == [after.parts[-1]]  # again: nothing changes
    assert sorted(map(tuple, store.read("t").collect()), key=repr) == want
    assert merge_into(store, "t", rows(spark, [("fresh", 1, None, T0)])) == []


def test_a_merge_notices_another_writer(spark, monkeypatch):
    store = TableStore(spark, fresh_dir(spark, "t"))
    store.overwrite("t", rows(spark, [("k1", 1, None, T0)]))
    old = store.latest("t")
    store.append("t", rows(spark, [("k2", 2, None, T0)]))
    monkeypatch.setattr(store, "latest", lambda name: old)
    with pytest.raises(FileExistsError):
        merge_into(store, "t", rows(spark, [("k2", 3, None, T0)]))


def test_compaction_keeps_rows_and_metadata(spark):
    store = TableStore(spark, fresh_dir(spark, "t"))
    for i in range(4):
        store.append_with("t", rows(spark, [(f"k{i}", i, [0.5], T0)]),
                          {"ledger": spark.createDataFrame([(f"f{i}",)], "path string")},
                          meta={"last_batch_id": i})
    before = sorted(map(tuple, store.read("t").collect()), key=repr)
    commit = store.compact("t", partitions=1)
    assert len(commit.parts) == 1 and commit.meta["last_batch_id"] == 3
    assert sorted(map(tuple, store.read("t").collect()), key=repr) == before
    assert store.read_sidecar("t", "ledger").count() == 4


def test_a_crash_while_committing_leaves_the_older_version(spark):
    store = TableStore(spark, fresh_dir(spark, "t"))
    store.overwrite("t", rows(spark, [("k1", 1, None, T0)]))
    # What a crash leaves: an unfinished draft beside the commit records.
    log = f"{store.root}/t/_log/{1:020d}.json"
    path = store.files._path(f"{log}.x.draft")
    store.files._fs(path).create(path, False).close()
    assert [r["_id"] for r in store.read("t").collect()] == ["k1"]
    store.overwrite("t", rows(spark, [("k2", 2, None, T0)]))
    assert [r["_id"] for r in store.read("t").collect()] == ["k2"]


def test_two_writers_cannot_both_take_a_version(spark):
    store = TableStore(spark, fresh_dir(spark, "t"))
    first = store.overwrite("t", rows(spark, [("k1", 1, None, T0)]))
    store.overwrite("t", rows(spark, [("k2", 2, None, T0)]))
    with pytest.raises(FileExistsError):
        store._commit("t", first.parts, first.schema, None, first)
    assert [r["_id"] for r in store.read("t").collect()] == ["k2"]
