import zlib
from itertools import product

from motionml.llm.sharding import hilbert_index, shard_along_curve, sharded_documents


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    for dimensions, bits in ((2, 4), (3, 3)):
        cells = sorted(product(range(2**bits), repeat=dimensions), key=lambda c: hilbert_index(c, bits))
        assert [hilbert_index(c, bits) for c in cells] == list(range(len(cells)))
        assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in zip(cells, cells[1:]))


def check_shards(rows, shards):
    sizes = [0] * shards
    for shard, slot in sorted((r.shard, r.slot) for r in rows):
        assert slot == sizes[shard]
        sizes[shard] += 1
    assert max(sizes) - min(sizes) <= 1


def test_row_counts_differ_by_one_at_most(spark):
    rows = [(i, "hot" if i % 3 else None, i // 50, "t" * (i % 2)) for i in range(103)] + [(None, None, None, None)] * 9
    docs = spark.createDataFrame(rows, "id long, source string, size long, text string")
    for shards in (1, 5, 16, 200):
        found = shard_along_curve(docs, ["source", "size"], shards, ["text"]).collect()
        check_shards(found, shards)
        assert sorted(map(str, (tuple(r)[:4] for r in found))) == sorted(map(str, rows))
    assert shard_along_curve(docs.limit(0), ["source"], 4, []).count() == 0


def test_any_column_names(spark):
    names = ["shard", "slot", "cell", "part", "place", "row", "a.b", "rows"]
    docs = spark.createDataFrame([(i, i % 3, "x", i, i, i, i, i) for i in range(50)], names)
    found = shard_along_curve(docs, ["part", "a.b"], 4, ["cell"])
    assert found.columns == [*names[2:], "shard", "slot"]
    check_shards(found.collect(), 4)
    assert sorted(r.place for r in found.collect()) == list(range(50))


def test_rows_lie_along_the_curve(spark):
    # With few distinct values, every value is a level of its own and the order is known.
    rows = [(x, y, x * 8 + y) for x in range(8) for y in range(8)]
    docs = spark.createDataFrame(rows, "x int, y int, id int").repartition(5)
    found = sorted(shard_along_curve(docs, ["x", "y"], 1, []).collect(), key=lambda r: r.slot)
    level = {v: sum(v > b for b in sorted({sorted([*range(8)] * 8)[64 * k // 16] for k in range(1, 16)})) for v in range(8)}
    want = sorted(rows, key=lambda r: (hilbert_index((level[r[0]], level[r[1]])), r))
    assert [(r.x, r.y, r.id) for r in found] == want


def test_levels_are_exact_quantiles_of_all_rows(spark):
    # Made-up rows: each x and y occurs once, so every level holds a sixteenth of the rows.
    n = 24_000
    docs = spark.range(n).selectExpr("id as x", f"cast(id * 7919 % {n} as string) as y")
    rank = {y: i for i, y in enumerate(sorted(map(str, range(n))))}

    def level(place):
        return sum(place > n * k // 16 for k in range(1, 16))

    want = sorted(((x, str(x * 7919 % n)) for x in range(n)),
                  key=lambda r: (hilbert_index((level(r[0]), level(rank[r[1]]))), r))
    for parts in (1, 6):
        found = sorted(shard_along_curve(docs.repartition(parts), ["x", "y"], 1, []).collect(), key=lambda r: r.slot)
        assert [(r.x, r.y) for r in found] == want


def test_all_documents_are_dealt_out(spark, odd):
    texts = spark.read.parquet(f"{odd}/documents.parquet").collect()
    rows = sharded_documents(spark, odd).collect()
    check_shards(rows, 16)
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in rows), key=str) == sorted(
        ((t.doc_id, len((t.text or "").encode()) + 1, zlib.crc32((t.text or "").encode())) for t in texts), key=str)
    # Each shard covers few of the sources, so that a reader can skip most files.
    pairs = {(r.shard, r.source) for r in rows}
    assert len(pairs) < 0.7 * 16 * len({r.source for r in rows})
