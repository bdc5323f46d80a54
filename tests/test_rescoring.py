"""Scoring new files into stored results, and timelines across blocks of rows."""

from motionml.plans import importing, rescoring


def test_scored_files_replace_stored_results(spark, sf001):
    found = rescoring.score_drops_job(spark, sf001)
    stored = spark.read.parquet(f"{sf001}/scored_rows.parquet")
    new = importing.import_job(spark, sf001)
    assert found.columns == stored.columns
    kept = stored.join(new, "_id", "left_anti")
    assert found.count() == kept.count() + new.count()
    assert kept.exceptAll(found).isEmpty()
    scored = found.join(new.select("_id"), "_id", "left_semi")
    assert scored.where("prediction != array_position(probability, array_max(probability)) - 1").isEmpty()
    assert scored.select("scored_at").distinct().count() == 1
    assert new.select("_id", "file", "row", "activity").exceptAll(
        scored.select("_id", "file", "row", "activity")).isEmpty()


def test_a_stretch_goes_on_across_blocks_of_rows(spark):
    size = rescoring.BLOCK_ROWS
    rows = [(size - 1, 1.0), (size, 1.0), (size + 1, 2.0), (5 * size, 2.0), (6 * size, 1.0)]
    scored = spark.createDataFrame([("f", r, p, 0) for r, p in rows], "file string, row long, prediction double, scored_at int")
    found = sorted(map(tuple, rescoring.timeline(scored).collect()))
    assert found == [("f", 1, 1.0, size - 1, size, 2), ("f", 2, 2.0, size + 1, 5 * size, 2), ("f", 3, 1.0, 6 * size, 6 * size, 1)]
