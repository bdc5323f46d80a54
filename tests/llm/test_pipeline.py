from pyspark.sql import functions as F

import corpus_pipeline as pipeline

from motionml.llm import decontamination


def test_stages_clean_a_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    before = docs.count()
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    rows = docs.collect()
    assert before / 2 < len(rows) < before
    assert len({r.doc_id for r in rows}) == len(rows) and all(r.n_chars == len(r.text) for r in rows)
    assert decontamination.find_leaks(docs, spark.read.parquet(f"{small}/benchmark.parquet")).count() == 0
    packed = pipeline.run(spark, small)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in rows}


def test_odd_rows_pass_through_all_stages(spark, odd):
    assert pipeline.run(spark, odd).count() > 0


def test_near_copies_without_an_id_of_their_own(spark):
    first, second, third = (" ".join(f"{name}{i}" for i in range(200)) for name in "abc")
    rows = [(None, first), (None, f"{first} more"), (None, second), (5, f"{second} more"), (5, third), (5, f"{third} more"),
            (6, f"{first} end"), (7, "alone"), (7, "alone"), (None, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r.text for r in pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(str(text)[:2] for text in kept) == ["", "No", "a0", "al", "b0", "c0"]


def test_characters_that_a_cut_splits_go(spark):
    line = "é" * 150
    docs = spark.createDataFrame([(1, "a" + line, 151), (2, "bb" + line + "ü end", 157), (3, "plain", 5)],
                                 "doc_id long, text string, n_chars int")
    # The first byte of "ü" continues the repeated line.
    rows = {r.doc_id: r for r in pipeline.cut_repeated_text(spark, docs, "").collect()}
    assert (rows[1].text, rows[2].text, rows[3].text) == ("a", "bb end", "plain") and rows[1].n_chars == 1
    # Replacement and reserved characters that stood in the text stay.
    odd = docs.withColumn("text", F.concat(F.lit("\uFFFD\uFDD0b"), "text", F.lit("\uFFFD")))
    rows = {r.doc_id: r.text for r in pipeline.cut_repeated_text(spark, odd, "").collect()}
    assert rows == {1: "\uFFFD\uFDD0ba\uFFFD", 2: "\uFFFD\uFDD0bbb end\uFFFD", 3: "\uFFFD\uFDD0bplain\uFFFD"}


def test_an_empty_table_and_more_columns(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    names = ["kept", "kept_key", "kept_rows", "doc", "cut", "component_id", "node", "rows"]
    wide = docs.limit(40).select("*", *(F.lit(i).alias(name) for i, name in enumerate(names)))
    for rows, name in ((wide.limit(0), "none"), (wide, "wide")):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.read.parquet(f"{small}/benchmark.parquet").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    assert pipeline.run(spark, f"{tmp_path}/none").count() == 0
    assert pipeline.run(spark, f"{tmp_path}/wide").count() > 0
