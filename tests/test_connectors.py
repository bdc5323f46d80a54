from motionml.sources.connectors import append_rows


def test_rows_are_appended_with_the_connectors_options(spark, tmp_path):
    options = {"path": str(tmp_path / "out"), "sep": ";", "header": "true"}
    for start in (0, 3):
        append_rows(spark.range(start, start + 3).selectExpr("id", "id * 2 AS twice"), "csv", options)
    back = spark.read.options(sep=";", header="true", inferSchema="true").csv(options["path"])
    assert sorted(map(tuple, back.collect())) == [(i, 2 * i) for i in range(6)]
