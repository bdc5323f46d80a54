import random

from motionml.llm import decontamination as d

ITEM = "The quick brown fox jumps over the lazy dog while seven wizards brew a bitter potion at dawn."


def least_edits(pattern, text):
    """Edits to the nearest substring, by the plain table."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(pattern, 1):
        last, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (c != t)))
    return min(row)


def test_distance_equals_the_plain_table():
    rng = random.Random(2)
    for _ in range(300):
        pattern = "".join(rng.choice("ab c") for _ in range(rng.randrange(1, 90)))
        text = "".join(rng.choice("ab c") for _ in range(rng.randrange(0, 120)))
        assert d.Pattern(pattern).distance(text) == least_edits(pattern, text)


def test_edited_items_are_found(spark, monkeypatch):
    typo = ITEM.replace("quick", "quikc").replace("seven", "sven")
    far = ITEM.replace("quick brown fox", "slow red hen").replace("seven wizards", "two cooks")
    texts = [None, "", ITEM, f"before {ITEM.upper()} after", "x " + "\n ".join(typo.split()) + " y", far, ITEM[:60],
             "Other text about dogs and potions.", "a short one", "a shorter one", ITEM]
    items = [(1, ITEM), (2, "short"), (3, None), (4, " "), (None, "dogs and")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, edits int")
    found = {(r.doc_id, r.item_id): r.edits for r in d.find_leaks(docs, bench).collect()}
    limit = len(d.normal(ITEM)) // d.CHARS_PER_EDIT
    edits = {i: least_edits(d.normal(ITEM), d.normal(t)) for i, t in enumerate(texts) if t}
    assert {i: n for (i, item), n in found.items() if item == 1} == {i: n for i, n in edits.items() if n <= limit}
    assert 0 < found[4, 1] <= limit and (8, 2) in found and (9, 2) not in found and found[7, None] == 0
    clean = d.without_leaks(docs, bench)
    assert sorted(r.doc_id for r in clean.collect()) == [0, 1, 5, 6, 9] and clean.columns == docs.columns
    monkeypatch.setattr(d, "BLOCK_CHARS", 20)  # items in several passes
    assert {(r.doc_id, r.item_id): r.edits for r in d.find_leaks(docs, bench).collect()} == found
    assert sorted(r.doc_id for r in d.without_leaks(docs, bench).collect()) == [0, 1, 5, 6, 9]


def test_marks_around_an_item_cost_no_edit():
    short, longer = "Who wrote Emma?", "What is the capital of France"
    find = d.finder([short, longer])
    for text in (f'"{short}"', f"({short})", f"Q:{short}", f"so, \u201c{short}\u201d he said", f"{short}\n", f"[[{short}]]"):
        assert [edits for edits, _ in find(text).values()] == [0], text
    for text in (f"\u00ab{longer}\u00bb", f'"{longer}?"', f"1. ({longer})."):
        assert [edits for edits, _ in find(text).values()] == [0], text
    assert find(f'"{longer.replace("capital", "capitol")}"') == {1: (1, 1)}
    assert find(f"x{short}") == find(f"{short}s") == {}
    assert find(f'He asked "{short}"') == {0: (0, 10)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert d.find_leaks(none, items).count() == d.find_leaks(some, items).count() == 0
    assert d.without_leaks(some, items).count() == 1


def test_whole_items_in_a_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").collect()
    items = spark.read.parquet(f"{small}/benchmark.parquet").collect()
    whole = {(x.doc_id, i.item_id) for x in docs for i in items if d.normal(i.text) in d.normal(x.text)}
    assert whole <= {(r.doc_id, r.item_id) for r in d.leaked_items(spark, small).collect()}
