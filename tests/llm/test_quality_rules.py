import re
from collections import Counter

from pyspark.sql import functions as F

from motionml.llm import quality_rules as q

PROSE = "A plain sentence that says one thing. Another follows it, with other words and more to say."


def figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            repeated |= set(range(i, i + 5))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_figures_equal_brute_force(spark):
    texts = [None, "", " \n\t", "one", "a b c d e", "a b c d e f", "a b c d e a b c d e", "x " * 40, PROSE,
             "1 2 3 4 5 6 7 1 2 3 4 5 9 9 2 3 4 5 6 0", f"{PROSE}\n{PROSE}\n \n{PROSE} \n\n", "é 你好 \x0b\x0c\r # <b> $|",
             " no break space " * 3, PROSE + " ### $$$" * 9, PROSE.upper(), "word " * 5000 + PROSE]
    docs = spark.createDataFrame([(i, t, "x", True) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_words string, kept boolean")
    rows = sorted(q.judge(docs).collect(), key=lambda r: r.doc.doc_id)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert [tuple(r[n] for n in names) for r in rows] == [figures(t) for t in texts]
    kept = [r.doc.doc_id for r in rows if r.kept]
    assert 8 in kept and not {0, 1, 13, 14} & set(kept)
    assert not any(r.kept and r.base_failed for r in rows)


def test_a_whole_table(spark, odd):
    texts = spark.read.parquet(f"{odd}/documents.parquet").collect()
    rows = [tuple(r)[:7] for r in q.judged_documents(spark, odd).collect()]
    assert sorted(rows, key=str) == sorted(((t.doc_id, *figures(t.text)) for t in texts), key=str)


def test_the_order_changes_no_verdict(spark, small, monkeypatch):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    order = q.rule_order(docs)
    assert sorted(order) == sorted(q.RULES)
    verdicts = []
    for names in (order, order[::-1]):
        monkeypatch.setattr(q, "rule_order", lambda *_, names=names: names)
        verdicts.append(sorted((r.doc.doc_id, r.kept) for r in q.judge(docs).collect()))
    assert verdicts[0] == verdicts[1]


def test_the_cascade_keeps_the_same_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("n_words", F.lit("x"))
    want = q.judge(docs).filter("kept").select("doc.*")
    found = q.passing(docs)
    assert found.columns == docs.columns and found.count() > 0
    assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()


def test_costly_rules_come_last_and_see_few_texts(spark):
    rows = [(PROSE + "# " * 50,)] * 300 + [(" ".join(f"{PROSE}{i}" for i in range(60)),)] * 100
    docs = spark.createDataFrame(rows, "text string")
    order = q.rule_order(docs, q.BASE_RULES | q.RULES)
    assert order.index("symbols") < order.index("repeated words")
    # A rule that would fail on the rejected texts never meets them.
    fails = {"fails": lambda t: F.when(t.n_symbols > 9, F.raise_error(F.lit("seen"))).otherwise(F.lit(False)).cast("boolean")}
    assert docs.filter(q._passes([q.RULES["symbols"], fails["fails"]])).count() == 100


def test_verdicts_agree_with_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = q.judged_documents(spark, folder).join(labels, "doc_id").collect()
    good, poor = [r.kept for r in judged if r.quality == 1], [r.kept for r in judged if r.quality == 0]
    assert sum(good) > 0.97 * len(good) and sum(poor) < 0.05 * len(poor)


def test_no_documents(spark):
    assert q.judge(spark.createDataFrame([], "doc_id long, text string")).count() == 0
