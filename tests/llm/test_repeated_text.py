import hashlib
import random
from collections import Counter

import numpy as np

from motionml.llm import repeated_text

SCHEMA = "doc_id long, text string, key string, marks int, cut int, doc int"


def brute_force(texts, length=200):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    results = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        results.append((len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return results


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, "k", 1, 2, 3) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = repeated_text.remove_repeats(docs).select("doc.doc_id", "cut.*").collect()
    return [(r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
            for r in sorted(rows, key=lambda r: r.doc_id)]


def test_equals_brute_force(spark):
    rng = random.Random(3)
    prose = "".join(rng.choice("abcdefgh é,. ") for _ in range(4000))
    texts = [None, "", "short", "a" * 199, "a" * 200, "a" * 201, "b" * 700, "xyz" * 150, "zxy" * 100 + "!",
             prose[:1000], prose[500:900] + "#" + prose[950:1300], prose[2000:2199], prose[1900:2300],
             "-" + prose[2100:2299] + "-", "=" + prose[2100:2300] + "=", prose[3000:3500] * 2, prose[3100:3301]]
    for _ in range(40):  # passages of about the least length, between other text
        start, size = rng.randrange(3700), rng.choice([190, 199, 200, 201, 230, 264, 300])
        texts.append(str(rng.random()) * 3 + prose[start:start + size] + str(rng.random()) * 3)
    texts += [texts[9]] * 5
    assert found(spark, texts) == brute_force(texts)


def test_long_texts_are_handled_in_parts(spark, monkeypatch):
    rng = random.Random(4)
    prose = "".join(rng.choice("abcdefgh ") for _ in range(3000))
    parts = [prose, "0" + prose[700:2600] + "1"]
    monkeypatch.setattr(repeated_text, "PART", 500)
    suffixes = [repeated_text.anchored_suffixes(t.encode()) for t in parts]
    assert all(sum(s[3]) == len(t) - 199 for s, t in zip(suffixes, parts))
    assert len(set(suffixes[0][0].tolist()) & set(suffixes[1][0].tolist())) > 40


def test_suffixes_are_ordered_by_all_their_tokens():
    rng = np.random.default_rng(6)
    tokens = list(rng.integers(0, 3, (5, 400)).astype(np.uint64))
    order, new = repeated_text.sort_suffixes(tokens)
    rows = list(zip(*(t.tolist() for t in tokens)))
    assert [rows[i] for i in order] == sorted(rows)
    assert new.tolist() == [i == 0 or rows[order[i]] != rows[order[i - 1]] for i in range(len(rows))]


def test_strings_with_one_equal_fingerprint_are_told_apart():
    lead, rest = [5, 5, 5, 6], [1, 2, 1, 2]
    batch = repeated_text._record(["lead", "rest", "key", "start"], lead, rest, [0, 1, 2, 3], [0, 0, 0, 0])
    rows = [r for b in repeated_text._compare_strings([batch]) for r in b.to_pylist()]
    assert sorted(r["key"] for r in rows if not r["open"]) == [0, 2]


def test_many_small_tasks_compare_across_their_borders(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "SUFFIXES_PER_TASK", 20)
    rng = random.Random(7)
    prose = "".join(rng.choice("abcdefgh ") for _ in range(900))
    texts = [prose, "1" + prose[100:420] + "2", "3" + prose[300:501] + "4", "5" + prose[600:799] + "6", prose[:450]]
    assert found(spark, texts) == brute_force(texts)


def test_no_documents(spark):
    assert repeated_text.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_odd_rows_of_a_whole_table(spark, odd):
    texts = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    want = [(r.doc_id, *w) for r, w in zip(texts, brute_force([r.text for r in texts]))]
    got = [tuple(r) for r in repeated_text.documents_without_repeats(spark, odd).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
