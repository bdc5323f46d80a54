import random

from pyspark.sql import functions as F

from motionml.llm.fingerprints import Substrings
from motionml.llm.text_fingerprints import LETTERS, MOST_PIECES, fingerprint, likeness, text_fingerprint


def hashed(codes):
    return int(Substrings(bytes(codes)).of([0], [len(codes)])[0])


def letters(codes, every):
    """One place after the other: cut where the last seven characters' hash says so, or after a long stretch."""
    pieces, start, cut = [], 0, 0
    for i in range(1, len(codes) + 1):
        seen = ([0] * 6 + codes)[i - 1:i + 6]
        natural = hashed(seen) % every == 0
        if natural or i - start == 2 * every or i == len(codes):
            pieces.append((start, i))
            start = i
    if len(pieces) > MOST_PIECES:
        pieces[MOST_PIECES - 1:] = [(pieces[MOST_PIECES - 1][0], len(codes))]
    return "".join(LETTERS[hashed(codes[a:b]) % 64] for a, b in pieces)


def prose(rng, words):
    return " ".join("".join(rng.choice("abcdeéfghß") for _ in range(rng.randrange(2, 9))) for _ in range(words))


def test_equals_cutting_one_place_after_the_other():
    rng = random.Random(1)
    texts = ["", "a", "short", "a" * 500, "ab " * 700, "漢字 and 😀" * 30] + [prose(rng, n) for n in (9, 60, 500, 2000)]
    for text in texts:
        size, *rows = text_fingerprint(text).split(":")
        codes = [(ord(c) ^ ord(c) >> 8) % 256 for c in text]
        assert int(size) == 1 or 32 * int(size) < len(text) <= 64 * int(size)
        assert rows == [letters(codes, int(size)), letters(codes, 2 * int(size))]


def test_edited_texts_stay_alike(spark):
    rng = random.Random(2)
    texts, rows = [prose(rng, n) for n in (30, 300, 3000, 30000) for _ in range(20)], []
    for i, text in enumerate(texts):
        half, other = len(text) // 2, texts[(i + 1) % len(texts)]
        rows += [("same", text, text), ("word added", text, text[:half] + " more " + text[half:]),
                 ("first half", text, text[:half]), ("half new", text, text[:half] + prose(rng, half // 6)),
                 ("other", text, other)]
    rows += [("same", None, ""), ("same", "", ""), ("other", "", "a"), ("same", "a" * 2_000_000, "a" * 2_000_000)]
    found = (spark.createDataFrame(rows, "kind string, a string, b string").repartition(4)
             .select("kind", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("like"))
             .groupBy("kind").agg(F.min("like"), F.max("like")).collect())
    low, high = ({r[0]: r[i] for r in found} for i in (1, 2))
    assert low["same"] == 1
    assert low["word added"] > 0.8 and low["first half"] > 0.3 and low["half new"] > 0.3
    assert high["other"] < 0.3


def test_no_rows(spark):
    assert spark.createDataFrame([], "a string").select(fingerprint(F.col("a"))).count() == 0
