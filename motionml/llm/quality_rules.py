"""Judge texts by cheap rules, in the order that rejects most for the least work.

All steps are DataFrame functions, so Spark runs them inside its own operators.
"""

from __future__ import annotations

import functools
import time
from collections.abc import Callable
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionml.sources.folder import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Each rule rejects a text when it is true. A rule computes the figures that it names, and no others.
RULES: dict[str, Callable[[Figures], Column]] = {
    "symbols": lambda t: 10 * t.n_symbols > t.n_words,
    "repeated lines": lambda t: 2 * t.n_dup_lines > t.n_lines,
    "word length": lambda t: (t.word_chars < 2 * t.n_words) | (t.word_chars > 15 * t.n_words),
    "capitals": lambda t: 2 * F.length(F.regexp_replace(t.text, r"\P{Lu}+", "")) > F.length(
        F.regexp_replace(t.text, r"\P{L}+", "")),
    "links": lambda t: 10 * F.regexp_count(t.text, F.lit("https?://")) > t.n_words,
}
#: These reject as well; together they are ``base_failed``.
BASE_RULES: dict[str, Callable[[Figures], Column]] = {
    "few words": lambda t: t.n_words < 10,
    "repeated words": lambda t: 100 * t.n_repeat_words > 20 * t.n_words,
}
#: The rules' cost and yield are measured on so many texts of at most so many bytes, each taken
#: so many times, as a shorter run would show little but the start of a Spark job.
SAMPLE_ROWS, SAMPLE_BYTES, SAMPLE_COPIES = 400, 20_000, 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, though ``body`` uses it for every element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words within five-word windows that occur at least twice in the text."""
    def covered(places: Column) -> Column:
        reach = F.transform(places, lambda p, i: F.least(F.lit(5), F.coalesce(F.get(places, i + 1) - p, F.lit(5))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def repeated(windows: Column) -> Column:
        # Sorted by value, equal windows are neighbours.
        def same(window: Column, i: Column) -> Column:
            return ((window["w"] == F.get(windows, i - 1)["w"]) | (window["w"] == F.get(windows, i + 1)["w"]))
        return _let(F.sort_array(F.transform(F.filter(windows, same), lambda w: w["i"])), covered)

    def count(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(placed, repeated))

    windows = _let(words, lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - 4),
                                                lambda i: F.xxhash64(F.slice(w, i, F.lit(5)))))
    return F.when(F.size(words) < 6, 0).otherwise(_let(windows, count))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), "")


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t\\n\\x0B\\f\\r]"))


class Figures:
    """Counts of a whole text, as columns that are computed where they are used."""

    def __init__(self, text: Column, words: Column):
        self.text, self._all_words = text, words

    def _without(self, characters: str) -> Column:
        return F.length(F.translate(self.text, characters, ""))

    n_words = property(lambda self: F.size(self._all_words))
    n_repeat_words = property(lambda self: _repeated_words(self._all_words))
    word_chars = property(lambda self: self._without(WHITE_SPACE))
    n_symbols = property(lambda self: F.length(self.text) - self._without(SYMBOLS))
    n_lines = property(lambda self: F.size(_lines(self.text)))
    n_dup_lines = property(lambda self: _let(_lines(self.text), lambda n: F.size(n) - F.size(F.array_distinct(n))))


FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def with_figures(docs: DataFrame) -> DataFrame:
    """Add counts of the whole text (null: none), as ``judge`` names them."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # As columns of their own, these two are computed once, not once for each figure.
    counted = docs.withColumns({
        "by_word": _let(_words(text), lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated"))),
        "by_line": _let(_lines(text), lambda n: F.struct(F.size(n).alias("n"), F.size(F.array_distinct(n)).alias("distinct")))})
    alone = Figures(text, F.array())
    figures = {"n_words": F.col("by_word.n"), "word_chars": alone.word_chars, "n_symbols": alone.n_symbols,
               "n_dup_lines": F.col("by_line.n") - F.col("by_line.distinct"),
               "n_repeat_words": F.col("by_word.repeated"), "n_lines": F.col("by_line.n")}
    return counted.withColumns({n: c.cast("long") for n, c in figures.items()}).drop("by_word", "by_line")


def _passes(rules: list[Callable[[Figures], Column]]) -> Column:
    """Whether no rule rejects ``text``; those after the first that does are not computed."""
    def verdict(words: Column) -> Column:
        figures, passes = Figures(text, words), F.when(F.lit(False), False)
        for rule in rules:
            passes = passes.when(rule(figures), False)
        return passes.otherwise(True)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return _let(_words(text), verdict)


def rule_order(docs: DataFrame, rules: dict[str, Callable[[Figures], Column]] = RULES) -> list[str]:
    """The rules' names by rejected texts per second on a small sample, best first.

    A rule's time is that of a run with it alone, less that of a run without any. The
    order changes the work, never the verdict.
    """
    texts = docs.select(F.col("text").cast("string")).filter(F.octet_length("text") <= SAMPLE_BYTES)
    rows = texts.take(SAMPLE_ROWS)
    if not rows:
        return list(rules)
    sample = docs.sparkSession.createDataFrame(rows, "text string").coalesce(1).select(
        "text", F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_COPIES))))

    def run(*rule: Callable[[Figures], Column]) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(~_passes(list(rule)))).first()[0]
        return time.perf_counter() - began, rejected

    run()  # the first run also starts things that later ones share
    idle, worth = run()[0], {}
    for name, rule in rules.items():
        seconds, rejected = run(rule)
        worth[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=worth.get, reverse=True)


def judge(docs: DataFrame, rules: dict[str, Callable[[Figures], Column]] = RULES) -> DataFrame:
    """The figures of every text and whether it is worth keeping.

    ``docs`` needs ``text``. Returns ``doc`` (a struct of the input's columns, so that
    no name can clash), the figures ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_lines``, ``base_failed`` (under ten words, or over a fifth of
    them in repeated five-word windows) and ``kept``. Rules stop at the first that
    rejects. A null or empty text has no words, so it fails. Long texts are judged whole.
    Where the figures aren't needed, ``passing`` does less work.
    """
    order = rule_order(docs, rules)
    known = SimpleNamespace(text=F.col("text"), **{name: F.col(name) for name in FIGURES})
    figures = with_figures(docs.select(F.struct("*").alias("doc"), "text"))
    failed = functools.reduce(Column.__or__, (rule(known) for rule in BASE_RULES.values()))
    verdict = F.when(F.col("base_failed"), False)
    for name in order:
        verdict = verdict.when(rules[name](known), False)
    return (figures.withColumn("base_failed", failed)
            .withColumn("kept", verdict.otherwise(True)).drop("text"))


def passing(docs: DataFrame, rules: dict[str, Callable[[Figures], Column]] = RULES) -> DataFrame:
    """The rows that ``judge`` keeps, all columns unchanged.

    Each rule computes its own figures, and only for texts that the rules before it let pass.
    """
    rules = BASE_RULES | rules
    return docs.filter(_passes([rules[name] for name in rule_order(docs, rules)]))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict of every document."""
    return judge(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
