"""Find test items that leaked into a corpus, even with small edits.

An item with at most k edits, cut into k + 1 pieces, has one piece without an edit.
So an Aho-Corasick automaton over all pieces finds every place where an item can be,
and the bit-parallel edit distance of Myers decides there.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionml.session import ship_package
from motionml.sources.folder import read_table

#: One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 20
#: Items are sent to the tasks in blocks of about so many characters, each in a pass of its own.
BLOCK_CHARS = 2_000_000


def normal(text: str | None) -> str:
    """Lower case, single spaces, and one at either end, so that matches end with words."""
    words = (text or "").lower().split()
    return f" {' '.join(words)} " if words else ""


@functools.lru_cache(maxsize=1 << 16)
def _ends_word(c: str) -> bool:
    """Whether a word ends at this character: no letter, its accent, or digit."""
    return not c.isalnum() and unicodedata.category(c)[0] != "M"


class Pattern:
    """One text to find with up to ``limit`` edits (insertions, deletions, replacements).

    A space at its start or end stands for any character but letters and digits, so
    quote marks and brackets around a match cost nothing.
    """

    def __init__(self, text: str):
        self.text, self.limit = text, len(text) // CHARS_PER_EDIT
        self._bits: dict[str, int] = {}
        for i, c in enumerate(text):
            self._bits[c] = self._bits.get(c, 0) | 1 << i
        self._outer = sum({1 << i for i in (0, len(text) - 1) if text[i:i + 1] == " "})
        for c in self._bits:
            if _ends_word(c):
                self._bits[c] |= self._outer

    def pieces(self) -> Iterator[tuple[int, str]]:
        """``limit + 1`` pieces of nearly equal length, without the outer spaces, with their places."""
        count, size = self.limit + 1, len(self.text) - 2
        borders = [1 + size * i // count for i in range(count + 1)]
        return ((a, self.text[a:b]) for a, b in zip(borders, borders[1:]))

    def starts(self, text: str, start: int) -> bool:
        """Whether ``text`` has the pattern at ``start`` without an edit."""
        end = start + len(self.text) - 1
        return (0 <= start and end < len(text) and text.startswith(self.text[1:-1], start + 1)
                and _ends_word(text[start]) and _ends_word(text[end]))

    def distance(self, text: str) -> int:
        """Least edits that turn the pattern into any substring of ``text``."""
        size = len(self.text)
        every, top = (1 << size) - 1, 1 << (size - 1)
        more, less, now, best = every, 0, size, size
        for c in text:
            same = self._bits.get(c)
            if same is None:
                same = self._outer if _ends_word(c) else 0
            across = (((same & more) + more) ^ more) | same | less
            up, down = less | (every & ~(across | more)), more & across
            now += bool(up & top) - bool(down & top)
            best = min(best, now)
            up, down, same = up << 1 & every, down << 1 & every, same | less
            more, less = down | (every & ~(same | up)), up & same
        return best


def finder(items: list[str]) -> Callable[[str | None], dict[int, tuple[int, int]]]:
    """A function that gives a text's items: by place in ``items``, edits and position."""
    import ahocorasick
    patterns = [Pattern(normal(item)) for item in items]
    pieces: dict[str, list[tuple[int, int]]] = {}
    for i, pattern in enumerate(patterns):
        for offset, piece in pattern.pieces():
            if piece:
                pieces.setdefault(piece, []).append((i, offset))
    automaton = ahocorasick.Automaton()
    for piece, uses in pieces.items():
        automaton.add_word(piece, (len(piece), uses))
    if pieces:
        automaton.make_automaton()

    def find(text: str | None) -> dict[int, tuple[int, int]]:
        text, found, tried = normal(text), {}, set()
        for end, (length, uses) in automaton.iter(text) if pieces else ():
            for i, offset in uses:
                pattern, start = patterns[i], end + 1 - length - offset
                if (i, start) in tried or found.get(i, (1,))[0] == 0:
                    continue
                tried.add((i, start))
                size, limit = len(pattern.text), pattern.limit
                exact = pattern.starts(text, start)
                edits = 0 if exact else limit and pattern.distance(
                    text[max(0, start - limit):start + size + limit])
                if (exact or 0 < edits <= limit) and edits < found.get(i, (limit + 1,))[0]:
                    found[i] = edits, max(0, start)
        return found
    return find


def _blocks(items: DataFrame) -> Iterator[list]:
    """The items' rows, some at a time."""
    items = items.filter(F.trim("text") != "")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = chars // BLOCK_CHARS + 1
    for block in range(count):
        yield items.filter(F.pmod(F.xxhash64("text"), F.lit(count)) == block).collect()


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every document that holds a test item, with that item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``;
    other columns are ignored. Upper case, white space and marks around an item make
    no difference. One edit is allowed for each ``CHARS_PER_EDIT`` characters of an item. Returns
    ``doc_id, item_id, edits, position``: the best match, by its place in the
    document in lower case with single spaces. Null and blank texts match nothing;
    repeated rows of either table give repeated rows.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, edits long, position long"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))):
        ids, sent = [r.item_id for r in block], docs.sparkSession.sparkContext.broadcast([r.text for r in block])

        def search(batches, ids=ids, sent=sent):
            find = finder(sent.value)
            for batch in batches:
                rows = [(doc, ids[i], *match) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                        for i, match in find(text.as_py()).items()]
                columns = zip(*rows) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 names=["doc_id", "item_id", "edits", "position"])
        found = found.union(docs.mapInArrow(search, schema))
    return found


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that hold none of the test items."""
    ship_package(docs.sparkSession)
    place = docs.columns.index("text")
    for block in _blocks(items.select(F.col("text").cast("string"))):
        sent = docs.sparkSession.sparkContext.broadcast([r.text for r in block])

        def clean(batches, sent=sent):
            find = finder(sent.value)
            for batch in batches:
                yield batch.filter(pa.array([not find(text.as_py()) for text in batch.column(place)], pa.bool_()))
        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
