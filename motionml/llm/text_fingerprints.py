"""Short fingerprints of texts that stay alike when a text is edited.

A rolling hash of the last few characters decides where a text is cut, so an edit moves
only the cuts beside it. Each piece gives one letter. About every n-th place is a cut,
with n chosen by the text's length, and a second row of letters uses half as many cuts:
texts of different lengths can thus be compared at a common n, by edit distance.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from motionml.llm.fingerprints import Substrings
from motionml.session import ship_package

#: Characters that the rolling hash sees.
WINDOW = 7
#: A text is cut into between half as many pieces and about so many.
PIECES = 64
#: If chance makes more cuts than this, the last piece holds the rest of the text.
MOST_PIECES = 2 * PIECES
LETTERS = np.array(list(string.ascii_letters + string.digits + "+/"))


def text_fingerprint(text: str) -> str:
    """``size:letters:letters``; ``size`` characters make a piece on average, then twice as many."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = (points ^ points >> 8).astype(np.uint8)  # different for all of Latin-1
    parts = Substrings(np.r_[np.zeros(WINDOW - 1, np.uint8), codes])
    rolling = parts.windows(WINDOW)
    size = 1 << max(0, -(-len(codes) // PIECES) - 1).bit_length()
    rows = []
    for every in (size, 2 * size):
        cuts = np.r_[0, 1 + np.flatnonzero(rolling & np.uint64(every - 1) == 0), len(codes)]
        # Repetitive texts have long stretches without a cut; those are cut at equal distances.
        count = -(-np.diff(cuts) // (2 * every))
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        starts = (np.repeat(cuts[:-1], count) + 2 * every * nth)[:MOST_PIECES]
        ends = np.r_[starts[1:], len(codes)][:len(starts)]
        pieces = parts.of(starts + WINDOW - 1, ends + WINDOW - 1)
        rows.append("".join(LETTERS[pieces & np.uint64(63)]))
    return f"{size}:{rows[0]}:{rows[1]}"


def fingerprint(text: Column) -> Column:
    """Each text's fingerprint: at most 280 characters, equal for equal texts, null as if empty.

    Texts are read whole, however long they are.
    """
    ship_package(SparkSession.active())

    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text_fingerprint(text or ""))
    return fingerprints(text)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are: 1 for equal ones, 0 for nothing in common.

    That is the share of letters that needs no edit, in the rows with pieces of one size.
    Fingerprints without such rows have likeness 0 (one text is then over twice as
    long as the other), and so have an empty text and one that isn't empty.
    """
    (size, fine, coarse), (other_size, other_fine, other_coarse) = (
        (parts[0].cast("long"), parts[1], parts[2]) for parts in (F.split(one, ":"), F.split(other, ":")))

    def alike(a: Column, b: Column) -> Column:
        return 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b), F.lit(1))
    return (F.when(one == other, 1.0).when(size == other_size, alike(fine, other_fine))
            .when(size == 2 * other_size, alike(fine, other_coarse))
            .when(2 * size == other_size, alike(coarse, other_fine)).otherwise(0.0))
