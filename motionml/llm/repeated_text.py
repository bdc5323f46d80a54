"""Find and remove every passage that occurs more than once in a corpus.

A byte is removed when a string of ``length`` bytes that covers it starts anywhere
else as well, in the same text or in another one. This is what a suffix array of
the whole corpus shows: neighbours that share their first ``length`` bytes.

Sorting one suffix per byte would move the corpus hundreds of times. So only
suffixes at *anchors* are sorted: of each 64 neighbouring positions, the one whose
next 8 bytes have the least fingerprint. Equal strings have equal anchors. A
suffix is compared by two leading tokens: ``lead`` is the fingerprint of the bytes
that every string with this anchor must contain, ``rest`` that of all bytes that
the strings with this anchor span together.

1. Sampled splitters range-partition the anchored suffixes by their tokens; each
   partition sorts its suffixes by multikey quicksort and compares neighbours. Equal
   in both tokens: all strings of this anchor are repeated. Different in the first:
   none is.
2. What is left, suffixes that part after the first token, lies where repeated
   passages begin and end. For these few, and for the first and last suffix of each
   partition, the suffixes at every single start are sorted the same way, with one
   token for either half of their first ``length`` bytes. Where a partition ends, its
   outer suffixes are compared with those of all others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionml.llm.fingerprints import Substrings
from motionml.session import ensure_checkpoint_dir, ship_package
from motionml.sources.folder import read_table

LENGTH = 200
#: An anchor is chosen among so many neighbouring positions, by so many bytes.
WINDOW = 64
SEED_BYTES = 8
#: Starts handled at once, which bounds the memory that a very long text takes.
PART = 1 << 20
#: About so many suffixes, of 32 bytes each, are sorted by one task.
SUFFIXES_PER_TASK = 2_000_000


def anchored_suffixes(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Each anchor's ``lead`` and ``rest`` token, its first string's start and their count."""
    found = []
    codes = np.frombuffer(data, np.uint8)
    for begin in range(0, len(codes) - length + 1, PART):
        text = Substrings(codes[begin:begin + PART + length - 1])
        seeds = text.windows(SEED_BYTES) & np.uint64(0xFFFFFFFF00000000)
        least = seeds | np.arange(len(seeds), dtype=np.uint64)  # ties: the first
        span = 1
        while span < WINDOW:
            step = min(span, WINDOW - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        count = min(PART, len(codes) - begin - length + 1)
        anchor = (least[:count] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        last = np.r_[first[1:], count] - 1
        anchor = anchor[first]
        found.append((text.of(anchor, anchor + length - WINDOW + 1), text.of(first, last + length),
                      first + begin, last - first + 1))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 4


def sort_suffixes(tokens: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their tokens, and tell which differ from the one before.

    Multikey quicksort: all are sorted by the first token, and only those that tie go on
    to the next one, each group of ties within its own place.
    """
    order = np.argsort(tokens[0])
    values = tokens[0][order]
    new = np.r_[True, values[1:] != values[:-1]]
    for token in tokens[1:]:
        tied = np.flatnonzero(~(new & np.r_[new[1:], True]))
        if not len(tied):
            break
        values = token[order[tied]]
        within = np.lexsort((values, np.cumsum(new)[tied]))
        order[tied] = order[tied[within]]
        values = values[within]
        new[tied] |= np.r_[True, values[1:] != values[:-1]]
    return order, new


def _in_ranges(suffixes: DataFrame, count: int) -> DataFrame:
    """Range-partition ``count`` suffixes so that no task's share grows with the table."""
    parts = max(suffixes.sparkSession.sparkContext.defaultParallelism, count // SUFFIXES_PER_TASK + 1)
    return suffixes.repartitionByRange(parts, *suffixes.columns)


def _columns(batches, count: int) -> list[np.ndarray]:
    """A partition's columns as arrays; a partition holds a bounded share of the rows."""
    parts = [[c.to_numpy(zero_copy_only=False) for c in batch.columns] for batch in batches]
    return [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * count


def _record(names: list[str], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def _suffix_rows(length: int):
    def rows(batches):
        for batch in batches:
            keys, texts = batch.column(0).to_numpy(), batch.column(1)
            out = [[], [], [], []]
            for key, text in zip(keys, texts):
                lead, rest, first, count = anchored_suffixes((text.as_py() or "").encode(), length)
                for column, values in zip(out, (lead.view(np.int64), rest.view(np.int64),
                                                np.full(len(lead), key), first * WINDOW + count - 1)):
                    column.append(values)
            yield _record(["lead", "rest", "key", "at"], *(np.concatenate(c).astype(np.int64) for c in out))
    return rows


def _compare_suffixes(batches):
    """Emit suffixes whose strings are all repeated (1), to be compared further (2), or both (3)."""
    lead, rest, key, at = _columns(batches, 4)
    if not len(lead):
        return
    order, new_run = sort_suffixes([lead, rest])
    lead, key, at = lead[order], key[order], at[order]
    new_lead = np.r_[True, lead[1:] != lead[:-1]]
    run = np.cumsum(new_run) - 1
    repeated = np.bincount(run)[run] > 1
    lead_run = np.cumsum(new_lead) - 1
    parting = np.bincount(lead_run, new_run)[lead_run] > 1
    further = parting & new_run  # one suffix stands for all that are equal
    further[[0, -1]] = True
    found = repeated | further
    yield _record(["key", "mark"], key[found], (at * 4 + repeated + 2 * further)[found])


def _string_rows(length: int):
    def rows(batches):
        for batch in batches:
            out = [[], [], [], []]
            texts = batch.column(1).field("text").cast(pa.string())
            for key, text, marks in zip(batch.column(0).to_pylist(), texts, batch.column(2)):
                marks = marks.values.to_numpy()
                at = marks[marks & 2 > 0] >> 2
                if not len(at):
                    continue
                first, count = at // WINDOW, at % WINDOW + 1
                starts = np.unique(np.repeat(first - np.r_[0, np.cumsum(count)[:-1]], count)
                                   + np.arange(count.sum()))
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                for begin in range(0, len(data), PART):
                    here = starts[(starts >= begin) & (starts < begin + PART)] - begin
                    if len(here):
                        part = Substrings(data[begin:begin + PART + length - 1])
                        half = here + length // 2
                        for column, values in zip(out, (part.of(here, half).view(np.int64),
                                                        part.of(half, here + length).view(np.int64),
                                                        np.full(len(here), key), here + begin)):
                            column.append(values)
            if out[0]:
                yield _record(["lead", "rest", "key", "start"], *(np.concatenate(c).astype(np.int64) for c in out))
    return rows


def _compare_strings(batches):
    """Emit strings equal to a neighbour, and a partition's first and last as ``open``."""
    columns = _columns(batches, 4)
    if not len(columns[0]):
        return
    order, new = sort_suffixes(columns[:2])
    repeated = order[~(new & np.r_[new[1:], True])]
    ends = order[np.unique([0, len(order) - 1])]
    yield _record(["lead", "rest", "key", "start", "open"], *(np.r_[c[repeated], c[ends]] for c in columns),
                  np.r_[np.zeros(len(repeated), bool), np.ones(len(ends), bool)])


def _cut(length: int):
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(text: pd.Series, marks: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = []
        for value, mark, single in zip(text, marks, starts):
            data = (value or "").encode()
            mark = np.asarray(mark if mark is not None else [], np.int64)
            at = mark[mark & 1 > 0] >> 2
            single = np.asarray(single if single is not None else [], np.int64)
            begins = np.r_[at // WINDOW, single]
            ends = np.r_[at // WINDOW + at % WINDOW, single] + length
            order = np.argsort(begins)
            begins, ends = begins[order], np.maximum.accumulate(ends[order])
            new = np.flatnonzero(np.r_[True, begins[1:] > ends[:-1]]) if len(begins) else []
            begins, ends = begins[new], ends[np.r_[new[1:], len(ends)] - 1] if len(begins) else ends
            borders = [0, *np.column_stack([begins, ends]).ravel().tolist(), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2]))
            rows.append((len(data), len(data) - len(kept), len(begins), kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
    return cut


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every repeated passage of at least ``length`` bytes out of all texts.

    ``docs`` needs ``text``. Returns one row per input row: ``doc`` (a struct of the
    input's columns, so that no name can clash) and ``cut`` with ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the bytes left;
    a cut can fall inside a multi-byte character. All occurrences of a repeated
    passage go, the first included. Null and empty texts have no bytes; equal texts
    of at least ``length`` bytes go whole; shorter texts stay whole.

    Strings are compared by two 64-bit fingerprints, each of another part.
    The texts are read once more at first, to count how many tasks the sorting needs.
    """
    if length < WINDOW + SEED_BYTES:
        raise ValueError(f"length must be at least {WINDOW + SEED_BYTES}")
    ship_package(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("doc"))
    # Equal rows have equal keys: they share their marks, and each is cut alike.
    identity = [F.col(f"doc.`{c}`") for c in docs.columns if c in ("doc_id", "text")]
    rows = rows.withColumn("key", F.xxhash64(*identity))
    text = F.col("doc.text").cast("string").alias("text")

    suffixes = (rows.select("key", text).filter(F.octet_length("text") >= length)
                .mapInArrow(_suffix_rows(length), "lead long, rest long, key long, at long"))
    n_bytes = rows.select(text).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    marks = (_in_ranges(suffixes, 2 * n_bytes // WINDOW)
             .mapInArrow(_compare_suffixes, "key long, mark long")
             .groupBy("key").agg(F.collect_set("mark").alias("marks")).checkpoint())
    n_strings = marks.select(F.explode("marks").alias("mark")).filter("mark & 2 > 0").agg(
        F.sum(F.expr(f"(mark >> 2) % {WINDOW} + 1"))).first()[0] or 0
    marked = rows.join(marks, "key", "left")

    # The whole row goes in, so that this join and the last one share one shuffle of the texts.
    strings = (marked.filter(F.exists("marks", lambda m: m.bitwiseAND(2) > 0))
               .select("key", "doc", "marks")
               .mapInArrow(_string_rows(length), "lead long, rest long, key long, start long"))
    strings = _in_ranges(strings, n_strings).mapInArrow(
        _compare_strings, "lead long, rest long, key long, start long, open boolean")
    across = (strings.filter("open").groupBy("lead", "rest")
              .agg(F.collect_set(F.struct("key", "start")).alias("same"))
              .filter(F.size("same") > 1).select(F.explode("same").alias("s")).select("s.*"))
    starts = (strings.filter("not open").select("key", "start").union(across)
              .groupBy("key").agg(F.collect_set("start").alias("starts")))
    return (marked.join(starts, "key", "left")
            .select("doc", _cut(length)(text, "marks", "starts").alias("cut")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it repeats elsewhere, and a checksum of what is left."""
    cut = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc.doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans",
                      F.sha2("cut.kept", 256).alias("kept_sha256"))
