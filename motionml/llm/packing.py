"""Pack documents into token sequences of one length, with little padding.

Harmonic packing: a piece of n tokens belongs to class ``capacity // n``, and a
sequence of class j takes exactly j pieces of that class. No sequence needs to
know any other, so every task packs its own documents and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionml.llm.tokens import default_vocabulary, encoder
from motionml.session import ship_package
from motionml.sources.folder import read_table

CAPACITY = 1024
END_OF_TEXT = 0

_SCHEMA = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, "
           "sequence_id long, offset long")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("token_ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])


def piece_lengths(tokens: int, capacity: int = CAPACITY) -> Iterator[int]:
    """Cut a document of so many tokens into pieces that fill their classes well.

    Whole sequences are cut off first. The rest stays in one piece if its class
    wastes at most 1/64 of a sequence or if it is short (class waste is then
    small as well); otherwise a piece that exactly fits the next class goes first.
    """
    for _ in range(tokens // capacity):
        yield capacity
    rest = tokens % capacity
    while rest:
        per_sequence = capacity // rest
        short = rest * rest <= capacity
        if short or capacity - per_sequence * rest <= capacity // 64:
            yield rest
            return
        fitting = capacity // (per_sequence + 1)
        yield fitting
        rest -= fitting


class _Packer:
    """The open sequences of one task: at most one for each class."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield (*piece, self.next_id, offset)
            offset += piece[2]
        self.next_id += 1

    def add(self, piece: tuple) -> Iterator[tuple]:
        kind = self.capacity // piece[2]
        pieces = self.open.setdefault(kind, [])
        pieces.append(piece)
        if len(pieces) == kind:
            yield from self._close(self.open.pop(kind))

    def finish(self) -> Iterator[tuple]:
        """Pieces of unfilled sequences share sequences, longest first."""
        left = sorted((p for pieces in self.open.values() for p in pieces), key=lambda p: -p[2])
        shared: list[list] = []
        for piece in left:
            fit = next((s for s in shared if s[0] + piece[2] <= self.capacity), None)
            if fit is None:
                shared.append(fit := [0, []])
            fit[0] += piece[2]
            fit[1].append(piece)
        for _, pieces in shared:
            yield from self._close(pieces)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, type=field.type) for column, field in zip(zip(*rows), _ARROW)],
        schema=_ARROW)


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY,
         end_of_text: int = END_OF_TEXT) -> DataFrame:
    """Pieces of all documents with the sequence and offset where each one lies.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Every row
    gives its tokens and then ``end_of_text``, so a null or empty text gives one
    token. Repeated rows are packed once each. ``token_ids`` holds little-endian
    unsigned 32-bit ids (``numpy.frombuffer(value, "<u4")``). Sequence ids are
    unique over the whole result but have gaps between tasks.
    """
    ship_package(docs.sparkSession)

    def packed(batches):
        from pyspark import TaskContext
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40)
        encode, rows = encoder(vocabulary).encode, []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), end_of_text).astype("<u4")
                start = 0
                for length in piece_lengths(len(ids), capacity):
                    piece = ids[start:start + length].tobytes()
                    rows += packer.add((doc_id, start, length, piece, len(ids)))
                    start += length
                if len(rows) >= 4096:
                    yield _batch(rows)
                    rows = []
        if rows := rows + list(packer.finish()):
            yield _batch(rows)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(packed, _SCHEMA))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its token ids."""
    pieces = pack(read_table(spark, folder, "documents"), default_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
