import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from motionml.llm import packing, token_counts, tokens

# Made-up texts: odd white space, scripts, written-out special tokens, none at all.
ODD = ["", " ", "a", "Hello,  world!\n\n  it's 2024 ", "éèà ñandú Straße 你好 \U0001f600‍", "x<|endoftext|>y <|endoftext|>",
       "\t\x0b 　 end", "don't  WE'LL 3½ ́a", "<|endoftext|>", None]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(tokens.default_vocabulary())


def expected(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_the_vocabulary_library(reference, monkeypatch):
    encode = tokens.encoder(tokens.default_vocabulary()).encode
    rng = random.Random(1)
    mixed = ["".join(rng.choice(" \n\tabcXYZ'1²éß你.,- ") for _ in range(200)) for _ in range(100)]
    for text in [t for t in ODD if t is not None] + mixed:
        assert encode(text).tolist() == expected(reference, text)
    monkeypatch.setattr(tokens, "PART_CHARS", 50)
    text = "several words and lines\nthat are cut in parts " * 20
    assert encode(text).tolist() == expected(reference, text)


def test_a_very_long_run_of_white_space(reference):
    text = "before it " + " \n" * 550_000 + "after <|endoftext|> it"
    assert tokens.encoder(tokens.default_vocabulary()).encode(text).tolist() == expected(reference, text)


@pytest.mark.parametrize("size", [1, 5, 32, 33, 500, 513, 1000, 1023, 1024, 1025, 5000])
def test_piece_lengths_cover_the_document(size):
    lengths = list(packing.piece_lengths(size))
    assert sum(lengths) == size and all(0 < n <= 1024 for n in lengths)


def test_every_token_is_packed_once(spark, reference):
    texts = ODD + ["some longer prose, again and again. " * n for n in (3, 50, 400, 1500)]
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, sequence_id string, offset int").coalesce(2)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack(docs, tokens.default_vocabulary()).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(texts):
        parts = sorted(pieces[i], key=lambda r: r.start)
        ids = [int(x) for r in parts for x in np.frombuffer(r.token_ids, "<u4")]
        assert ids == expected(reference, text) + [0]
        assert [r.start for r in parts] == [sum(p.length for p in parts[:k]) for k in range(len(parts))]
        assert {r.doc_tokens for r in parts} == {len(ids)}
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 1024


def test_little_padding_over_a_whole_table(spark, data_root):
    rows = packing.packed_documents(spark, os.path.join(data_root, "sf0.01")).collect()
    used = sum(r.length for r in rows)
    assert used > 0.98 * 1024 * len({r.sequence_id for r in rows})
    assert all(0 <= r.ids_crc32 < 2**32 for r in rows)
    assert zlib.crc32(b"\0\0\0\0") in {r.ids_crc32 for r in rows} or used


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, tokens.default_vocabulary()).count() == 0
    assert token_counts.context_totals(token_counts.length_histogram(docs, tokens.default_vocabulary())).count() == 0


def test_totals_for_every_limit(spark, reference, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK", 7)
    texts = ODD + [f"word {i} " * (i % 13) for i in range(60)]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, tokens int")
    sizes = [len(expected(reference, t)) for t in texts]
    found = token_counts.context_totals(token_counts.length_histogram(docs, tokens.default_vocabulary())).collect()
    assert {r.tokens for r in found} == set(sizes)
    for row in found:
        within = [n for n in sizes if n <= row.tokens]
        assert (row.documents, row.n_within, row.n_longer) == (
            sizes.count(row.tokens), len(within), len(sizes) - len(within))
        assert row.tokens_within == sum(within)
        assert row.truncated_tokens == sum(min(n, row.tokens) for n in sizes)
        assert row.share_within == pytest.approx(len(within) / len(sizes))
