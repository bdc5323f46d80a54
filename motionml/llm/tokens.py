"""Token ids of whole texts under a byte-level BPE vocabulary file.

The vocabulary is a ``tokenizers`` JSON file. Its merges are run by ``tiktoken``,
which gives the same ids several times faster; ``tests/llm`` holds both against
each other. Only texts with very long runs of white space, which ``tiktoken`` can't
split, go to ``tokenizers``.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np

#: How byte-level BPE vocabularies of this kind split text before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
#: Texts longer than this are encoded in parts, which bounds a task's memory.
PART_CHARS = 1_000_000
#: A single space between two letters always starts a new word.
_SAFE_CUT = re.compile(r"[A-Za-z](?= [A-Za-z])")
#: ``tiktoken`` fails on a run of a million white-space characters.
LONG_SPACE = 500_000
_LONG_SPACE = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts with the vocabulary of one JSON file."""

    def __init__(self, path: str):
        import tiktoken
        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        symbol = _byte_of_symbol()
        ranks = {bytes(symbol[c] for c in token): rank
                 for token, rank in spec["model"]["vocab"].items() if token not in self.added}
        self._bpe = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                                      mergeable_ranks=ranks, special_tokens={})
        self._split_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")

    def _parts(self, text: str):
        start = 0
        while len(text) - start > PART_CHARS:
            cut = _SAFE_CUT.search(text, start + PART_CHARS)
            if not cut:
                break
            yield text[start:cut.end()]
            start = cut.end()
        yield text[start:]

    @functools.cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer
        return Tokenizer.from_file(self.path)

    def _encode_part(self, part: str) -> list[int]:
        if len(part) >= LONG_SPACE and _LONG_SPACE.search(part):
            return self._tokenizer.encode(part, add_special_tokens=False).ids
        return self._bpe.encode_ordinary(part)

    def encode(self, text: str) -> np.ndarray:
        """Ids as unsigned 32-bit integers; a written-out added token becomes its id."""
        pieces = self._split_added.split(text) if self.added else [text]
        ids = [np.asarray([self.added[p]] if i % 2 else self._encode_part(part), "<u4")
               for i, p in enumerate(pieces) for part in ([p] if i % 2 else self._parts(p))]
        return ids[0] if len(ids) == 1 else np.concatenate(ids)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and vocabulary file."""
    return Encoder(path)
