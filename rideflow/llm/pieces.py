"""Encode texts with installed tokenizers, remembering the words already met.

A text is cut at spaces that no token of the tokenizer in use spans. Words
repeat, so most of a text is looked up, and only new words are encoded.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc

REMEMBERED = 300_000


class Memory(dict):
    """What ``encode`` makes of each word; the oldest half is forgotten when more than ``limit`` words are known."""

    def __init__(self, encode: Callable[[list[str]], Iterable], limit: int = REMEMBERED):
        super().__init__()
        self.encode, self.limit = encode, limit

    def recall(self, words: list[str]) -> list:
        """What each of these words is encoded to. New ones are encoded together; the cost doesn't grow with what is known."""
        if len(self) > self.limit:
            for word in list(islice(self, len(self) // 2)):
                del self[word]
        found = list(map(self.get, words))
        unknown = [place for place, known in enumerate(found) if known is None]
        if unknown:
            new = dict.fromkeys([words[place] for place in unknown])
            new.update(zip(new, self.encode(list(new)), strict=True))
            self.update(new)
            for place in unknown:
                found[place] = new[words[place]]
        return found


def distinct(words: pa.Array) -> tuple[list[str], pa.Array]:
    """Each word once, and where each of ``words`` stands among them; no word may hold a space."""
    found = words.dictionary_encode()
    once = pa.ListArray.from_arrays(pa.array([0, len(found.dictionary)], pa.int32()), found.dictionary)
    # One long string is taken over from Arrow much faster than many short ones.
    return pc.binary_join(once, " ")[0].as_py().split(" "), found.indices


def byte_letters() -> dict[str, int]:
    """The printable letter by which byte-level vocabularies write each byte: itself, or the next free one from U+0100."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def tokenizer(path: str):
    """A tokenizer of the ``tokenizers`` library that runs on the task's own core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def vocabulary_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
