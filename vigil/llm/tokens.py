"""Token ids of whole texts by a word-level vocabulary file of the tokenizers library."""

from __future__ import annotations

import functools

import numpy as np
from tokenizers import Tokenizer

CACHED_WORDS = 600_000
LONGEST_CACHED = 48


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class WordIds(dict):
    """Little-endian 32-bit ids of text chunks between blanks, kept for frequent chunks.

    The vocabulary drops white space, so the ids of a text are those of its
    chunks in order. A chunk of lower-case letters alone is one word of the model
    and skips the general path.
    """

    def __init__(self, path: str, ordinary: bool = False) -> None:
        """ordinary: read names of special tokens in a text as ordinary text."""
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = ordinary
        self.letters = byte_letters()
        self[""] = b""

    def __missing__(self, chunk: str) -> bytes:
        word, stop = (chunk[:-1], chunk[-1]) if chunk[-1] in ".," else (chunk, "")
        if word.isalpha() and word.islower() and max(word) < "ɐ":
            found = [t.id for t in self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.letters))]
            ids = np.array(found, dtype="<u4").tobytes() + (self[stop] if stop and word else b"")
        else:
            ids = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(self) < CACHED_WORDS and len(chunk) <= LONGEST_CACHED:
            self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; none for a null or empty one."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=1)
def word_ids(path: str, ordinary: bool = False) -> WordIds:
    """One vocabulary for each Python worker."""
    return WordIds(path, ordinary)
