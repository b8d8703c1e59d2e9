"""Token ids of text columns by tokenizer files of the ``tokenizers`` library."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from repforge.llm.storage import in_slices

#: Letters of which any run is one word to the tokenizers, with nothing to compose and each lower-cased alone.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
#: Words with the space before them, other text up to the next white space, and runs of white space.  No token
#: of a byte-level BPE or of a BPE with word ends crosses their borders, so they can be encoded one by one.
CHUNKS = re.compile(rf" ?[{LETTERS}]++(?=[\s.,;:!?|]|$)| ?\S+|\s+(?!\S)|\s+")
#: The same without white space, for tokenizers that drop it.
BARE_CHUNKS = re.compile(rf"[{LETTERS}]++(?=[\s.,;:!?|]|$)|\S+")
#: Characters that may compose, or change case depending on their neighbours.
BEYOND_LATIN = re.compile("[^\x00-\xff]")
WORD = re.compile(rf" ?[{LETTERS}]+")
#: White space for Python but not for the tokenizers; texts with these are encoded in one piece.
OTHER_SPACE = re.compile("[\x1c-\x1f]")
#: Chunks whose ids a Python worker keeps; the memory stays under about 250 MB.
KEPT_CHUNKS = 1_000_000


class TextEncoder(dict):
    """Packed ids of chunks of text, each encoded by the tokenizer when first met."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.tokenizer.no_truncation()
        self.merge = self.tokenizer.model.tokenize
        self.spelled = {ord(c): self._spell(c) for c in map(chr, range(256)) if WORD.fullmatch(c + "a")}
        # Whether a word has the same ids in lower case and without the space before it.
        self.folds = self.spelled[ord("A")] == "a" and not self.spelled[ord(" ")]

    def _spell(self, letter: str) -> str:
        """A letter or space as the tokenizer's model gets to see it."""
        if self.tokenizer.normalizer:
            letter = self.tokenizer.normalizer.normalize_str(letter)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letter))

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= KEPT_CHUNKS:
            self.clear()
        if WORD.fullmatch(chunk):
            ids = array("I", [token.id for token in self.merge(chunk.translate(self.spelled))]).tobytes()
        else:
            ids = self._encode(chunk)
        if len(chunk) <= 64:
            self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        text = text or ""
        if OTHER_SPACE.search(text):
            return self._encode(text)
        if self.folds and not BEYOND_LATIN.search(text):
            return b"".join(map(self.__getitem__, BARE_CHUNKS.findall(text.lower())))
        return b"".join(map(self.__getitem__, CHUNKS.findall(text)))


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    return TextEncoder(tokenizer_file)


def encode(text: Column, tokenizer_file: str, end_id: int) -> Column:
    """Token ids of a text with ``end_id`` after them, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have the end id alone.
    """
    end = end_id.to_bytes(4, "little")

    @F.pandas_udf("binary")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = text_encoder(tokenizer_file)
        for texts in in_slices(batches):
            yield pd.Series([encoder.encode(t) + end for t in texts], dtype=object)

    return of(text)
