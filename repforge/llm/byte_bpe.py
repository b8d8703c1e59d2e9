"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

For every prefix of a piece of text there is one last token with which its
encoding ends.  So the encoding of a longer prefix is found by trying the
tokens that end there: the right one is the token that may follow the last
token of the prefix before it.  Whether two tokens may stand side by side is a
property of the pair alone.  The last tokens stay valid when more bytes are
appended, and those before an edit stay valid after it.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from repforge.llm.storage import in_slices

#: Splits a text into the pieces that are encoded on their own.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Pieces and pairs that a Python worker keeps; the memory stays under about 100 MB.
KEPT_PIECES = 200_000
KEPT_PAIRS = 250_000


@lru_cache(maxsize=1)
def _quick_split() -> re.Pattern:
    """``SPLIT`` for texts without characters beyond U+FFFF, in half the time: its classes are spelled out for ``re``."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    letters, digits, spaces = ("".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in regex.findall(kind, characters))
                               for kind in (r"\p{L}+", r"\p{N}+", r"\s+"))
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{spaces}{letters}{digits}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


def split_text(text: str) -> list[str]:
    """The pieces of a text by ``SPLIT``."""
    # Characters beyond U+FFFF take two units in UTF-16.
    short = len(text.encode("utf-16-le", "replace")) == 2 * len(text)
    return (_quick_split() if short else SPLIT).findall(text)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder(dict):
    """Encodes pieces of text with a table of token ranks; a dictionary from pieces to packed ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        #: The two tokens whose merge makes a token, and the reverse.
        self.parts = {rank: self._merged_from(token, rank) for token, rank in ranks.items()}
        self.merges = {parts: rank for rank, parts in self.parts.items() if parts}
        #: Tokens that merging can make; the others only stand for a whole piece.
        self.made = {token: rank for token, rank in ranks.items() if len(token) == 1 or self.parts[rank]}
        self.pairs: dict[int, bool] = {}  # by both tokens in one number

    def _merged_from(self, token: bytes, rank: int) -> tuple[int, int] | None:
        """The last merge on the way from single bytes to a token; null for bytes and tokens never reached."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            lowest, i = min((self.ranks.get(a + b, rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if lowest >= rank:
                return None
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def may_follow(self, left: int, right: int) -> bool:
        """Whether two tokens can stand side by side in an encoding.

        Takes their merges back, the latest first.  They can't if, at some
        moment, the tokens at the border would have merged with each other
        before the next merge that did happen; of equal merges the left one
        goes first.
        """
        before = len(self.ranks) + 1
        while self.merges.get((left, right), before) >= before:
            from_left, from_right = self.parts[left], self.parts[right]
            if from_left and (left > right or not from_right):
                before, left = left, from_left[1]
            elif from_right:
                before, right = right + 1, from_right[0]
            else:
                return True
        return False

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix of a piece, the shortest prefix first.

        ``known`` are the last tokens of a beginning that the piece shares with
        one seen before: after an append or an edit, only what follows is worked out.
        """
        last = list(known or ())
        made, pairs = self.made, self.pairs
        for end in range(len(last) + 1, len(piece) + 1):
            token = made.get(piece[:end])
            if token is not None:  # merging makes one token of the whole prefix
                last.append(token)
                continue
            for start in range(end - 1, max(end - self.longest, 1) - 1, -1):
                token = made.get(piece[start:end])
                if token is None:
                    continue
                pair = last[start - 1] << 32 | token
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= KEPT_PAIRS:
                        pairs.clear()
                    fits = pairs[pair] = self.may_follow(last[start - 1], token)
                if fits:
                    last.append(token)
                    break
        return last

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is a token as a whole is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        last, ids, end = self.last_tokens(piece), [], len(piece)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode_piece(piece.encode("utf-8", "replace")), "<u4").tobytes()
        if len(piece) <= 64:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a text, as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, split_text(text or "")))


@lru_cache(maxsize=2)
def prefix_encoder(path: str) -> PrefixEncoder:
    return PrefixEncoder(read_ranks(path))


@lru_cache(maxsize=2)
def token_bytes(path: str) -> dict[int, bytes]:
    """The bytes of every token id."""
    return {rank: token for token, rank in read_ranks(path).items()}


def decode_ids(ids: bytes | None, tokens: dict[int, bytes]) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def encode(text: Column, ranks_file: str) -> Column:
    """Token ids of a text, packed as little-endian unsigned 32-bit integers; none for null and empty texts."""

    @F.pandas_udf("binary")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = prefix_encoder(ranks_file)
        for texts in in_slices(batches):
            yield pd.Series([encoder.encode(t) for t in texts], dtype=object)

    return of(text)


def decode(ids: Column, ranks_file: str) -> Column:
    """UTF-8 bytes of packed token ids; none for null."""

    @F.pandas_udf("binary")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = token_bytes(ranks_file)
        for packed in in_slices(batches):
            yield pd.Series([decode_ids(p, tokens) for p in packed], dtype=object)

    return of(ids)
