"""Byte-level byte-pair encoding and decoding with a published rank table.

The encoder looks for the longest vocabulary entry at each position and steps
back when two neighbours could not stand side by side in a merged text.  A row
of entries whose neighbours all fit is the one that merging by rank yields, so
every position is settled once and the work grows with the text's length.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same split for texts of Latin letters, ASCII digits and no separator controls, on which the
# standard module's classes agree with the Unicode ones and run twice as fast.
LATIN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
LATIN_TEXT = re.compile(r"[\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]*").fullmatch
# Entries kept per Python worker; when a store is full it starts anew.
PIECES_KEPT, PAIRS_KEPT = 250_000, 150_000
ROWS_AT_ONCE = 200
NEVER = float("inf")


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The rank table of a ``.tiktoken`` file: one base64 entry and its rank per line."""
    rows = spark.read.text(path).collect()  # a vocabulary, tens of thousands of lines
    return {base64.b64decode(entry): int(rank) for entry, rank in (r.value.split() for r in rows if r.value)}


class _Pieces(dict):
    """Token ids by piece of text, found when first asked for."""

    def __init__(self, encode: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self._encode = encode

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self._encode(piece)
        if len(self) >= PIECES_KEPT:
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


class BytePairCodec:
    """Encodes pieces of text to token ids and ids back to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._split_any = regex.compile(pattern).findall
        self._split_latin = re.compile(LATIN_PATTERN).findall if pattern == SPLIT_PATTERN else self._split_any
        self._matcher = ahocorasick.Automaton()  # used as a trie
        for token, rank in ranks.items():  # one Latin-1 character stands for one byte
            self._matcher.add_word(token.decode("latin-1"), rank)
        self._longest = max(map(len, ranks), default=0)
        self._edge = lru_cache(None)(self._edge)  # at most two per vocabulary entry
        self._fits = lru_cache(PAIRS_KEPT)(self._fits)
        self._pieces = _Pieces(self._encode_piece)

    def _halves(self, token: bytes) -> list[bytes]:
        """The two parts whose merge, the last one by rank, makes ``token``."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, i = min((self._ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts that stand at one end of ``token`` as it grows, each with the rank that absorbs it."""
        absorbed, parts = NEVER, []
        while True:
            parts.append((token, absorbed))
            if len(token) == 1:
                return parts[::-1]
            absorbed, token = self._ranks[token], self._halves(token)[side]

    def _fits(self, first: int, second: int) -> bool:
        """Whether merging ``first`` and ``second`` side by side leaves the border between them."""
        left, right = self._edge(self._tokens[first], 1), self._edge(self._tokens[second], 0)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = left[i], right[j]
            across = self._ranks.get(a + b, NEVER)
            if across < a_until and across <= b_until and across < NEVER:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:  # equal ranks merge from the left
                i += 1
            else:
                j += 1

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        if data in self._ranks:
            return (self._ranks[data],)
        line, rank_of, fits, longest, most = (
            data.decode("latin-1"), self._ranks.get, self._fits, self._matcher.longest_prefix, self._longest)
        at, last, path, dead = 0, None, [], set()
        while at < len(data):
            length = longest(line[at:at + most])
            while True:
                while length:
                    token = rank_of(data[at:at + length])
                    if token is not None and (last is None or fits(last, token)) and at + length not in dead:
                        break
                    length -= 1
                if length:
                    break
                dead.add(at)  # nothing fits behind the last entry, so that entry was too long
                last = path.pop()
                length = len(self._tokens[last])
                at, length, last = at - length, length - 1, path[-1] if path else None
            path.append(token)
            at, last = at + length, token
        return tuple(path)

    def encode(self, text: str) -> np.ndarray:
        split = self._split_latin if LATIN_TEXT(text) else self._split_any
        return np.fromiter(chain.from_iterable(map(self._pieces.__getitem__, split(text))), np.int32)

    def decode(self, ids) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids.tolist()))


class BytePairColumns:
    """Column functions over one rank table, which travels to each executor once.

    ``encode`` gives ``array<int>``: null text counts as empty and yields an empty
    array.  ``decode`` gives the bytes behind the ids, empty for null.  Each row is
    handled alone, so repeated rows, ties and very long texts need no special care.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        shared = spark.sparkContext.broadcast(ranks)
        table = hashlib.sha256(pattern.encode() + b"".join(b"%d:%b" % (r, t) for t, r in ranks.items())).hexdigest()

        @F.pandas_udf("array<int>")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = _codec(table, shared, pattern)
            for texts in _small(batches):
                yield pd.Series([codec.encode(t or "") for t in texts], dtype=object)

        @F.pandas_udf("binary")
        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = _codec(table, shared, pattern)
            for rows in _small(batches):
                yield pd.Series([b"" if ids is None else codec.decode(ids) for ids in rows], dtype=object)

        @F.pandas_udf("ids array<int>, decoded binary")
        def round_trip(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            codec = _codec(table, shared, pattern)
            for texts in _small(batches):
                ids = [codec.encode(t or "") for t in texts]
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object),
                                    "decoded": pd.Series([codec.decode(i) for i in ids], dtype=object)})

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column) -> Column:
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """``ids`` and the bytes ``decoded`` from them, in one pass over the texts."""
        return self._round_trip(text)


def _small(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The same rows in small batches, so that the ids of few texts are in memory at once."""
    for rows in batches:
        yield from (rows.iloc[i:i + ROWS_AT_ONCE] for i in range(0, len(rows), ROWS_AT_ONCE))


_codecs: dict[str, BytePairCodec] = {}


def _codec(table: str, shared, pattern: str) -> BytePairCodec:
    """One codec per Python worker, kept as long as tasks and later jobs use the same ``table``."""
    if table not in _codecs:
        _codecs.clear()
        _codecs[table] = BytePairCodec(shared.value, pattern)
    return _codecs[table]
