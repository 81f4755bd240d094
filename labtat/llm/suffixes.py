"""Remove long passages that stand more than once in a corpus, down to the single byte.

Suffixes of all texts are ordered far enough to see which of them start with the
same ``length`` bytes.  Ordering every suffix would move many times the corpus, so a
difference cover picks some: numbers below ``m`` of which any two positions, each
moved on by the same few bytes, hit one.

1. Name the picked suffixes.  The name of 3, 9, 27, 81, ... bytes comes from the
   triple of names a third as long, so a few rounds reach the needed length.
2. Sort these names over the cluster; equal neighbours are twins.
3. Two equal passages share a twin within ``m`` bytes of their starts.  Only starts
   with a twin that close are merged in, under the names of their whole ``length``
   bytes, and equal neighbours there are the repeated passages.

Names are 64-bit hashes of triples, not ranks, so no round renumbers the corpus;
neighbours follow names and not the alphabet, which equality does not need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtat.session import checkpoint_root

LENGTH = 200
# Modulus: residues whose differences, modulo it, give every number below it.
COVERS = {7: (0, 1, 3), 31: (0, 1, 3, 8, 12, 18), 73: (0, 1, 12, 20, 26, 30, 33, 35, 57)}
BLOCK_BYTES = 8 << 20  # text per block
SHARD_NAMES = 6 << 20  # names sorted in one task, at most
SLICE = 73 * 31 * 7 * 16  # starts worked on at once, a multiple of every modulus
_MIX = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]


def _triple(names: np.ndarray, a: slice | np.ndarray, b: slice | np.ndarray, c: slice | np.ndarray) -> np.ndarray:
    """One name for the names at ``a``, ``b`` and ``c``."""
    mixed = names[a] * _MIX[0]
    mixed += names[b] * _MIX[1]
    mixed += names[c] * _MIX[2]
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _third(width: int) -> int:
    """The largest power of three below ``width``: three names of that many bytes cover it."""
    return 3 ** max(k for k in range(41) if 3 ** k < width)


def text_names(names: np.ndarray, width: int, size: int) -> np.ndarray:
    """From the names of ``width`` bytes, those of the ``size`` bytes (powers of three) from every start that has them."""
    while width < size:
        n = max(0, len(names) - 2 * width)
        names = _triple(names, slice(0, n), slice(width, width + n), slice(2 * width, 2 * width + n))
        width *= 3
    return names


def _at(names: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Names of the ``width`` bytes from ``starts``, out of those of a third of it or more."""
    gap = width - _third(width)
    return _triple(names, starts, starts + gap // 2, starts + gap)


class _Suffixes:
    """Some starts of neighbouring texts: those in the difference cover, and the names that start at each.

    ``pieces`` are (place in the block, bytes): up to ``SLICE`` starts of a text and the bytes that they need behind them.
    """

    def __init__(self, pieces: list[tuple[int, bytes]], length: int, cut: int):
        text = np.frombuffer(b"".join(p for _, p in pieces), np.uint8)
        firsts, sizes = np.array([(first, len(p)) for first, p in pieces], np.int32).T
        place = np.arange(len(text), dtype=np.int32) - np.repeat(np.cumsum(sizes, dtype=np.int32) - sizes, sizes)
        room = np.repeat(sizes, sizes) - place  # bytes up to the end of the piece
        own, modulus = place < SLICE, _modulus(length)
        width = length - modulus + 1
        self.length, self.modulus, self.width = length, modulus, _third(width)
        self.in_block, self.whole = np.repeat(firsts, sizes) + place, own & (room >= length)
        self.every = text_names(text.astype(np.uint64) + np.uint64(1), 1, self.width)
        in_cover = np.isin(np.arange(modulus), COVERS[modulus])[place % modulus]
        self.starts = np.flatnonzero(in_cover & (room >= width))
        self.names = _at(self.every, self.starts, width) >> np.uint64(cut)
        self.own = self.names[own[self.starts]]

    def merged(self, twin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts in the block with a ``twin`` close behind them, and the names of their ``length`` bytes."""
        flags = np.zeros(len(self.whole) + self.modulus + 1, np.int32)
        flags[self.starts[twin] + 1] = 1
        seen = np.cumsum(flags, dtype=np.int32)
        starts = np.flatnonzero((seen[self.modulus:-1] > seen[:len(self.whole)]) & self.whole)
        if not len(starts):
            return starts, np.zeros(0, np.uint64)
        names = text_names(self.every, self.width, _third(self.length))
        return self.in_block[starts], _at(names, starts, self.length)


def _suffixes(texts: list[bytes], length: int, cut: int) -> Iterator[_Suffixes]:
    pieces, size, first = [], 0, 0
    for text in texts:
        for at in range(0, len(text), SLICE):
            pieces.append((first + at, text[at:at + SLICE + length]))
            size += len(pieces[-1][1])
            if size >= SLICE:
                yield _Suffixes(pieces, length, cut)
                pieces, size = [], 0
        first += len(text)
    if pieces:
        yield _Suffixes(pieces, length, cut)


def _modulus(length: int) -> int:
    """The largest modulus that leaves picked suffixes at least three fifths of ``length`` in common."""
    return max([m for m in COVERS if 5 * m <= 2 * length], default=min(COVERS))


def _distinct(names: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different names, sorted, and which of them are given more than once."""
    ordered = np.sort(np.concatenate([*names, np.zeros(0, np.uint64)]))
    new = np.ones(len(ordered) + 1, bool)
    new[1:-1] = ordered[1:] != ordered[:-1]
    return ordered[new[:-1]], ~new[1:][new[:-1]]


def _among(some: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Which of ``names`` are in ``some``, which is sorted."""
    if not len(some):
        return np.zeros(len(names), bool)
    return some[np.minimum(np.searchsorted(some, names), len(some) - 1)] == names


def _repeated(names: list[np.ndarray], answers: pd.DataFrame, kind: int) -> np.ndarray:
    """Those names of a block, sorted, that stand twice in it or in another block too."""
    distinct, here = _distinct(names)
    told = answers[answers["kind"] == kind].sort_values("shard")
    others = [np.unpackbits(np.frombuffer(bits, np.uint8), count=n) for bits, n in zip(told["elsewhere"], told["n"])]
    return distinct[here | np.concatenate([*others, np.zeros(0, np.uint8)]).astype(bool)]


def _texts(block: pd.Series) -> list[bytes]:
    text, ends = zstandard.ZstdDecompressor().decompress(block["packed"]), np.cumsum(block["sizes"]).tolist()
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def _ask(block: int, kind: int, names: list[np.ndarray], shards: int, cut: int = 0) -> pd.DataFrame:
    """The distinct names of a block, without their last ``cut`` bits, sorted and dealt to shards."""
    names, _ = _distinct(names)
    shard = ((names << np.uint64(cut) >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(int)
    cuts = np.flatnonzero(np.diff(shard, prepend=-1))
    # Gaps between sorted names are small; their high bytes, side by side, compress to nothing.
    planes = lambda part: np.diff(part, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()
    rows = [(block, kind, int(shard[a]), planes(names[a:b])) for a, b in zip(cuts, [*cuts[1:], len(names)])]
    return pd.DataFrame(rows, columns=["block", "kind", "shard", "names"])


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """For the names of each block, a bit that tells whether another block has them."""
    planes = lambda data: np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    each = [np.cumsum(planes(data), dtype=np.uint64) for data in asked["names"]]
    ordered = np.sort(np.concatenate(each))
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return asked[["block", "kind", "shard"]].assign(
        n=[len(names) for names in each], elsewhere=[np.packbits(_among(twice, names)).tobytes() for names in each])


def _spans(starts: np.ndarray, ends: np.ndarray, length: int) -> list[np.ndarray]:
    """Per text, which ends at ``ends``, the runs of bytes that passages from ``starts`` cover."""
    text = np.searchsorted(ends, starts, side="right")
    new = np.flatnonzero((np.diff(starts, prepend=-length - 1) > length) | (np.diff(text, prepend=-1) > 0))
    last = np.append(new[1:], len(starts)) - 1 if len(new) else new
    runs = np.stack([starts[new], starts[last] + length], axis=1)
    return np.split(runs, np.searchsorted(text[new], np.arange(1, len(ends))))


def _blocks(rows: DataFrame) -> DataFrame:
    """Rows (``id``, ``text``) as they lie in the table, packed into blocks of about ``BLOCK_BYTES`` with a number each."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, size = [], [], 0
        packed = lambda: pd.DataFrame({"ids": [ids], "sizes": [[len(t) for t in texts]],
                                       "packed": [zstandard.ZstdCompressor(level=3).compress(b"".join(texts))]})
        for batch in batches:
            for id_, text in zip(batch["id"].tolist(), batch["text"]):
                ids.append(id_)
                texts.append((text or "").encode())
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield packed()
                    ids, texts, size = [], [], 0
        if ids:
            yield packed()

    kind = rows.schema["id"].dataType.simpleString()
    return rows.withColumn("id", F.struct("id")).mapInPandas(pack, f"ids array<struct<id:{kind}>>, sizes array<long>, packed binary") \
               .withColumn("block", F.monotonically_increasing_id()).checkpoint()


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Per row: ``id_col``, ``n_bytes``, ``removed`` (spans of UTF-8 bytes) and ``kept`` (the other bytes).

    A byte goes if ``length`` bytes around it also start somewhere else, in the same text
    or in another; all copies go, not all but one.  Null texts count as empty and
    keep nothing; texts below ``length`` bytes stay whole; equal rows are copies of
    each other, whatever their ids; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    blocks = _blocks(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    shards = 1 + size // SHARD_NAMES
    # Of picked names, as many bits are kept as leave one false twin in a thousand; it only adds a little work.
    cut = max(0, 57 - size.bit_length())

    def ask_picked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, block in batch.iterrows():
                # About one suffix in eight is picked.
                yield _ask(block["block"], 0, [s.own for s in _suffixes(_texts(block), length, cut)], 1 + shards // 8, cut)

    def merge(texts: list[bytes], answers: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        picked = list(_suffixes(texts, length, cut))
        twins = _repeated([s.own for s in picked], answers, 0)
        found = [s.merged(_among(twins, s.names)) for s in picked]
        return tuple(np.concatenate([*each, none]) for each, none in zip(
            zip(*found) if found else ([], []), (np.zeros(0, int), np.zeros(0, np.uint64))))

    def ask_merged(key: tuple, block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        return _ask(key[0], 1, [merge(_texts(block.iloc[0]), answers)[1]], shards)

    def remove(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        texts = _texts(block.iloc[0])
        starts, names = merge(texts, answers)
        repeated = starts[_among(_repeated([names], answers, 1), names)]
        ends = np.cumsum([len(t) for t in texts])
        out = []
        for id_, text, end, runs in zip(block.iloc[0]["ids"], texts, ends, _spans(repeated, ends, length)):
            runs = (runs - (end - len(text))).tolist()
            edges = [0, *(x for run in runs for x in run), len(text)]
            out.append((id_, len(text), [{"start": a, "end": b} for a, b in runs],
                        b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))))
        return pd.DataFrame(out, columns=["row", "n_bytes", "removed", "kept"])

    asked, answered = "block long, kind int, shard int, names binary", "block long, kind int, shard int, n int, elsewhere binary"
    answer = lambda pieces: pieces.groupBy("kind", "shard").applyInPandas(_answer, answered)
    together = lambda answers: blocks.groupBy("block").cogroup(answers.groupBy("block"))
    picked = answer(blocks.mapInPandas(ask_picked, asked)).checkpoint()
    merged = answer(together(picked).applyInPandas(ask_merged, asked))
    kind = docs.select(F.col(id_col).alias("id")).schema.simpleString()
    return together(picked.union(merged)).applyInPandas(
        remove, f"row {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary") \
        .select(F.col("row.id").alias(id_col), "n_bytes", "removed", "kept")
