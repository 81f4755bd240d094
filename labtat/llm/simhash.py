"""Near-duplicate texts by 64-bit similarity fingerprints.

Fingerprints that differ in at most ``radius`` bits are linked.  Cutting the 64
bits into ``radius + 2`` blocks leaves any linked pair equal in two blocks at
least, so only fingerprints that share two blocks meet.  Those groups are
compared tile by tile with exclusive-or and bit counts; in a group too large
for one tile, tiles are cut by population count, and two tiles whose counts
differ by more than the radius never meet.  No link is lost, and no group is
ever gathered whole.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from labtat.llm.components import component_roots
from labtat.llm.text import number_rows
from labtat.session import checkpoint_root

RADIUS, SHINGLE, SEED = 3, 3, 42
COMMON = 10_000
TILE = 1024  # fingerprints of a tile, on average; two tiles meet in one task
HASHES_AT_ONCE = 65_536


def text_fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The fingerprint of one UTF-8 text as a signed 64-bit number; zero when it has no word."""
    words = text.lower().split()  # on bytes: A-Z and the six ASCII blanks only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends))[:max(1, len(words) - shingle + 1)].tolist()
    ends = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends)), "<u8", len(starts))
    ones = sum(np.unpackbits(hashes[i:i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little").sum(axis=0, dtype=np.int64)
               for i in range(0, len(hashes), HASHES_AT_ONCE))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


@F.pandas_udf(T.LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint column; null text counts as empty."""
    return pd.Series([text_fingerprint((t or "").encode()) for t in texts], dtype="int64")


def tile_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join every two of ``prints`` that a chain of near pairs connects: a tree, not all pairs."""
    bits = prints.view(np.uint64)  # signed numbers would be counted by absolute value
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= radius
    fresh, links = np.ones(len(prints), bool), []
    for start in range(len(prints)):
        edge = np.array([start] if fresh[start] else [], int)
        fresh[start] = False
        while edge.size:
            reached = near[edge].any(axis=0) & fresh
            fresh &= ~reached
            edge = np.flatnonzero(reached)
            links += [(int(prints[start]), int(prints[i])) for i in edge]
    return links


def _blocks(fingerprint: Column, radius: int) -> Column:
    """One (band, value) per pair of the ``radius + 2`` bit blocks."""
    cuts = np.linspace(0, 64, radius + 3).round().astype(int).tolist()
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(cuts, cuts[1:])]
    signed = [(m ^ (1 << 63)) - (1 << 63) for m in (a | b for a, b in combinations(masks, 2))]
    return F.array(*(F.struct(F.lit(i).alias("band"), fingerprint.bitwiseAND(F.lit(m)).alias("value"))
                     for i, m in enumerate(signed)))


def _meetings(cells: Column, ones: Column, print_: Column, radius: int, tile: int) -> Column:
    """The tile pairs in which a fingerprint of a large group takes part.

    A tile is named by its population count and a number below the count's
    number of tiles; ``cells`` lists how many fingerprints each count has.
    """
    tiles = lambda cell: F.ceil(cell["n"] / tile).cast("long")
    name = lambda ones, part: ones.cast("long") * F.lit(1 << 40) + part
    own = F.get(F.filter(cells, lambda c: c["ones"] == ones), F.lit(0))
    mine = name(ones, F.pmod(F.xxhash64(print_), tiles(own)))
    close = F.filter(cells, lambda c: F.abs(c["ones"] - ones) <= radius)
    return F.flatten(F.transform(close, lambda c: F.transform(
        F.sequence(F.lit(0).cast("long"), tiles(c) - 1),
        lambda part: F.struct(F.least(mine, name(c["ones"], part)).alias("low"),
                              F.greatest(mine, name(c["ones"], part)).alias("high")))))


def near_links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``radius`` bits."""
    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in tile_links(np.unique(g), radius)] for g in groups])

    banded = prints.select("fingerprint", F.bit_count("fingerprint").alias("ones"),
                           F.inline(_blocks(F.col("fingerprint"), radius)))
    groups = (banded.groupBy("band", "value", "ones").agg(F.count("*").alias("n"))
              .groupBy("band", "value").agg(F.sum("n").alias("size"),
                                            F.collect_list(F.struct("ones", "n")).alias("cells"))  # 65 at most
              .filter("size > 1"))
    alone = F.array(F.struct(F.lit(-1).cast("long").alias("low"), F.lit(-1).cast("long").alias("high")))
    return (banded.join(groups, ["band", "value"])
            .select("band", "value", "fingerprint",
                    F.inline(F.when(F.col("size") <= tile, alone).otherwise(
                        _meetings(F.col("cells"), F.col("ones"), F.col("fingerprint"), radius, tile))))
            .groupBy("band", "value", "low", "high").agg(F.collect_list("fingerprint").alias("prints"))
            .filter(F.size("prints") > 1)
            .select(F.inline(links("prints"))).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    radius: int = RADIUS) -> DataFrame:
    """``id_col``, ``fingerprint`` (long) and ``component_id``, one row per input row.

    ``component_id`` is the smallest id that a chain of links reaches, the row's own
    included.  Texts without a word share fingerprint zero and are linked like any
    others; equal rows get equal results; a null id never becomes a component's id
    unless no other is there; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col)).alias("fingerprint")).checkpoint()
    firsts = marked.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    roots = component_roots(near_links(firsts.select("fingerprint"), radius))
    linked = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    shared = linked.groupBy("root").agg(F.min("first").alias("component"))
    linked = linked.join(shared, "root").select("fingerprint", "component")
    named = firsts.join(linked, "fingerprint", "left").select(
        "fingerprint", "copies", F.coalesce("component", "first").alias("component_id")).checkpoint()
    # All copies of a text share a fingerprint.  Of those with a share of the rows that one task
    # would feel there are COMMON at most, so they are sent to the rows instead.
    common = F.broadcast(named.filter(F.col("copies") * COMMON > marked.count()))
    rare = marked.join(common, "fingerprint", "left_anti").join(named, "fingerprint")
    return marked.join(common, "fingerprint").unionByName(rare).select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of near duplicates, the one with the smallest id.

    Rows are told apart by a number of their own, so different texts that share an
    id all stay, and copies go whether they have ids or not; a row without an id
    stays only if its whole group has none.  Texts without a word are duplicates of
    each other; an empty table stays empty.
    """
    rows, id_ = number_rows(docs), F.col("row")[id_col]
    order = F.struct(id_.isNull().alias("nameless"), id_.alias("id"), "row_key")
    groups = near_duplicates(rows.select(order.alias("key"), F.col("row")[text_col].alias("text")), "key")
    return rows.join(groups.filter("key = component_id").select("key.row_key"), "row_key", "left_semi").select("row.*")
