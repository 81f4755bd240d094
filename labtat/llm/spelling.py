"""Group spelling variants: words one letter apart, led by the one that is used most.

The words one edit away from a word run into the hundreds, and nearly all of them do
not exist.  So the vocabulary is first put into Bloom filters, one per word length and
each cut into 64-bit blocks.  They are sent to all tasks, which probe every edit by its
hash alone.  Only edits that pass are spelled out and joined with the vocabulary, which
removes the few that passed by chance.  A vocabulary beyond the size of the filters is
dealt with in parts, one after the other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtat.session import checkpoint_root

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
MIN_LENGTH, MIN_TIMES, LEAD = 5, 3, 2  # letters and occurrences of a word; how much more often its form is used
FILTER_WORDS = 8_000_000  # words in the filters at once: 32 MB, at half a block for each
PROBES = 1 << 20  # edits hashed at once
HELD_WORDS = 100_000  # different words that a task counts before it passes them on


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH,
                min_times: int = MIN_TIMES) -> DataFrame:
    """``word`` and ``n`` of the words with enough letters and occurrences; A-Z are lower-cased."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        flush = lambda: pd.DataFrame({"word": list(seen), "n": list(seen.values())}, dtype=object)
        for batch in batches:
            for text in batch["text"]:
                seen.update(WORD.findall(text.encode().lower().decode()))  # over bytes, which changes A-Z alone
                if len(seen) > HELD_WORDS:
                    yield flush()
                    seen.clear()
        yield flush()

    return docs.select(F.col(text_col).alias("text")).dropna().mapInPandas(count, "word string, n long") \
        .filter(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_times)


def _weights(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, 0x9E3779B97F4A7C15, np.uint64))


def _mix(sums: np.ndarray) -> np.ndarray:
    sums = (sums ^ (sums >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return sums ^ (sums >> np.uint64(32))


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.uint64)


def _bits(hashes: np.ndarray) -> np.ndarray:
    """Four bits of a block."""
    one = np.uint64(1)
    return reduce(np.bitwise_or, [one << (hashes >> np.uint64(6 * k) & np.uint64(63)) for k in range(4)])


def _block(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def _filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter per word length, with a block for every two words."""
    sizes = {r["length"]: 1 + r["count"] // 2 for r in words.groupBy(F.length("word").alias("length")).count().collect()}

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, same in batch.groupby(batch["word"].str.len())["word"]:
                codes = _codes(same.tolist())
                hashes = _mix((codes * _weights(length)).sum(axis=1, dtype=np.uint64))
                yield pd.DataFrame({"length": length, "block": _block(hashes, sizes[length]), "bits": _bits(hashes).view(np.int64)})

    set_bits = words.select("word").mapInPandas(build, "length int, block long, bits long") \
        .groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toPandas()  # at most FILTER_WORDS rows
    filters = {length: np.zeros(size, np.uint64) for length, size in sizes.items()}
    for length, part in set_bits.groupby("length"):
        filters[length][part["block"]] = part["bits"].to_numpy(np.int64).view(np.uint64)
    return filters


def _passed(filters: dict[int, np.ndarray], length: int, sums: np.ndarray) -> np.ndarray:
    blocks, hashes = filters[length], _mix(sums)
    bits = _bits(hashes)
    return blocks[_block(hashes, len(blocks))] & bits == bits


def _edits(words: list[str], filters: dict[int, np.ndarray]) -> Iterator[tuple[int, str]]:
    """Row and spelling of edits that pass: a letter less, or one replaced by a later one; all ``words`` are as long."""
    codes, length = _codes(words), len(words[0])
    parts = codes * _weights(length)
    whole = parts.sum(axis=1, dtype=np.uint64)
    if length - 1 in filters:
        before = np.cumsum(parts, axis=1, dtype=np.uint64) - parts
        moved = codes[:, 1:] * _weights(length)[:-1]
        after = np.zeros_like(parts)
        after[:, :-1] = np.cumsum(moved[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
        last = np.ones(codes.shape, bool)  # of equal letters in a row, leaving out any gives the same word
        last[:, :-1] = codes[:, :-1] != codes[:, 1:]
        for row, at in np.argwhere(last & _passed(filters, length - 1, before + after)).tolist():
            yield row, words[row][:at] + words[row][at + 1:]
    if length in filters:
        for letter in LETTERS:
            sums = whole[:, None] + (letter - codes) * _weights(length)
            for row, at in np.argwhere((codes < letter) & _passed(filters, length, sums)).tolist():
                yield row, words[row][:at] + chr(letter) + words[row][at + 1:]


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words that differ by one letter more, less or other."""
    spark = words.sparkSession
    parts = 1 + words.count() // FILTER_WORDS

    def pairs(part: int) -> DataFrame:
        mine = words.filter(F.pmod(F.xxhash64("word"), F.lit(parts)) == part)
        filters = spark.sparkContext.broadcast(_filters(mine))

        def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for length, same in batch.groupby(batch["word"].str.len()):
                    step = max(1, PROBES // length)
                    for some in (same[i:i + step] for i in range(0, len(same), step)):
                        spelled, counts = some["word"].tolist(), some["n"].to_numpy()
                        found = list(_edits(spelled, filters.value))
                        yield pd.DataFrame({"a": [spelled[row] for row, _ in found], "a_n": [counts[row] for row, _ in found],
                                            "word": [edit for _, edit in found]}, dtype=object)

        return words.mapInPandas(probe, "a string, a_n long, word string").join(mine, "word")

    both = lambda word, near, n: F.struct(F.col(word).alias("word"), F.col(near).alias("near"), F.col(n).alias("near_n"))
    return reduce(DataFrame.union, map(pairs, range(parts))).select(
        F.inline(F.array(both("a", "word", "n"), both("word", "a", "a_n"))))


def spelling_forms(words: DataFrame, lead: int = LEAD) -> DataFrame:
    """Per row of ``words`` (``word``, ``n``): ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    The form is the most used near word (of equals, the first in code point order) if it
    is used at least ``lead`` times as often; the root is where following forms ends.
    A word without a form is its own root.  An empty vocabulary gives an empty result.
    """
    checkpoint_root(words.sparkSession)
    words = words.checkpoint()
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("best"))
    leads = -F.col("best.less") >= lead * F.col("n")
    formed = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n")).checkpoint()
    # Uses double from form to form, so chains are short; each round makes the steps twice as long.
    steps = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = steps.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                          F.col("further").isNotNull().alias("moved")).checkpoint()
        steps = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            break
    return formed.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
