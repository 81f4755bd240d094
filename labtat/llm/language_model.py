"""Score texts with a word-pair language model smoothed by deleted interpolation.

The probability of a word mixes its frequency after the previous word, its
overall frequency and an even share.  How much each counts depends on how often
the previous word was seen: expectation-maximisation learns one set of weights
per frequency bucket on training documents whose counts were left out.

Vocabulary and pair counts grow with the corpus, so no task holds them all.
Documents form blocks of bounded size.  A block asks for the counts of its
distinct words and pairs, sorted by 64-bit hash and cut into shards; each shard
adds up what all blocks found there and answers every block in the order asked.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from labtat.session import checkpoint_root

BLOCK_BYTES = 16 << 20  # text per block
TUNING = 6  # one training document in so many is left out of the counts to learn the weights
SCORED, TUNED, COUNTED = 0, 1, 2  # roles of a block: only scored, learns weights, gives counts
END = np.uint64(xxh64_intdigest(b"\n"))  # no word holds a line feed
BUCKETS, STEPS, ROUNDS = 48, 8, 60


def text_tokens(text: bytes) -> np.ndarray:
    """Hashes of the words of a UTF-8 text, A-Z lower-cased, and one end."""
    words = text.lower().split()
    return np.append(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)), END)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A hash per token and the one before it; texts follow each other, so a first word follows an end."""
    mixed = np.roll(tokens, 1) * np.uint64(0x9E3779B97F4A7C15) + tokens
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def _pack(numbers: np.ndarray, squeeze: bool) -> bytes:
    """Byte planes of ``numbers``: the high planes of small numbers or gaps are zeros, which compress."""
    planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return zlib.compress(planes, 1) if squeeze else planes


def _unpack(data: bytes, kind: str, squeezed: bool) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data) if squeezed else data, np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _ask(shards: int):
    def ask(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
        tokens = np.concatenate([text_tokens(t) for t in docs["text"]])
        rows = []
        for kind, hashes in enumerate((tokens, _pairs(tokens))):
            keys, counts = np.unique(hashes, return_counts=True)
            shard = (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
            cuts = np.flatnonzero(np.diff(shard, prepend=np.uint64(shards)))
            for a, b in zip(cuts, [*cuts[1:], len(keys)]):
                rows.append((*key, kind, int(shard[a]), _pack(np.diff(keys[a:b], prepend=np.uint64(0)), False),
                             _pack(counts[a:b].astype("u4"), True)))
        return pd.DataFrame(rows, columns=["role", "block", "kind", "shard", "keys", "counts"])

    return ask


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    keys = [np.cumsum(_unpack(k, "u8", False), dtype=np.uint64) for k in asked["keys"]]
    ends = np.cumsum([len(k) for k in keys])
    types, place = np.unique(np.concatenate(keys), return_inverse=True)
    counted, tuned = np.zeros(len(types), "u4"), np.zeros(len(types), "u4")
    for role, packed, a, b in zip(asked["role"], asked["counts"], [0, *ends], ends):
        if role != SCORED:  # a block names each key once
            (counted if role == COUNTED else tuned)[place[a:b]] += _unpack(packed, "u4", True)
    total = counted + tuned
    out = asked[["role", "block", "kind", "shard"]].copy()
    out["total"] = [_pack(total[place[a:b]], True) for a, b in zip([0, *ends], ends)]
    out["counted"] = [_pack(counted[place[a:b]], True) if role == TUNED else None
                      for role, a, b in zip(asked["role"], [0, *ends], ends)]
    return out.assign(types=np.count_nonzero(total), tokens=int(total.sum(dtype="i8")),
                      tokens_counted=int(counted.sum(dtype="i8")))


def _counts(tokens: np.ndarray, answers: pd.DataFrame, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token: the counts of its pair, of the token before it and of itself."""
    found = []
    for kind, hashes in enumerate((tokens, _pairs(tokens))):
        packed = answers[answers["kind"] == kind].sort_values("shard")[column]
        _, place = np.unique(hashes, return_inverse=True)
        found.append(np.concatenate([_unpack(p, "u4", True) for p in packed])[place].astype("f8"))
    return found[1], np.roll(found[0], 1), found[0]


def _bucket(seen: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(seen + 1).astype(int), BUCKETS - 1)


def _evidence(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """Histogram of left-out tokens by bucket and rounded log counts: bounded, however large the block."""
    tokens = np.concatenate([text_tokens(t) for t in docs["text"]])
    pair, before, own = _counts(tokens, answers, "counted")
    with np.errstate(divide="ignore", invalid="ignore"):
        after = np.where(pair > 0, np.round(STEPS * np.log2(pair / before)), -9999)
        alone = np.where(own > 0, np.round(STEPS * np.log2(own)), -9999)
    seen = pd.DataFrame({"bucket": _bucket(before), "after": after.astype(int), "alone": alone.astype(int)})
    return seen.value_counts().rename("n").reset_index()


def mixture_weights(bucket: np.ndarray, parts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weights per bucket, learned by expectation-maximisation.

    ``parts`` has one column per mixed probability and ``n`` tells how often each
    row was seen.  One imagined token keeps every weight above zero and leaves an
    unseen bucket even.
    """
    k = parts.shape[1]
    weights = np.full((BUCKETS, k), 1 / k)
    for _ in range(ROUNDS):
        share = weights[bucket] * parts
        share *= (n / share.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, s, BUCKETS) for s in share.T], axis=1) + 1 / k
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the rows where ``training`` holds.

    Returns ``id_col``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words with one added to each count)
    and ``score`` (the mixture).  Null texts count as empty and have the end
    alone.  A null ``training`` means no.  Without training rows every word gets
    the even share.  Repeated rows are scored, and counted, as often as they occur.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    spread = F.xxhash64(F.col(id_col), F.lit("block"))
    role = F.when(~F.coalesce(training, F.lit(False)), SCORED) \
            .when(F.pmod(F.xxhash64(F.col(id_col), F.lit("tuning")), F.lit(TUNING)) == 0, TUNED).otherwise(COUNTED)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
                        role.alias("role"), spread.alias("spread")) \
        .withColumn("block", F.pmod("spread", F.when(F.col("role") == COUNTED, blocks).otherwise(1 + blocks // TUNING))) \
        .drop("spread")
    where = "role int, block long, kind int, shard int"
    answers = texts.groupBy("role", "block").applyInPandas(_ask(blocks), f"{where}, keys binary, counts binary") \
        .groupBy("kind", "shard").applyInPandas(
            _answer, f"{where}, total binary, counted binary, types long, tokens long, tokens_counted long").checkpoint()
    sums = answers.filter("kind = 0").groupBy("shard").agg(*(F.max(c).alias(c) for c in ("types", "tokens", "tokens_counted")))
    v, n, n_counted = (x or 0 for x in sums.agg(F.sum("types"), F.sum("tokens"), F.sum("tokens_counted")).first())
    even = 1 / (v + 1)

    together = lambda texts, answers: texts.groupBy("role", "block").cogroup(answers.groupBy("role", "block"))
    seen = together(texts.filter(F.col("role") == TUNED), answers.filter(F.col("role") == TUNED)) \
        .applyInPandas(_evidence, "bucket int, after int, alone int, n long") \
        .groupBy("bucket", "after", "alone").agg(F.sum("n").alias("n")).toPandas()  # bounded by the rounding
    mixed = np.stack([np.exp2(seen["after"] / STEPS), np.exp2(seen["alone"] / STEPS) / max(n_counted, 1),
                      np.full(len(seen), even)], axis=1)
    weights = mixture_weights(seen["bucket"].to_numpy(int), mixed, seen["n"].to_numpy(float))

    def score(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        each = [text_tokens(t) for t in docs["text"]]
        starts = np.cumsum([0, *map(len, each[:-1])])
        pair, before, own = _counts(np.concatenate(each), answers, "total")
        w = weights[_bucket(before)]
        p = w[:, 0] * pair / np.maximum(before, 1) + w[:, 1] * own / max(n, 1) + w[:, 2] * even
        total = lambda x: np.add.reduceat(x, starts)
        return pd.DataFrame({"id": docs["id"], "n_tokens": [len(t) for t in each], "n_known": total((own > 0).astype(int)),
                             "train_tokens": n, "base_score": total(np.log10((own + 1) / (n + v + 1))),
                             "score": total(np.log10(p))})

    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    return together(texts, answers).applyInPandas(
        score, f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double") \
        .withColumnRenamed("id", id_col)
