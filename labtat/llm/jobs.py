"""Text jobs over a folder of tables: each reads whole tables and returns one row per text.

Long results such as token ids and spans are given as SHA-256 digests, so two
runs can be compared without storing them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtat.llm.bpe import BytePairColumns, read_ranks
from labtat.llm.decontaminate import contamination
from labtat.llm.language_id import fit_triples, identify_languages
from labtat.llm.language_model import score_texts
from labtat.llm.licenses import scan_licenses
from labtat.llm.quality_model import quality_score, train_quality
from labtat.llm.quality_rules import judge_quality
from labtat.llm.secrets import CERTAIN, describe, find_secrets
from labtat.llm.simhash import near_duplicates
from labtat.llm.suffixes import drop_repeats
from labtat.llm.text import read_table, remainder
from labtat.llm.url_rules import judge_urls

# Which documents are kept from training: the remainder of a CRC-32 of their id.
QUALITY_PARTS, QUALITY_HELD_OUT = 3, 1
MODEL_PARTS, MODEL_HELD_OUT = 7, 2
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _digest(value: Column) -> Column:
    return F.sha2(F.coalesce(value, F.lit("")), 256)


def vocabulary(spark: SparkSession, path: str | None = None) -> BytePairColumns:
    """Token columns over a rank file, by default the 50k byte-level one in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return BytePairColumns(spark, read_ranks(spark, path))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to token ids, decode the ids again, and digest both."""
    tokens = read_table(spark, folder, "documents").select("doc_id", vocabulary(spark).round_trip(F.col("text")).alias("t"))
    return tokens.select("doc_id", F.size("t.ids").cast("long").alias("n_tokens"),
                         _digest(F.array_join(F.col("t.ids").cast("array<string>"), " ")).alias("ids_sha256"),
                         F.sha2("t.decoded", 256).alias("decoded_sha256"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass fixed rules and the limits usual for their language and source."""
    return judge_quality(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under models trained on six sevenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = remainder(F.col("doc_id"), MODEL_PARTS) == MODEL_HELD_OUT
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License families and notices of every document."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    labels = lambda spans: F.transform(spans, lambda s: s["label"])
    starts = F.transform("families", lambda s: s["start"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size("families").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(labels(F.col("families"))).alias("base_labels"),
        joined(F.concat(labels(F.col("families")), labels(F.col("notices")))).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda s: s["sure"])),
                   F.when(F.size("families") > 0, 0.5), F.lit(0.0)).alias("score"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, without samples that many sources share."""
    found = find_secrets(read_table(spark, folder, "documents"))
    certain = F.filter("secrets", lambda s: s["kind"] < len(CERTAIN))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(CERTAIN)),
                        _digest(describe(certain)).alias("base_sha256"), describe(F.col("secrets")).alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, learned from two thirds of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = remainder(F.col("doc_id"), QUALITY_PARTS) == QUALITY_HELD_OUT
    model = train_quality(docs, labels.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score")) \
               .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and which items they belong to."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _digest(F.array_join("items", ",")).alias("items_sha256"), "contaminated")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates that each document belongs to, named by its smallest id."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the longest rule that covers its address."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules)


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each page from its text, its declaration and its host."""
    return identify_languages(read_table(spark, folder, "pages"), fit_triples(read_table(spark, folder, "documents")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without passages of 200 bytes that stand twice in the table."""
    cut = drop_repeats(read_table(spark, folder, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
