"""Prepare a document table for training: filter, deduplicate, clean and tokenise.

Each stage takes the documents that the stage before it kept and returns a
DataFrame; ``run`` writes every result to the shared checkpoint folder and
reads it back, so a later stage never repeats an earlier one.  Only the last
result stays there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtat.llm.decontaminate import drop_contaminated
from labtat.llm.jobs import vocabulary
from labtat.llm.quality_model import quality_score, train_quality
from labtat.llm.secrets import redact_secrets
from labtat.llm.simhash import keep_first
from labtat.llm.text import read_table
from labtat.session import scratch_dir, scratch_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labels of this table, holds for junk; null texts count as empty."""
    model = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score(model, F.col("text")) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_first(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat too much of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials inside the texts; every document stays."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text; an empty list for a null one."""
    ids = vocabulary(spark).encode(F.col("text"))
    return docs.select("doc_id", "lang", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir`` and return the token table."""
    docs, tokens = read_table(spark, sf_dir, "documents"), scratch_dir(spark, "tokens")
    with scratch_folder(spark, "corpus") as folder:
        for number, (_, stage) in enumerate(STAGES, 1):
            path = tokens if number == len(STAGES) else f"{folder}/{number}"
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
