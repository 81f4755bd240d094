"""Credentials in texts, told apart from sample values by who holds them.

Patterns find candidates.  Some are certain enough alone; the others count only
if the whole corpus shows the same value under few owners, because a value that
many owners carry is a copied example.  One owner's value stays a secret however
often it is repeated.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labtat.llm.text import number_rows
from labtat.session import checkpoint_root

# Certain kinds: pattern, the group that is the value, and the value's least length.
CERTAIN = {
    "assign": (r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# Kinds that need the owners' evidence.  A match starts only where no character of its kind stands before it,
# so a long run of such characters is read once.
POSSIBLE = {
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]+-----END [A-Z ]*PRIVATE KEY-----", 0, 40),
    "web_token": (r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
    "service_key": (r"\b(?:gh[opsu]_|glpat-|xox[abp]-|sk_live_)[A-Za-z0-9_-]+", 0, 20),
    "login_url": (r"(?<![\w+])[a-z][a-z0-9+]*://[^\s/:@]+:([^\s/:@]+)@", 1, 6),
    "upper_hex": (r"\b(?=[0-9A-F]*[A-F])(?=[0-9A-F]*[0-9])[0-9A-F]{32,}\b", 0, 32),
}
KINDS = [*CERTAIN, *POSSIBLE]
_FIND = [(kind, re.compile(p).finditer, group, least) for kind, (p, group, least) in (CERTAIN | POSSIBLE).items()]
# Values under at most this many owners look live; if several share one, it must also stay in this many repositories.
MAX_OWNERS, MAX_REPOSITORIES = 2, 20

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("kind", T.IntegerType()),
                                  T.StructField("end", T.IntegerType()), T.StructField("value", T.StringType())]))


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind's number, end, hash of the value), by start; ends are exclusive, in code points."""
    return sorted((m.start(), k, m.end(), hashlib.sha256(m[group].encode()).hexdigest())
                  for k, (_, find, group, least) in enumerate(_FIND) for m in find(text)
                  if m.end(group) - m.start(group) >= least)


@F.pandas_udf(SPANS)
def candidates(texts: pd.Series) -> pd.Series:
    """Candidate spans of each text; none for null."""
    names = ("start", "kind", "end", "value")
    return pd.Series([[dict(zip(names, c)) for c in find_candidates(t or "")] for t in texts])


def shared_values(found: DataFrame) -> DataFrame:
    """``value``s of the uncertain kinds that too many owners hold, or several in too many repositories: copied examples."""
    held = found.select("owner", "repository", F.explode("found").alias("c")) \
                .filter(F.col("c.kind") >= len(CERTAIN)) \
                .select("c.value", "owner", "repository").distinct()
    return held.groupBy("value", "owner").agg(F.count("*").alias("repositories")) \
               .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")) \
               .filter((F.col("owners") > MAX_OWNERS)
                       | (F.col("owners") > 1) & (F.col("repositories") > MAX_REPOSITORIES)) \
               .select("value")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository_col: str | None = None) -> DataFrame:
    """``id_col`` and ``secrets``, an array of (``start``, ``kind``, ``end``) by start, one row per input row.

    ``kind`` is an index into ``KINDS``.  Null and empty texts have none.  A null
    owner counts as an owner of its own; repeated rows get equal results.  Without
    a ``repository_col`` the owners alone decide.
    """
    repository = F.lit(None) if repository_col is None else F.col(repository_col)
    checkpoint_root(docs.sparkSession)
    found = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
                        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
                        candidates(F.col(text_col)).alias("found")).checkpoint()
    plain = lambda c: F.struct(c["start"], c["kind"], c["end"])
    certain = F.transform(F.filter("found", lambda c: c["kind"] < len(CERTAIN)), plain)
    unsure = F.exists("found", lambda c: c["kind"] >= len(CERTAIN))
    # Few documents hold an uncertain value; only they take part in the join.
    rows = found.filter(unsure).groupBy("id", "found").agg(F.count("*").alias("times"))
    live = rows.select("id", "found", "times", F.explode("found").alias("c")).filter(F.col("c.kind") >= len(CERTAIN)) \
        .select("id", "found", "times", plain(F.col("c")).alias("span"), F.col("c.value").alias("value")) \
        .join(shared_values(found).withColumn("shared", F.lit(True)), "value", "left") \
        .groupBy("id", "found", "times").agg(F.collect_list(F.when(F.col("shared").isNull(), F.col("span"))).alias("live")) \
        .select("id", F.sort_array(F.concat(certain, "live")).alias("secrets"),
                F.explode(F.sequence(F.lit(1).cast("long"), "times"))).select("id", "secrets")
    return found.filter(~unsure).select("id", certain.alias("secrets")).union(live) \
                .withColumnRenamed("id", id_col)


def describe(secrets: Column) -> Column:
    """``kind:start:end`` for each span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mask``."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    step = lambda acc, s: F.struct(
        F.when(s["start"] >= acc["at"], F.concat(acc["done"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]),
                                                 F.lit(mask))).otherwise(acc["done"]).alias("done"),
        F.greatest(acc["at"], s["end"]).alias("at"))
    return F.aggregate(secrets, start, step,
                       lambda acc: F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.length(text))))


def redact_secrets(docs: DataFrame, text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """``docs`` with secrets masked, whatever their ids; documents without one pass through untouched."""
    rows = number_rows(docs)
    text, spans = F.col("row")[text_col], F.col("secrets")
    texts = rows.select("row_key", text.alias("text"), F.col("row")[owner_col].alias("owner"))
    hit = find_secrets(texts, "row_key", "text", "owner").filter(F.size("secrets") > 0)
    clean = F.when(spans.isNull(), text).otherwise(redact(text, spans))
    return rows.join(hit, "row_key", "left").select(
        *(clean.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
