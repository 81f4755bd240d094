"""Allow and block rules for web addresses.

A rule names a host and a folder.  Each address is spelled out as every host
suffix joined to every path prefix that a rule could name; these expressions
meet the rules on a short hash prefix, the full digest confirms the match, and
the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtat.llm.text import let, lower_ascii
from labtat.operators.joins import broadcast_if_small

HASH_PREFIX = 8  # hexadecimal digits of the join key


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Host suffixes of up to ``labels`` labels, each with the path's folders up to depth ``folders`` and the whole path."""
    suffixes = let(F.split(host, r"\."), lambda p: F.transform(
        F.sequence(F.lit(1), F.least(F.size(p), F.lit(labels))),
        lambda n: F.array_join(F.slice(p, -n, n), ".")))
    prefixes = F.concat(let(F.split(path, "/"), lambda p: F.transform(
        F.filter(F.sequence(F.lit(1), F.lit(folders)), lambda n: n < F.size(p)),
        lambda n: F.concat(F.array_join(F.slice(p, F.lit(1), n), "/"), F.lit("/")))), F.array(path))
    return F.array_distinct(F.flatten(let(prefixes, lambda ps: F.transform(
        suffixes, lambda s: F.transform(ps, lambda p: F.concat(s, p))))))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` has ``rule`` (host and path, such as ``example.org/blog/``) and
    ``verdict``.  A rule covers its host, all subdomains, and every path in its
    folder; without a final slash it covers exactly that path.  The longest rule
    wins, then the first by name; a rule listed twice takes the first verdict by
    name.  Addresses no rule covers, and null or malformed ones, get ``default``.
    """
    digest = lambda c: F.sha2(c, 256)
    rules = rules.filter("rule is not null").groupBy("rule").agg(F.min("verdict").alias("ruling")) \
                 .select("rule", "ruling", digest(F.col("rule")).alias("digest"))
    host = F.substring_index("rule", "/", 1)
    depth = rules.agg(F.max(F.size(F.split(host, r"\."))),
                      F.max(F.size(F.split("rule", "/")) - 1)).first()  # one row
    known = rules.withColumn("short", F.substring("digest", 1, HASH_PREFIX))
    spelled = pages.select(F.col(url_col).alias("url")).filter("url is not null").distinct() \
        .select("url", F.explode(_expressions(url_host(F.col("url")), url_path(F.col("url")),
                                              depth[0] or 1, depth[1] or 1)).alias("expression")) \
        .select("url", digest(F.col("expression")).alias("full")) \
        .withColumn("short", F.substring("full", 1, HASH_PREFIX))
    best = F.struct(F.length("rule").alias("size"), "rule", "ruling")
    first = lambda new, old: (new["size"] > old["size"]) | ((new["size"] == old["size"]) & (new["rule"] < old["rule"]))
    ruled = spelled.join(broadcast_if_small(known), "short").filter("full = digest") \
        .groupBy("url").agg(F.collect_set(best).alias("matches")) \
        .select("url", F.reduce("matches", F.get("matches", F.lit(0)),
                                lambda old, new: F.when(first(new, old), new).otherwise(old)).alias("best"))
    own = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    return own.join(ruled, "url", "left").select(
        F.col("id").alias(id_col), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        F.col("best.rule").alias("rule"), F.coalesce("best.ruling", F.lit(default)).alias("verdict"))
