"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtat.session import checkpoint_root


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that a chain of ``links`` (``a``, ``b``) reaches.

    Each round moves every node's larger neighbours, then its smaller ones, to the
    smallest neighbour, until the links form stars; the number of rounds grows with
    the logarithm of the number of nodes.  A root itself is listed too.  Each round
    is written to the shared checkpoint folder, so a lost executor costs one round.
    """
    checkpoint_root(links.sparkSession)
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
                 .filter("a != b").distinct().checkpoint()
    before = None
    while (now := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        to_least = lambda node: F.struct(F.col(node).alias("a"), F.col("m").alias("b"))
        stars = large.join(least, "a").select(F.inline(F.array(to_least("a"), to_least("b")))) \
                     .filter("a != b").distinct().checkpoint()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")) \
                .union(stars.select("b", "b").distinct())
