"""Merkle manifest of a table: one hash that stands for all rows, and a proof for each row.

Rows are ranked within their group, and the digits of the rank, to base ``FAN``, say
where a row hangs in the tree.  Grouping the last digit away turns up to ``FAN`` nodes
into their parent, which nests them as structs; after ``DEPTH`` digits a block of
bounded size is left, grouped in one place without another shuffle.  Blocks are the
leaves of the next tier, and the groups' roots those of the last.  On the way down,
each block unfolds its own structs, so proofs come out without a join of rows; only
the path above a block is looked up, once for up to ``FAN ** DEPTH`` rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtat.session import checkpoint_root

FAN, DEPTH = 8, 4
PATH = "array<struct<left:string,right:string>>"


def digest(parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of an array of strings, joined."""
    return F.sha2(F.array_join(parts, ""), 256)


def leaf(*values: Column) -> Column:
    """Digest of a row: each value as its UTF-8 length and text, so that no two rows read alike; ``-`` for null."""
    sized = lambda text: F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return digest(F.array(*(sized(value.cast("string")) for value in values)))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to when hashed with its siblings, level by level."""
    return F.aggregate(proof, leaf, lambda node, s: digest(F.array(s["left"], node, s["right"])))


def _rank(rows: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Place ``rank`` of each row within its group ``g``, from 0, and ``levels`` of the group's tree; no group is gathered.

    Rows are dealt in ranges and sorted there; the number of earlier rows of the group comes from counts per range,
    which are returned too.
    """
    placed = rows.withColumn("_spread", F.rand(1)).repartitionByRange("g", *order, "_spread") \
        .sortWithinPartitions("g", *order, "_spread").drop("_spread") \
        .withColumn("_at", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_at", 33)).checkpoint()
    counts = placed.groupBy("g", "_range").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    group = Window.partitionBy("g")
    starts = counts.select("g", "_range", (F.sum("_n").over(group.orderBy("_range")) - F.col("_n") - F.col("_first")).alias("_shift"),
                           _levels(F.sum("_n").over(group)).alias("levels"))
    return placed.join(starts, ["g", "_range"]).withColumn("rank", F.col("_at") + F.col("_shift")), starts


def _levels(size: Column) -> Column:
    """How often ``size`` nodes are hashed in runs until one is left."""
    return F.when(size > 1, F.length(F.conv(size - 1, 10, FAN))).otherwise(0)


def _nest(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes`` (``g``, ``levels``, ``rank``, ``hash``, ``item``), each with its ``hash`` and nested ``below``."""
    digit = lambda k: F.pmod(F.floor(F.col("rank") / F.lit(FAN ** k)), F.lit(FAN)).cast("int").alias(f"d{k}")
    keys = ["g", "levels", "block", *(f"d{k}" for k in reversed(range(DEPTH)))]
    nodes = nodes.select("g", "levels", F.floor(F.col("rank") / F.lit(FAN ** DEPTH)).alias("block"),
                         *map(digit, range(DEPTH)), "hash", F.col("item").alias("below")).repartition("g", "levels", "block")
    for k in range(DEPTH):
        last = keys.pop()
        runs = nodes.groupBy(*keys).agg(F.array_sort(
            F.collect_list(F.struct(F.col(last).alias("digit"), "hash", "below")), lambda a, b: a["digit"] - b["digit"]).alias("below"))
        # Above its top a small tree has one node, which stays as it is.
        nodes = runs.withColumn("hash", F.when(F.col("levels") > k, digest(F.col("below.hash"))).otherwise(F.col("below")[0]["hash"]))
    return nodes


def _unfold(blocks: DataFrame) -> DataFrame:
    """The nodes that :func:`_nest` put into ``blocks``, with the siblings on the way up before those in ``path``."""
    for k in reversed(range(DEPTH)):
        beside = lambda at, size: F.array_join(F.slice("below.hash", at, size), "")
        down = F.transform("below", lambda node, i: F.struct(
            beside(F.lit(1), i).alias("left"), beside(i + 2, F.lit(FAN)).alias("right"), node["below"].alias("below")))
        step = F.when(F.col("levels") > k, F.array(F.struct("left", "right"))).otherwise(F.array().cast(PATH))
        blocks = blocks.select("g", "levels", "path", "group_root", "root", F.inline(down)) \
                       .select("g", "levels", F.concat(step, "path").alias("path"), "group_root", "root", "below")
    return blocks.select("g", F.col("below").alias("item"), "path", "group_root", "root")


def _prove(nodes: DataFrame, levels: int, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``item``, ``path``, ``group_root`` and ``root`` of ``nodes``; ``above`` gives the last three for the groups' roots."""
    blocks = _nest(nodes).checkpoint()
    if levels > DEPTH:
        higher = blocks.select("g", (F.col("levels") - DEPTH).alias("levels"), F.col("block").alias("rank"), "hash",
                               F.struct("block").alias("item"))
        paths = _prove(higher, levels - DEPTH, above).select("g", "item.block", "path", "group_root", "root")
        return _unfold(blocks.join(paths, ["g", "block"]))
    return _unfold(blocks.join(above(blocks.select("g", "hash")), "g"))


def merkle_proofs(rows: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf") -> DataFrame:
    """``rows`` with ``group_root``, ``root`` and ``proof``: the siblings of each level, left and right of the path.

    Within a group, leaves follow each other by id, null first, and then by leaf;
    groups follow each other by name, null first, in byte order.  Runs of ``FAN``
    neighbours, the last one of fewer, become their parent until one node is left.
    Equal rows are leaves of their own.  An empty table gives an empty result.
    """
    checkpoint_root(rows.sparkSession)
    named = rows.select(F.struct(F.col(group_col)).alias("g"), F.col(id_col).alias("_id"), F.col(leaf_col).alias("hash"),
                        F.struct(*rows.columns).alias("item"))
    ranked, starts = _rank(named, ["_id", "hash"])
    most, group_levels = starts.select("g", "levels").distinct().agg(F.max("levels"), _levels(F.count("*"))).first()

    def groups(roots: DataFrame) -> DataFrame:
        """The groups' roots, one row each, are the nodes of one more tree."""
        place = F.row_number().over(Window.orderBy("g")) - 1
        nodes = roots.select(F.lit(0).alias("g"), F.lit(group_levels).alias("levels"), place.cast("long").alias("rank"), "hash",
                             F.struct("g", "hash").alias("item"))
        top = lambda last: last.select("g", F.array().cast(PATH).alias("path"), F.lit("").alias("group_root"), F.col("hash").alias("root"))
        return _prove(nodes, group_levels, top).select("item.g", "path", F.col("item.hash").alias("group_root"), "root")

    return _prove(ranked, most or 0, groups).select("item.*", "group_root", "root", F.col("path").alias("proof"))
