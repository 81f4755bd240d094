"""Helpers shared by the text operators: word splitting, row splits and named intermediate values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtat.session import checkpoint_root

# ASCII blanks between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def number_rows(docs: DataFrame) -> DataFrame:
    """``row_key``, a number of its own for each row, and ``row``, the columns of ``docs``.

    The rows are checkpointed, because a table read again could number them differently.
    """
    checkpoint_root(docs.sparkSession)
    return docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct(*docs.columns).alias("row")).checkpoint()


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    A column that a lambda refers to may be inlined by the optimizer and then
    computed again for every array element; a lambda variable never is.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def split_words(text: Column, gap: str = BLANKS) -> Column:
    """The words of ``text`` in order; an empty array for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gap), "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.translate(text, UPPER, LOWER)


def remainder(key: Column, parts: int) -> Column:
    """A stable split of rows: CRC-32 of the key's text modulo ``parts``."""
    return F.crc32(F.encode(key.cast("string"), "UTF-8")) % parts
