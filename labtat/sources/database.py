"""Reading lab tables from a relational database in parallel key-range slices.

Credentials come from configuration (Spark conf keys set at submit time, or a
properties mapping the caller loads from its secret store), never from code.
The key range is split into half-open slices; the first slice also takes keys
below the range and null keys and the last takes keys above it, so every row
is read exactly once whatever the gaps in the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labtat.sources.schemas import RESULTS, SPECIMENS

USER_KEY = "spark.labtat.jdbc.user"
PASSWORD_KEY = "spark.labtat.jdbc.password"
DRIVER_KEY = "spark.labtat.jdbc.driver"
SLICE_ROWS = 1_000_000  # rows that one task reads, about, if keys are spread evenly
FETCH_ROWS = 10_000  # rows per round trip; some drivers otherwise load a whole slice at once


def connection_properties(spark: SparkSession, extra: dict[str, str] | None = None) -> dict[str, str]:
    """JDBC properties from the session configuration, plus caller-supplied options."""
    props = {}
    for key, name in ((USER_KEY, "user"), (PASSWORD_KEY, "password"), (DRIVER_KEY, "driver")):
        value = spark.conf.get(key, None)
        if value:
            props[name] = value
    props.update(extra or {})
    return props


def range_predicates(column: str, lo: int, hi: int, slices: int) -> list[str]:
    """WHERE clauses that split all rows into ``slices`` disjoint key ranges.

    Together they cover every value, including those outside ``[lo, hi]`` and
    nulls, so no row is dropped or read twice.
    """
    if slices < 1:
        raise ValueError("slices must be positive")
    if slices == 1 or hi <= lo:
        return ["1 = 1"]
    step = max(1, (hi - lo + 1) // slices)
    bounds = [lo + i * step for i in range(1, slices) if lo + i * step <= hi]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(bounds, bounds[1:])]
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def key_bounds(spark: SparkSession, url: str, source: str, column: str, props: dict[str, str]) -> tuple:
    """Smallest and largest key and row count of a table or a parenthesised query, read from the database."""
    return tuple(spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi, COUNT(*) AS n FROM {source}) b",
                                 properties=props).first())


def read_table(spark: SparkSession, url: str, source: str, schema: StructType, key: str,
               slices: int | None = None, props: dict[str, str] | None = None) -> DataFrame:
    """Read ``source`` (a table name or ``(SELECT ...) alias``) in ``slices`` parallel
    key ranges and return it under the declared ``schema``.

    Unless the caller sets ``slices``, there is one for every ``SLICE_ROWS`` rows.
    """
    props = {"fetchsize": str(FETCH_ROWS), **(props if props is not None else connection_properties(spark))}
    lo, hi, rows = key_bounds(spark, url, source, key, props)
    slices = slices or 1 + int(rows) // SLICE_ROWS
    preds = range_predicates(key, int(lo), int(hi), slices) if lo is not None else ["1 = 1"]
    raw = spark.read.jdbc(url, source, predicates=preds, properties=props)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_results(spark: SparkSession, url: str, source: str = "results", slices: int | None = None,
                 props: dict[str, str] | None = None) -> DataFrame:
    """The results table (or a query over it) from a database, sliced by ``result_id``."""
    return read_table(spark, url, source, RESULTS, "result_id", slices, props)


def read_specimens(spark: SparkSession, url: str, source: str = "specimens", slices: int | None = None,
                   props: dict[str, str] | None = None) -> DataFrame:
    """The specimens table from a database, sliced by ``specimen_id`` ranges."""
    return read_table(spark, url, source, SPECIMENS, "specimen_id", slices, props)
