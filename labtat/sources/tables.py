"""Reading the lab extracts under their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtat.session import UTC, bound_tasks, spread_shuffles
from labtat.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored extract lacks a declared column or stores it with another type."""


@dataclass(frozen=True)
class LabTables:
    """The five lab tables as stored (repeats and dirty values included)."""

    analytes: DataFrame
    collection_sites: DataFrame
    specimens: DataFrame
    results: DataFrame
    qc_events: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "analytes": self.analytes,
            "collection_sites": self.collection_sites,
            "specimens": self.specimens,
            "results": self.results,
            "qc_events": self.qc_events,
        }


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(stored, name: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is stored with its type."""
    declared = SCHEMAS[name]
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"column {field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one extract under its declared schema, failing on a missing or mistyped column.

    The footer schema is checked first (metadata only); the data is then read with
    the declared schema so column order and types are fixed for every caller.
    """
    path = table_path(folder, name)
    check_schema(spark.read.parquet(path).schema, name)
    spread_shuffles(spark, path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load_tables(spark: SparkSession, folder: str) -> LabTables:
    """Read the five lab extracts from ``folder`` (one ``<name>.parquet`` each), in UTC."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    bound_tasks(spark)
    return LabTables(**{name: read_table(spark, folder, name) for name in LabTables.__dataclass_fields__})


def table_row_counts(tables: LabTables) -> DataFrame:
    """One row per table with the number of stored rows, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.as_dict().items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
