"""The attribute catalog: one row per column of the raw CSV files, in order.

The catalog is small (one row per column), so it is read once to the driver
and turned into a ``StructType``; the data itself never is.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, StructField, StructType

# Catalog type names and the Spark types they declare.
CATALOG_TYPES = {"float": FloatType(), "integer": IntegerType()}
LABEL = "activity"


class CatalogError(ValueError):
    """The catalog cannot type a table."""


@dataclass(frozen=True)
class CatalogEntry:
    position: int
    name: str
    type: str


def catalog_entries(catalog: DataFrame) -> list[CatalogEntry]:
    """The catalog rows in stored order (row order is column order)."""
    ordered = catalog.select("name", "type", F.monotonically_increasing_id().alias("_k"))
    rows = sorted(ordered.collect(), key=lambda r: r["_k"])
    return [CatalogEntry(i + 1, r["name"], r["type"]) for i, r in enumerate(rows)]


def csv_columns(catalog: DataFrame, label: str = LABEL) -> list[CatalogEntry]:
    """The catalog rows in the column order of the CSV files, however they are stored:
    by the number that ends a name, the label last."""
    def place(entry: CatalogEntry) -> tuple[bool, int]:
        number = re.search(r"\d+$", entry.name)
        return entry.name == label, int(number[0]) if number else 0
    ordered = sorted(catalog_entries(catalog), key=place)
    return [replace(e, position=i + 1) for i, e in enumerate(ordered)]


def catalog_struct(entries: list[CatalogEntry]) -> StructType:
    """One non-null field per catalog row; an unknown type is an error naming it."""
    fields = []
    for e in entries:
        if e.type not in CATALOG_TYPES:
            raise CatalogError(f"unknown type {e.type!r} for column {e.name!r} in the catalog")
        fields.append(StructField(e.name, CATALOG_TYPES[e.type], nullable=False))
    return StructType(fields)


def catalog_schema_frame(spark: SparkSession, entries: list[CatalogEntry]) -> DataFrame:
    """(position, name, field_type, nullable) rows of the schema the catalog declares."""
    schema = catalog_struct(entries)
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, field_type string, nullable boolean")


def catalog_check(catalog: DataFrame, label: str = LABEL) -> DataFrame:
    """One row of counts saying whether the catalog can type a labelled table."""
    known = F.col("type").isin(*CATALOG_TYPES)
    return catalog.agg(
        F.count(F.lit(1)).cast("int").alias("n_columns"),
        F.count_if(F.col("name") != label).cast("int").alias("n_features"),
        F.count_if(F.col("name") == label).cast("int").alias("n_labels"),
        F.count_if(~F.coalesce(known, F.lit(False))).cast("int").alias("n_unknown_types"),
        (F.count(F.lit(1)) - F.count_distinct("name")).cast("int").alias("n_repeated_names"))


def split_catalog(entries: list[CatalogEntry], label: str = LABEL) -> tuple[list[str], str]:
    """Feature names in order and the label name; exactly one label row is required."""
    catalog_struct(entries)
    names = [e.name for e in entries]
    if names.count(label) != 1:
        raise CatalogError(f"the catalog must name the label {label!r} exactly once")
    if len(set(names)) != len(names):
        raise CatalogError("the catalog repeats a column name")
    return [n for n in names if n != label], label
