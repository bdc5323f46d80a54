"""Column choice and packing for a labelled table.

These work on the column list (no job) or as narrow projections, so they add no
shuffle. Packing checks nulls inside the same projection: a null feature cell
fails the task that meets it instead of producing a silently shorter vector.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_LABEL = "activity"
DEFAULT_KEYS = ("_id", "file", "row")


class ColumnError(ValueError):
    """A named column is missing, or the label is used as a feature."""


# Wide tables have hundreds of columns. Expressions over all of them are
# written as one SQL string (one call into the JVM) rather than one Column
# object per column, which costs a round trip each.

def ident(name: str) -> str:
    """``name`` as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_array(columns: Sequence[str]) -> Column:
    """The named columns as one array<double> (nulls stay null)."""
    return F.expr("array(" + ", ".join(f"CAST({ident(c)} AS DOUBLE)" for c in columns) + ")")


def literal_array(values: Sequence, element_type: str = "string") -> Column:
    """A constant array, folded once by the optimizer."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def select_named(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df.select(*columns)`` in one call."""
    return df.selectExpr(*[ident(c) for c in columns])


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep exactly ``columns``, in that order; a name the table lacks is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ColumnError(f"columns not in the table: {missing}")
    return select_named(df, columns)


def feature_columns(columns: Sequence[str], label: str = DEFAULT_LABEL,
                    keys: Iterable[str] = DEFAULT_KEYS,
                    features: Sequence[str] | None = None) -> list[str]:
    """Feature names: every column but the label and the keys, in table order.

    The label must be a column and may never be a feature; passing it in
    ``features`` is an error. Names compare exactly.
    """
    if label not in columns:
        raise ColumnError(f"label column {label!r} is not in the table")
    if features is not None:
        if label in features:
            raise ColumnError(f"label column {label!r} is listed as a feature")
        missing = [c for c in features if c not in columns]
        if missing:
            raise ColumnError(f"feature columns not in the table: {missing}")
        return list(features)
    excluded = set(keys) | {label}
    return [c for c in columns if c not in excluded]


def feature_column_frame(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """(position, name) rows for a feature list; sized by columns, not rows."""
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)],
                                 "position int, name string")


def packed(columns: Sequence[str]) -> Column:
    """The columns as one array<double>; fails on a null cell."""
    values = double_array(columns)
    return F.when(F.exists(values, lambda x: x.isNull()),
                  F.raise_error(F.lit("null value in a feature column; drop or fill it before packing"))
                  ).otherwise(values)


def assemble_features(df: DataFrame, columns: Sequence[str], label: str = DEFAULT_LABEL,
                      keep: Sequence[str] = ()) -> DataFrame:
    """``features`` (array<double>, in ``columns`` order) beside the label."""
    if label in columns:
        raise ColumnError(f"label column {label!r} is listed as a feature")
    return df.select(*keep, packed(columns).alias("features"), F.col(ident(label)))
