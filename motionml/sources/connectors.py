"""Appending rows to tables outside the file stores, through any Spark connector."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_rows(rows: DataFrame, format: str, options: dict[str, str] | None = None) -> None:
    """Append ``rows`` through the data source ``format`` with its ``options``.

    Whether a failed write leaves rows behind is up to the connector; tables that must
    be published whole belong into a :class:`~motionml.sources.store.TableStore`.
    """
    rows.write.format(format).options(**(options or {})).mode("append").save()
