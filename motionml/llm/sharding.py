"""Deal documents into shards so that each file covers a small part of every metadata range.

A Hilbert curve visits the cells of a grid so that neighbours on the curve are
neighbours in the grid. Documents sorted along it and cut into equal runs make files
that a reader can skip by any of the columns. All steps are DataFrame functions.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from motionml.session import ensure_checkpoint_dir
from motionml.sources.folder import read_table

#: Each column is quantised to 2**BITS levels.
BITS = 4


def hilbert_index(cell: tuple[int, ...], bits: int = BITS) -> int:
    """A grid cell's place on the Hilbert curve, after Skilling's transposed form."""
    x, top = list(cell), 1 << (bits - 1)
    bit = top
    while bit > 1:
        for i in range(len(x)):
            if x[i] & bit:
                x[0] ^= bit - 1
            else:
                swap = (x[0] ^ x[i]) & (bit - 1)
                x[0] ^= swap
                x[i] ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, bit = 0, top
    while bit > 1:
        if x[-1] & bit:
            flip ^= bit - 1
        bit >>= 1
    place = 0
    for b in reversed(range(bits)):
        for value in x:
            place = place << 1 | ((value ^ flip) >> b & 1)
    return place


def _ranked(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``before``, the sum of ``n`` over the earlier rows of a group, and ``total``, the sum over all of them."""
    # Ranges of the whole order deal even one large group to many partitions.
    # They are written once, as the sums and the ranking must see the same ranges.
    ranged = rows.repartitionByRange(*group, *order).withColumn("part", F.spark_partition_id()).checkpoint()
    parts = (ranged.groupBy(*group, "part").agg(F.sum("n").alias("rows"))
             .select(*group, "part", _sum_before("rows", Window.partitionBy(*group).orderBy("part")).alias("start"),
                     F.sum("rows").over(Window.partitionBy(*group)).alias("total")))
    inside = _sum_before("n", Window.partitionBy(*group, "part").orderBy(*order))
    return ranged.join(parts, [*group, "part"]).withColumn("before", F.col("start") + inside)


def _sum_before(column: str, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _levels(docs: DataFrame, columns: list[str]) -> list[Column]:
    """For each column, how many borders a value lies above; nulls are level 0.

    The borders are the exact quantiles of all values that are not null. Every distinct
    value is counted and ranked once, and only the borders reach the driver.
    """
    values = [f"v{i}" for i in range(len(columns))]
    counted = (docs.select(*(_quoted(c).alias(v) for c, v in zip(columns, values)))
               .groupingSets([[v] for v in values], *values)
               .agg(F.grouping_id().alias("column"), F.count("*").alias("n"))
               .where(" or ".join(f"{v} is not null" for v in values)))
    is_border = f"exists(sequence(1, {2**BITS - 1}), k -> total * k div {2**BITS} between before and before + n - 1)"
    borders = _ranked(counted, ["column"], values).where(is_border).select(*values).collect()
    return [sum((F.coalesce(_quoted(column) > F.lit(row[i]), F.lit(False)).cast("int")
                 for row in borders if row[i] is not None), F.lit(0)) for i, column in enumerate(columns)]


def _quoted(column: str) -> Column:
    return F.col(f"`{column}`")


def shard_along_curve(docs: DataFrame, columns: list[str], shards: int, tie: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in its shard) to each row.

    Row counts of the shards differ by one at most. ``columns`` (up to four of any
    ordered types, nulls allowed) span the grid; rows of one cell are ordered by
    ``tie`` and then by all columns, so equal rows lie side by side. ``docs`` should
    hold identifiers and metadata only: its rows are sorted. Columns of ``docs``
    named ``shard`` or ``slot`` take part in the order and are then replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    places = [hilbert_index(cell) for cell in product(range(2**BITS), repeat=len(columns))]
    cell = sum((level * 2**(BITS * i) for i, level in enumerate(reversed(_levels(docs, columns)))), F.lit(0))
    rows = docs.select(F.get(F.lit(places), cell).alias("cell"), F.struct("*").alias("row"), F.lit(1).alias("n"))
    order = ["cell", *(f"row.`{c}`" for c in [*tie, *(c for c in docs.columns if c not in tie)])]
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return (_ranked(rows, [], order)
            .withColumn("shard", F.expr(f"cast(before * {shards} div total as int)"))
            .withColumn("slot", F.col("before") - first)
            .select(*(F.col(f"row.`{c}`") for c in docs.columns if c not in ("shard", "slot")), "shard", "slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards, ordered by language, source and size."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "lang", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shard_along_curve(docs, ["lang", "source", "size"], 16, tie=["text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "lang", "source")
