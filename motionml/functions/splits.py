"""Train/test splits.

``hash_split`` is the default: a row's side is a pure function of its key and
the seed, so it repeats under any partitioning, and rows sharing a key (copies
of a file, repeated rows) always land on the same side. The test is::

    bucket = int(first 8 hex digits of md5('<seed>:' || key), 16) mod 10000
    side   = 'train' if bucket < train_fraction * 10000 else 'test'

``seeded_split`` reproduces ``randomSplit``-style sampling with ``rand(seed)``:
cheap and unbiased, but it depends on the data layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 1234
TRAIN_FRACTION = 0.8
BUCKETS = 10000


def hash_bucket(key: str | Column, seed: int | str = SEED, buckets: int = BUCKETS) -> Column:
    """The bucket of ``key`` under ``seed``, from 0 to ``buckets - 1``."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)


def split_side(key: str | Column, seed: int = SEED,
               train_fraction: float = TRAIN_FRACTION) -> Column:
    """'train' or 'test' for each row, by the hash of its key."""
    cut = int(round(train_fraction * BUCKETS))
    return F.when(hash_bucket(key, seed) < F.lit(cut), F.lit("train")).otherwise(F.lit("test"))


def hash_split(df: DataFrame, key: str = "_id", seed: int = SEED,
               train_fraction: float = TRAIN_FRACTION, column: str = "split") -> DataFrame:
    """``df`` with a ``split`` column decided by the key hash."""
    return df.withColumn(column, split_side(key, seed, train_fraction))


def seeded_split(df: DataFrame, seed: int = SEED, train_fraction: float = TRAIN_FRACTION,
                 column: str = "split") -> DataFrame:
    """``df`` with a ``split`` column drawn from ``rand(seed)``.

    Every row lands on exactly one side. Which side depends on the seed and on
    how the rows are partitioned, as with ``DataFrame.randomSplit``.
    """
    return df.withColumn(column, F.when(F.rand(seed) < F.lit(train_fraction), F.lit("train"))
                         .otherwise(F.lit("test")))
