"""Exact token counts of a corpus for every context limit, from one histogram."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionml.llm.tokens import default_vocabulary, encoder
from motionml.session import ensure_checkpoint_dir, ship_package
from motionml.sources.folder import read_table

#: Neighbouring lengths summed together first, so that no window spans all lengths.
BLOCK = 1024


def length_histogram(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(tokens, documents)``: how many documents encode to each length.

    A null or empty text has length 0; repeated rows count each time; other
    columns than ``text`` are ignored. An empty table gives an empty histogram. The
    histogram is written once, so that using it again doesn't encode the texts again.
    """
    ship_package(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)

    def lengths(batches):
        encode = encoder(vocabulary).encode
        for batch in batches:
            counts = [len(encode(text.as_py() or "")) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["tokens"])

    return (docs.select(F.col("text").cast("string")).mapInArrow(lengths, "tokens long")
            .groupBy("tokens").agg(F.count("*").alias("documents")).checkpoint())


def context_totals(histogram: DataFrame) -> DataFrame:
    """What a context limit of each occurring length means for the corpus.

    One row per length: ``documents`` of exactly that length, ``n_within`` and
    ``n_longer`` (documents that fit or don't), ``share_within`` (so the length is
    that quantile), ``tokens_within`` (tokens of the documents that fit) and
    ``truncated_tokens`` (tokens left if every document is cut there). For a limit
    between two lengths, the figures follow from the next shorter one.
    """
    sums = [F.sum("documents").alias("docs"), F.sum(F.col("tokens") * F.col("documents")).alias("toks")]
    blocked = histogram.withColumn("block", F.floor(F.col("tokens") / BLOCK))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    blocks = (blocked.groupBy("block").agg(*sums)
              .select("block", F.coalesce(F.sum("docs").over(later), F.lit(0)).alias("docs_later"),
                      F.coalesce(F.sum("toks").over(later), F.lit(0)).alias("toks_later"),
                      F.sum("docs").over(whole).alias("all_docs"),
                      F.sum("toks").over(whole).alias("all_toks")))
    longer = (Window.partitionBy("block").orderBy(F.desc("tokens"))
              .rowsBetween(Window.unboundedPreceding, -1))
    n_longer = F.col("docs_later") + F.coalesce(F.sum("documents").over(longer), F.lit(0))
    toks_longer = F.col("toks_later") + F.coalesce(
        F.sum(F.col("tokens") * F.col("documents")).over(longer), F.lit(0))
    return (blocked.join(blocks, "block")
            .withColumns({"n_longer": n_longer, "toks_longer": toks_longer})
            .select("tokens", "documents", (F.col("all_docs") - F.col("n_longer")).alias("n_within"),
                    "n_longer",
                    ((F.col("all_docs") - F.col("n_longer")) / F.col("all_docs")).alias("share_within"),
                    (F.col("all_toks") - F.col("toks_longer")).alias("tokens_within"),
                    (F.col("all_toks") - F.col("toks_longer")
                     + F.col("tokens") * F.col("n_longer")).alias("truncated_tokens")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Totals, quantiles and truncated totals of all documents for every context limit."""
    return context_totals(length_histogram(read_table(spark, folder, "documents"),
                                           default_vocabulary()))
