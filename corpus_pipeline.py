"""Clean a corpus and pack it for training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. What one stage
returns is written as Parquet, and the next one reads it from there, so a lost
executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionml.llm import decontamination, near_duplicates, packing, quality_rules, repeated_text
from motionml.llm.tokens import default_vocabulary
from motionml.session import fresh_dir
from motionml.sources.folder import read_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts don't, repeated rows are judged each."""
    return quality_rules.passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies (80% alike); of exactly repeated rows, one.

    Rows are told apart by ``doc_id`` and text, either of which may be null; texts without a
    word are no copies of each other.
    """
    groups = near_duplicates.group_near_duplicates(
        docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text"), percent=80)
    kept = groups.filter("kept").select("doc_id").distinct().alias("kept_rows")
    same = F.xxhash64("docs.doc_id", "docs.text") == F.col("kept_rows.doc_id")
    return docs.alias("docs").join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without the passages that occur more than once.

    Characters that a cut splits go as well; ``n_chars`` follows the text. Null and empty
    texts and an empty table stay as they are.
    """
    cut = repeated_text.remove_repeats(docs)
    # Broken characters become U+FFFD and go; those that stood in the text are spelled otherwise meanwhile.
    whole = F.col("cut.kept").cast("string")
    for old, new in (("\uFDD0", "\uFDD0a"), ("\uFFFD", "\uFDD0b")):
        whole = F.replace(whole, F.lit(old), F.lit(new))
    whole = F.make_valid_utf8(whole)
    for old, new in (("\uFFFD", ""), ("\uFDD0b", "\uFFFD"), ("\uFDD0a", "\uFDD0")):
        whole = F.replace(whole, F.lit(old), F.lit(new))
    text = F.when(F.col("cut.n_removed") > 0, whole).otherwise(F.col("doc.text"))
    new = {"text": text, "n_chars": F.length(text)}
    return cut.select(*(new.get(f.name, F.col(f"doc.`{f.name}`")).cast(f.dataType).alias(f.name)
                        for f in docs.schema))


def drop_leaked_tests(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark; null and empty texts hold none, repeated rows stay."""
    return decontamination.without_leaks(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, packed into sequences; a null or empty text is one token, no rows give no sequence."""
    return packing.pack(docs, default_vocabulary())


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark leaks", drop_leaked_tests),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus/{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
