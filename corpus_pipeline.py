"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all that the one before it
kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.decontaminate import find_contamination
from voltaic.llm.jobs import read
from voltaic.llm.packing import pack_documents
from voltaic.llm.quality import judge, train_quality
from voltaic.llm.repeats import cut_repeats
from voltaic.llm.scratch import Scratch, quoted, spare_name
from voltaic.llm.simhash import one_of_each_group
from voltaic.llm.tokens import default_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the rules or the classifier reject; null and empty texts fail the rules, repeated rows share their fate."""
    model = train_quality(docs, read(spark, data_dir, "labels"))
    return docs.where(judge(F.col("text"), model)["kept"])


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id."""
    return one_of_each_group(docs, shingle_words=3, max_distance=2)


def repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or 400 bytes and more that occur more than once, but for one copy; a null text becomes empty, and all rows stay."""
    cut = cut_repeats(docs, min_bytes=400, min_words=50, spare_first=True, as_text=True)
    changed = cut.withColumn("text", F.col(quoted(cut.columns[-1]))["kept"]).withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(*map(quoted, docs.columns))


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark; they are known by their text, as ids may repeat or be null."""
    known, name = F.xxhash64("text"), spare_name(docs, "found")
    found = find_contamination(docs.select(known.alias("doc_id"), "text"), read(spark, data_dir, "benchmark"))
    texts = found.select(F.col("doc_id").alias(name)).distinct()
    return docs.join(texts, known == F.col(name), "left_anti")


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place what is left in sequences of 2048 tokens; an empty or null text is its end token alone, repeated rows are placed again."""
    return pack_documents(docs, default_path(), size=2048, end_id=0)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_text", repeated_text),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read back."""
    scratch, docs, before = Scratch(spark, "corpus-pipeline"), read(spark, data_dir, "documents"), None
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir), name)
        if before:
            scratch.drop(before)
        before = name
    return docs
