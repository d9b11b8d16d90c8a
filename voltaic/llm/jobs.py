"""Corpus jobs over a data folder: each reads its tables whole and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.collocations import mine_phrases
from voltaic.llm.decontaminate import find_contamination
from voltaic.llm.html_text import extract_text
from voltaic.llm.kneser_ney import score_held_out
from voltaic.llm.packing import pack_documents
from voltaic.llm.quality import COUNTS, judge, train_quality
from voltaic.llm.repeats import cut_repeats
from voltaic.llm.simhash import near_duplicate_groups
from voltaic.llm.token_files import token_lengths
from voltaic.llm.tokens import default_path
from voltaic.llm.toxicity import toxicity, train_toxicity


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of the data folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum, read back from token files with end id 1."""
    return token_lengths(read(spark, data_dir, "documents"), default_path(), end_id=1)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of 3-word shingles and near-duplicate group of every document."""
    groups = near_duplicate_groups(read(spark, data_dir, "documents"), shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every document, by a model trained on the labelled ones."""
    docs = read(spark, data_dir, "documents")
    model = train_quality(docs, read(spark, data_dir, "labels"))
    judged = docs.select("doc_id", judge(F.col("text"), model).alias("verdict"))
    return judged.select("doc_id", *[f"verdict.{c}" for c in (*COUNTS, "base_failed", "kept", "quality", "toxic")])


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack_documents(read(spark, data_dir, "documents"), default_path(), size=2048, end_id=0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when strings of 400 bytes that occur elsewhere are cut."""
    cut = cut_repeats(read(spark, data_dir, "documents").select("doc_id", "text"), min_bytes=400)
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the most similar window for each."""
    return find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under a model of the documents outside one fold in five."""
    return score_held_out(read(spark, data_dir, "documents"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together most."""
    return mine_phrases(read(spark, data_dir, "documents"), min_count=30, max_words=4, per_lang=2000)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document to be toxic, from labelled documents outside one fold in four."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    index = train_toxicity(docs, read(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), index).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.3).cast("int").alias("predicted"), "found.evidence")
